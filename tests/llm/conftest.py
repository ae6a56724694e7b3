import pytest

from cohortcast.llm.corpus import read_table
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_table(spark, sample_dir, "labels")
