"""Tests for table storage under repeated, resumed and concurrent writes. The input CSV lines are synthetic."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.session import run_concurrently, temporary_settings
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.sources.tables import SCHEMAS
from cohortcast.storage import create_small_df
from tests.stops import SimulatedCrash, crash_during_next_commit


def make_delivered_lines_df(spark, **files):
    """Build a ``csv_lines`` DataFrame from file contents passed as keyword arguments named ``FEED_NUMBER``."""
    lines = [
        (name.rpartition("_")[0], name, line)
        for name, text in files.items()
        for line in text.split()
    ]
    return create_small_df(
        spark,
        [(position, *line) for position, line in enumerate(lines)],
        SCHEMAS["csv_lines"],
    )


def make_predictions_df(spark, *rows):
    return create_small_df(
        spark,
        rows,
        "model string, split string, device_id bigint, probability array<double>",
    )


def collect_predictions(df):
    return sorted(
        (row.model, row.split, row.device_id, row.probability) for row in df.collect()
    )


def test_scratch_tables_are_written_to_configured_shared_folder(spark):
    [file] = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.get_shared_folder(spark).removeprefix("file:") in file


def test_short_lived_scratch_tables_are_deleted_on_context_exit(spark):
    retained_df = storage.materialize(spark.range(1))
    with storage.short_lived_scratch():
        [temporary_df] = run_concurrently(
            spark, [lambda: storage.materialize(spark.range(1))]
        )
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (retained_df, temporary_df)
    ] == [True, False]


def test_overlapping_temporary_settings_restore_original_value(spark):
    config_key = "spark.sql.parquet.compression.codec"
    original_value = spark.conf.get(config_key)
    first = ExitStack()
    second = ExitStack()
    first.enter_context(temporary_settings(spark, {config_key: "gzip"}))
    second.enter_context(temporary_settings(spark, {config_key: "zstd"}))
    first.close()
    assert spark.conf.get(config_key) == "zstd"
    second.close()
    assert spark.conf.get(config_key) == original_value


def test_cluster_without_shared_folder_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_is_read_from_session_config():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/application"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_folder(session) == "hdfs:///shared"


def snapshot_files(folder):
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_table_overwrite_is_atomic_and_preserves_existing_files(spark, tmp_path):
    folder = str(tmp_path)
    original_df = storage.save_table(
        spark.range(2).selectExpr("id", "id AS lr"), folder, ["lr"]
    )
    for unrelated_file in [
        "thesis.txt",
        "lr=0.1.log",
        "part-one.txt",
        "lr=0.1/run.log",
        "drafts/a.txt",
    ]:
        (tmp_path / unrelated_file).parent.mkdir(exist_ok=True)
        (tmp_path / unrelated_file).write_text("keep me")
    files_before = snapshot_files(tmp_path)
    with pytest.raises(SimulatedCrash), storage.new_version(spark, folder) as version:
        storage.create_table(spark.range(7), version.path)
        raise SimulatedCrash
    assert storage.load_table(spark, folder).count() == 2

    storage.save_table(spark.range(5), folder)
    assert (storage.load_table(spark, folder).count(), original_df.count()) == (5, 2)
    assert files_before.items() < snapshot_files(tmp_path).items()
    unused = storage.unused_versions(spark, folder)
    assert len(unused) == 2 and storage.current_version(spark, folder) not in unused


def test_versions_sort_numerically_in_path_with_glob_characters(spark, tmp_path):
    folder = f"{tmp_path}/run [1] {{a,b}}*"
    for number in range(12):
        with storage.new_version(spark, folder) as version:
            storage.write_json(spark, f"{version.path}/number.json", number)
    assert (
        storage.read_json(
            spark, f"{storage.current_version(spark, folder)}/number.json"
        )
        == 11
    )


def test_replacing_one_model_preserves_other_models(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    store.write(
        make_predictions_df(
            spark,
            ("a", "train", 1, [0.1]),
            ("a", "test", 2, [0.2]),
            ("b", "train", 1, [0.3]),
        )
    )
    store.write(make_predictions_df(spark, ("b", "train", 7, [0.4])))
    assert collect_predictions(store.read(split="train")) == [
        ("a", "train", 1, [0.1]),
        ("b", "train", 7, [0.4]),
    ]
    store.replace_model("a", make_predictions_df(spark, ("a", "train", 3, [0.5])))
    assert collect_predictions(store.read()) == [
        ("a", "train", 3, [0.5]),
        ("b", "train", 7, [0.4]),
    ]
    assert collect_predictions(store.read(["b"])) == [("b", "train", 7, [0.4])]


WRITE_OPERATIONS = {
    "write": PredictionStore.write,
    "replace one model": lambda store, df: store.replace_model("a", df),
    "upsert": PredictionStore.upsert,
}


@pytest.mark.parametrize("name", WRITE_OPERATIONS)
def test_failed_write_leaves_store_unchanged(spark, tmp_path, monkeypatch, name):
    store = PredictionStore(spark, str(tmp_path))
    store.write(
        make_predictions_df(
            spark,
            ("a", "train", 1, [0.1]),
            ("a", "test", 2, [0.2]),
            ("b", "train", 1, [0.3]),
        )
    )
    snapshot_df = store.read()
    updates_df = make_predictions_df(
        spark, ("a", "train", 1, [0.8]), ("b", "test", 3, [0.9])
    )
    original_rows = collect_predictions(snapshot_df)

    failing_col = F.when(F.col("device_id") < 3, F.col("probability")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        WRITE_OPERATIONS[name](
            store,
            storage.materialize(updates_df).withColumn("probability", failing_col),
        )
    assert collect_predictions(store.read()) == original_rows

    crash_during_next_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        WRITE_OPERATIONS[name](store, updates_df)
    assert collect_predictions(store.read()) == original_rows

    WRITE_OPERATIONS[name](store, updates_df)
    assert {0.8, 0.9} <= {row.probability[0] for row in store.read().collect()}
    assert collect_predictions(snapshot_df) == original_rows
    assert store.unused_folders() and not any(
        map(store.model_folder("a").startswith, store.unused_folders())
    )


def test_empty_store_and_empty_model_return_no_rows(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    assert store.read().collect() == []
    store.write(
        make_predictions_df(spark, ("A/1", "Train", 1, [0.1]), ("b", "train", 1, [0.3]))
    )
    assert collect_predictions(store.read(["A/1", "c"], "Train")) == [
        ("A/1", "Train", 1, [0.1])
    ]
    store.replace_model("A/1", make_predictions_df(spark))
    assert (store.model_folder("A/1"), collect_predictions(store.read())) == (
        None,
        [("b", "train", 1, [0.3])],
    )


@pytest.mark.parametrize("n_bytes", [0, 5])
def test_journal_skips_truncated_entry(spark, tmp_path, n_bytes):
    journal = storage.Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for step in range(2):
        journal.append({"step": step})
    latest_file = max(tmp_path.glob("*.json"))
    latest_file.write_bytes(latest_file.read_bytes()[:n_bytes])
    assert journal.latest() == {"step": 0}
    run_concurrently(
        spark, [lambda: journal.update(lambda entry: {"step": entry["step"] + 1})] * 6
    )
    assert journal.latest() == {"step": 6}


def interrupt_upsert(store, updates_df, monkeypatch):
    crash_during_next_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        store.upsert(updates_df)


@pytest.mark.parametrize(
    "rewrite", [PredictionStore.write, lambda store, df: store.replace_model("a", df)]
)
def test_interrupted_upsert_does_not_revert_later_write(
    spark, tmp_path, monkeypatch, rewrite
):
    store = PredictionStore(spark, str(tmp_path))
    store.write(make_predictions_df(spark, ("a", "train", 1, [0.1])))
    interrupt_upsert(
        store, make_predictions_df(spark, ("a", "train", 1, [0.2])), monkeypatch
    )
    rewrite(
        store,
        make_predictions_df(spark, ("a", "train", 1, [0.3]), ("a", "train", 2, [0.4])),
    )
    store.upsert(make_predictions_df(spark, ("b", "test", 1, [0.5])))
    assert collect_predictions(store.read()) == [
        ("a", "train", 1, [0.3]),
        ("a", "train", 2, [0.4]),
        ("b", "test", 1, [0.5]),
    ]


def test_upsert_retried_after_crash_loses_no_rows(spark, tmp_path, monkeypatch):
    store = PredictionStore(spark, str(tmp_path))
    store.write(
        make_predictions_df(
            spark,
            ("a", "train", 1, [0.1]),
            ("a", "train", 2, [0.2]),
            ("b", "test", 1, [0.3]),
        )
    )
    updates_df = make_predictions_df(
        spark, ("a", "test", 2, [0.8]), ("a", "test", 3, [0.9])
    )

    interrupt_upsert(store, updates_df, monkeypatch)
    store.upsert(updates_df)
    assert collect_predictions(store.read()) == [
        ("a", "test", 3, [0.9]),
        ("a", "train", 1, [0.1]),
        ("a", "train", 2, [0.8]),
        ("b", "test", 1, [0.3]),
    ]
