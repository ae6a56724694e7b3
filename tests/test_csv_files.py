"""CSV read and write tests. All file contents are synthetic, including the intentionally malformed ones."""

import csv
from datetime import datetime

import pytest
from hypothesis import settings

from cohortcast.domain import CLASSES, MODELS
from cohortcast.plans.predictions import aligned_predictions
from cohortcast.sources.keyless import build_keyless_paths, read_keyless, write_keyless
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_small_df
from tests.tables import read_table

RUN_TIME = datetime(2025, 3, 10, 9, 5)


def write_text_file(output_dir, file_name, text):
    (output_dir / file_name).write_text(text)
    return str(output_dir / file_name)


def test_keyless_files_round_trip_and_reject_row_count_mismatch(
    spark, awkward_dir, many_partitions, tmp_path
):
    tables = ParquetTables(spark, awkward_dir)
    aligned_df = aligned_predictions(
        tables["stored_predictions"], tables["stack_devices"]
    )
    paths = build_keyless_paths(str(tmp_path)) | {
        ("test", "forests"): str(tmp_path / "elsewhere" / "any name.csv")
    }
    devices = write_keyless(aligned_df, paths, len(CLASSES))
    restored = read_keyless(spark, paths, devices, len(CLASSES)).collect()
    assert {
        (row.device_id, row.model): (row.split, row.target, row.probability)
        for row in restored
    } == {
        (row.device_id, model): (row.split, row.target, row[model])
        for row in aligned_df.collect()
        for model in MODELS
    }
    with min((tmp_path / "train_forests.csv").glob("part-*")).open() as first_file:
        assert next(csv.reader(first_file)) == [str(i) for i in range(25)]

    write_text_file(
        tmp_path / "test_net_handset.csv",
        "stray.csv",
        (",".join(map(str, range(12))) + "\n") * 2,
    )
    with pytest.raises(ValueError, match="test_net_handset.csv has .* lines for"):
        read_keyless(spark, paths, None, len(CLASSES))


def test_versioned_write_supersedes_previous_version_without_deleting_files(
    spark, tiny_dir, tmp_path
):
    tables = ParquetTables(spark, tiny_dir)
    paths = build_keyless_paths(str(tmp_path))
    aligned_df = aligned_predictions(
        tables["stored_predictions"], tables["stack_devices"]
    )
    write_keyless(aligned_df, paths, len(CLASSES), versioned=True)
    previous_files = set(tmp_path.rglob("*"))
    subset_df = aligned_df.filter("device_id % 2 = 0")
    with pytest.raises(FileExistsError):
        write_keyless(subset_df, paths, len(CLASSES))
    write_keyless(subset_df, paths, len(CLASSES), versioned=True)
    restored = (
        read_keyless(spark, paths, None, len(CLASSES)).select("device_id").collect()
    )
    assert sorted(restored) == sorted(
        subset_df.select("device_id").collect() * len(MODELS)
    )
    assert previous_files < set(tmp_path.rglob("*"))
