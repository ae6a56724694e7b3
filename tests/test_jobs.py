"""End-to-end job tests. A class-frequency baseline replaces the slower learners."""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.csv
import pytest

from cohortcast import cli, queries
from cohortcast.domain import MODELS
from cohortcast.jobs.first_level import train_first_level
from cohortcast.jobs.settings import FULL, QUICK, Settings
from cohortcast.jobs.submissions import write_model_submission
from cohortcast.learners import BoostedTrees, ClassFrequencies, NeuralNet
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import load_table
from tests.tables import WORKED_EXAMPLE, write_tables

RUN_TIME = datetime(2025, 3, 10, 9, 5)

fitted = []
failing_models = set()


@dataclass(frozen=True)
class SpyLearner(ClassFrequencies):
    def fit(self, examples, held_out):
        assert examples.name not in failing_models, "the job was stopped"
        assert not {"gender", "age"} & set(examples.rows.columns)
        fitted.append(examples.name)
        return super().fit(examples, held_out)


SETTINGS = Settings(
    **dict.fromkeys([*MODELS, "stack_boosted", "stack_net"], SpyLearner())
)


def run_and_list_fitted_models(job):
    fitted.clear()
    job()
    return sorted(fitted)


def test_job_retrains_on_changed_sources_and_preserves_other_models(spark, tmp_path):
    tables = ParquetTables(spark, write_tables(tmp_path, WORKED_EXAMPLE))
    output = str(tmp_path / "output")
    train_first_level(tables, output, SETTINGS, ["boosted_handset", "net_handset"])
    write_tables(tmp_path, {"gender_age_test": []})
    store = train_first_level(tables, output, SETTINGS, ["boosted_handset"]).store
    assert sorted(store.read().groupBy("model", "split").count().collect()) == [
        ("boosted_handset", "train", 5),
        ("net_handset", "test", 2),
        ("net_handset", "train", 5),
    ]


def test_submission_reports_unscored_devices(spark, awkward_dir, tmp_path):
    tables = ParquetTables(spark, awkward_dir)
    write_model_submission(
        tables["stored_predictions"],
        tables["stack_devices"],
        "boosted_activity",
        str(tmp_path),
        RUN_TIME,
    )
    assert (3,) in load_table(spark, f"{tmp_path}/unscored_devices").collect()


def test_quick_preset_changes_only_model_size_settings():
    allowed_fields = {
        BoostedTrees: {"depth", "rate", "max_rounds"},
        NeuralNet: {"hidden_layers", "batch_size", "max_epochs", "n_bags"},
    }
    for name in (*MODELS, "stack_boosted", "stack_net"):
        quick, full = getattr(QUICK, name), getattr(FULL, name)
        changed_fields = {
            field for field, _ in asdict(quick).items() - asdict(full).items()
        }
        assert changed_fields <= allowed_fields.get(type(full), {"n_trees"}), name
    assert FULL.stack_boosted.max_bins == FULL.random_forest.max_bins == 256


def test_cli_pauses_and_resumes_net_training(spark, tiny_dir, tmp_path):
    overrides = [
        "n_folds=2",
        "net_activity.hidden_layers=8,8",
        "net_activity.max_epochs=2",
        "net_activity.n_bags=2",
    ]
    command = ["net", "net_activity", "--source", tiny_dir, "--output", str(tmp_path)]
    command += [f"--set={setting}" for setting in overrides]
    store = PredictionStore(spark, f"{tmp_path}/predictions")
    cli.main([*command, "--stop-after", "1"])
    assert store.read().isEmpty()
    with pytest.raises(ValueError, match="other settings or sources"):
        cli.main([*command, "--set", "net_activity.dropout=0.1"])
    cli.main(command)
    report = json.loads((tmp_path / "reports" / "net_activity.json").read_text())
    assert (
        report["n_steps"] == [2] * 4
        and report["seconds"] > 0
        and report["settings"]["batch_size"] == 128
    )
    assert store.read(["net_activity"], "train").count() == sum(
        fold["n_rows"] for fold in report["folds"]
    )


def test_settings_can_be_overridden_by_name():
    assert FULL.changed("extra_trees.n_trees", 5).extra_trees == replace(
        FULL.extra_trees, n_trees=5
    )
    with pytest.raises(ValueError, match="Unknown setting 'trees'"):
        FULL.changed("extra_trees.trees", 5)


def test_cli_builds_features_fits_and_scores(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE)
    output = f"{tmp_path}/out"
    features_path = f"{tmp_path}/out/activity_features"
    overrides = ["--preset", "quick", "--set", "extra_trees.depth=1"]
    cli.main(["features", "--source", source, "--output", output])
    cli.main(
        [
            "fit",
            "--source",
            features_path,
            "--output",
            output,
            "--model",
            "extra_trees",
            *overrides,
        ]
    )
    score_command = [
        "score",
        "--source",
        features_path,
        "--output",
        output,
        "--model-path",
        f"{output}/extra_trees",
    ]
    cli.main(score_command)
    with pytest.raises(FileExistsError):
        cli.main(score_command)
    assert [
        sum(row.probability) for row in spark.read.parquet(f"{output}/scores").collect()
    ] == pytest.approx([1] * 7)


def test_cli_runs_query_by_name(spark, tiny_dir, tmp_path):
    cli.main(["query", "accuracy", "--source", tiny_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == len(MODELS)
    assert all(query.__doc__ for query in queries.get_queries_by_name().values())


def test_cli_trains_with_tuned_settings(spark, tiny_dir, tmp_path):
    overrides = ["--set", "n_folds=2", "--set", "boosted_handset.max_rounds=1"]
    cli.main(
        [
            "tune",
            "boosted_handset",
            "--source",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--grid=depth=1,2",
            *overrides,
        ]
    )
    tuned_args = ["--settings", f"{tmp_path}/settings.json", "--set", "n_folds=2"]
    cli.main(
        [
            "boost",
            "boosted_handset",
            "--source",
            tiny_dir,
            "--output",
            f"{tmp_path}/run",
            *tuned_args,
        ]
    )
    best_report, rerun_report = (
        json.loads(file.read_text())
        for file in tmp_path.rglob("reports/boosted_handset.json")
    )
    assert rerun_report["settings"]["depth"] == best_report["settings"]["depth"] <= 2
    assert rerun_report["log_loss"] == pytest.approx(best_report["log_loss"])


def test_cli_stacks_exported_prediction_files(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(cli.PRESETS, "full", SETTINGS)
    path_args = ["--source", tiny_dir, "--path", f"train.forests={tmp_path}/woods.csv"]
    cli.main(["hand-over", *path_args, "--output", f"{tmp_path}/files"])
    cli.main(
        [
            "stack",
            *path_args,
            "--keyless",
            f"{tmp_path}/files",
            "--device-lists",
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        list(tmp_path.glob("submission_*/part-*"))
        and not (tmp_path / "files" / "train_forests.csv").exists()
    )
