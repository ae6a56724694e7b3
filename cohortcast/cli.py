"""The command line: ``python -m cohortcast COMMAND --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import ast
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from cohortcast import queries
from cohortcast.domain import MODELS
from cohortcast.jobs import merges, scoring
from cohortcast.jobs.feature_store import FeatureStore
from cohortcast.jobs.first_level import train_first_level
from cohortcast.jobs.holdout import measure_on_reserved
from cohortcast.jobs.loading import load_sources, profile_sources
from cohortcast.jobs.long_runs import BOOSTERS, NETS, run_model
from cohortcast.jobs.promotion import MIN_GAIN, promote_reruns
from cohortcast.jobs.settings import PRESETS, Settings
from cohortcast.jobs.stacking import (
    hand_over,
    run_ensemble,
    run_stacker,
    run_stacker_on_files,
)
from cohortcast.jobs.tuning import tune_booster
from cohortcast.plans.features import activity_features
from cohortcast.session import build_session
from cohortcast.sources.keyless import build_keyless_paths
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.sources.tables import CsvTables, ParquetTables, RawCsvTables, Tables
from cohortcast.storage import create_table, load_table
from cohortcast.streaming import devices, predictions
from cohortcast.streaming.live_scores import keep_scores
from cohortcast.streaming.runner import CATCH_UP, Trigger

FORMATS = {"parquet": ParquetTables, "csv": CsvTables, "raw-csv": RawCsvTables}

# Each streaming job, with the tables that it reads as streams and those that it reads as they stand.
STREAMS = {
    "handsets": (devices.keep_first_handsets, ["phone_brand_device_model"], []),
    "hourly-activity": (devices.watch_hourly_activity, ["device_events"], []),
    "activity": (
        devices.keep_activity_totals,
        ["app_events"],
        ["device_events", "app_labels", "label_categories"],
    ),
    "event-join": (devices.join_event_streams, ["app_events", "device_events"], []),
    "fit-averages": (predictions.keep_fit_averages, ["fit_predictions"], []),
    "log-loss": (
        predictions.keep_log_losses,
        ["stored_predictions"],
        ["stack_devices"],
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.bucketed_events and options.format != "parquet":
        parser.error(
            "--bucketed-events needs Parquet sources. Run the command load first."
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    tables = FORMATS[options.format](build_session(options.master), options.source)
    if options.bucketed_events:
        tables = tables.with_bucketed_events(options.bucketed_events, options.buckets)
    options.run(tables, options)


def _ensemble(tables: Tables, options: argparse.Namespace) -> None:
    """Run the whole flow, from the seven sources to the submission."""
    run_ensemble(
        tables,
        options.output,
        options.run_time,
        _build_settings(options),
        options.with_net,
        options.save_models,
    )


def _first_level(tables: Tables, options: argparse.Namespace) -> None:
    """Cross-validate first-level models and store their probabilities."""
    train_first_level(
        tables,
        options.output,
        _build_settings(options),
        options.models,
        options.folds == "shuffled",
    )


def _stack(tables: Tables, options: argparse.Namespace) -> None:
    """Stack the predictions for stack_devices that were made elsewhere, and write the submission."""
    rest = options.output, options.run_time, _build_settings(options), options.with_net
    if options.keyless or options.path:
        listed = None if options.device_lists else tables["stack_devices"]
        paths = build_keyless_paths(options.keyless or options.source) | dict(
            options.path
        )
        run_stacker_on_files(tables.spark, paths, listed, *rest)
    else:
        run_stacker(tables["stored_predictions"], tables["stack_devices"], *rest)


def _hand_over(tables: Tables, options: argparse.Namespace) -> None:
    """Write stored_predictions as ten keyless CSV sources and two device lists."""
    paths = build_keyless_paths(options.output) | dict(options.path)
    hand_over(
        tables["stored_predictions"],
        tables["stack_devices"],
        paths,
        options.output,
        options.versioned,
    )


def _boost(tables: Tables, options: argparse.Namespace) -> None:
    """Cross-validate one booster, going on from its saved rounds."""
    run_model(
        tables,
        options.output,
        options.booster,
        _build_settings(options),
        options.stop_after,
    )


def _net(tables: Tables, options: argparse.Namespace) -> None:
    """Cross-validate one bagged net, going on from its saved epochs."""
    run_model(
        tables,
        options.output,
        options.net,
        _build_settings(options),
        options.stop_after,
    )


def _holdout(tables: ParquetTables, options: argparse.Namespace) -> None:
    """Run the ensemble without one fold of the labelled devices, and measure every model and the stack on that fold."""
    holdout = measure_on_reserved(
        tables, options.output, _build_settings(options), options.fold
    )
    holdout.losses.orderBy("role", "log_loss").show(truncate=False)


def _tune(tables: Tables, options: argparse.Namespace) -> None:
    """Cross-validate a grid of one booster's settings, and keep the best ones and their predictions."""
    tune_booster(
        tables,
        options.output,
        options.booster,
        dict(options.grid),
        _build_settings(options),
    )


def _load(tables: Tables, options: argparse.Namespace) -> None:
    """Load the seven CSV sources into typed Parquet tables, and show what arrived."""
    profile_sources(load_sources(tables, options.output)).show(100, truncate=False)


def _features(tables: Tables, options: argparse.Namespace) -> None:
    """Store the table of activity features."""
    features = activity_features(
        tables, _build_settings(options).app_row_limit, exact=False
    )
    create_table(features, f"{options.output}/activity_features")


def _fit(tables: Tables, options: argparse.Namespace) -> None:
    """Fit a forest on all train rows of the feature table at --source, and save it."""
    features = load_table(tables.spark, options.source)
    model = scoring.fit_on_all(
        features, getattr(_build_settings(options), options.model)
    )
    model.save(tables.spark, f"{options.output}/{options.model}")


def _score(tables: Tables, options: argparse.Namespace) -> None:
    """Score the feature table at --source with a saved model."""
    scoring.score_table(
        load_table(tables.spark, options.source),
        options.model_path,
        f"{options.output}/scores",
    )


def _refresh_features(tables: Tables, options: argparse.Namespace) -> None:
    """Merge a delivery into the feature store at --output, which the first run starts from the sources."""
    store = FeatureStore(tables, options.output, exact=False)
    store.start()
    store.refresh(
        ParquetTables(tables.spark, options.delivery or options.source)["csv_lines"]
    )


def _score_ensemble(tables: Tables, options: argparse.Namespace) -> None:
    """Score the feature store at --source with a saved ensemble."""
    features = FeatureStore(tables, options.source).read()
    changed = features.filter("action != 'kept'") if options.changed_only else features
    scoring.score_with_ensemble(changed, options.ensemble, f"{options.output}/scores")


def _quarantine(tables: Tables, options: argparse.Namespace) -> None:
    """Set aside the lines of csv_lines that cannot be loaded, and count them per file."""
    merges.quarantine(tables["csv_lines"], options.output)


def _merge_handsets(tables: Tables, options: argparse.Namespace) -> None:
    """Merge delivered handset files into the stored handset table, which the first run starts."""
    handsets = merges.HandsetTable(tables.spark, options.output)
    handsets.start_from(tables["phone_brand_device_model"])
    handsets.merge(tables["csv_lines"])


def _merge_events(tables: Tables, options: argparse.Namespace) -> None:
    """Merge delivered event files into the stored device and app counts, which the first run starts."""
    counts = merges.AppCountTable(tables.spark, options.output)
    counts.start_from(tables["app_events"], tables["device_events"])
    counts.merge(tables["csv_lines"], tables["device_events"])


def _store_predictions(tables: Tables, options: argparse.Namespace) -> None:
    """Write the latest valid rows of stored_predictions to a prediction store."""
    merges.store_predictions(
        tables["stored_predictions"], PredictionStore(tables.spark, options.output)
    )


def _merge_rerun(tables: Tables, options: argparse.Namespace) -> None:
    """Merge the averaged rows of fit_predictions into a prediction store."""
    merges.merge_rerun(
        tables["fit_predictions"], PredictionStore(tables.spark, options.output)
    )


def _promote(tables: Tables, options: argparse.Namespace) -> None:
    """Publish to the store at --output those models of the rerun fit_predictions that beat their stored predictions."""
    devices = ParquetTables(tables.spark, options.labels or options.source)[
        "stack_devices"
    ]
    store = PredictionStore(tables.spark, options.output)
    promote_reruns(tables["fit_predictions"], devices, store, options.min_gain).orderBy(
        "model"
    ).show(truncate=False)


def _stream(tables: ParquetTables, options: argparse.Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    job, streamed, static = STREAMS[options.job]
    inputs = [tables.stream(name, options.max_files_per_batch) for name in streamed] + [
        tables[name] for name in static
    ]
    job(*inputs, options.output, _build_trigger(options)).finish()


def _live_scores(tables: ParquetTables, options: argparse.Namespace) -> None:
    """Keep every device's probabilities current with a saved ensemble, as files of app rows arrive."""
    app_events = tables.stream("app_events", options.max_files_per_batch)
    keep_scores(
        app_events, tables, options.ensemble, options.output, _build_trigger(options)
    ).finish()


def _query(tables: Tables, options: argparse.Namespace) -> None:
    """Run a ready-made query, store its result and show the first rows."""
    result = queries.get_queries_by_name()[options.name](tables.spark, options.source)
    create_table(result, f"{options.output}/{options.name}").show()


def _build_settings(options: argparse.Namespace) -> Settings:
    settings = PRESETS[options.preset]
    for name, value in [*options.settings.items(), *options.set]:
        settings = settings.changed(name, value)
    return settings


def _build_trigger(options: argparse.Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else CATCH_UP


def _assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=VALUE with a number, tuple or None."
        ) from None


def _source_path(text: str) -> tuple[tuple[str, str], str]:
    name, _, path = text.partition("=")
    source = tuple(name.split("."))
    if source not in build_keyless_paths("") or not path:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not SPLIT.SOURCE=PATH, as in train.forests=old/forests.csv."
        )
    return source, path


def _build_parser() -> argparse.ArgumentParser:
    def group() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    locations, training, submitting, keyless, boosting, bucketing, streaming, saved = (
        group() for _ in range(8)
    )
    locations.add_argument("--source", required=True, help="folder of the input tables")
    locations.add_argument(
        "--output", required=True, help="folder below which the results are stored"
    )
    locations.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    training.add_argument(
        "--preset",
        choices=PRESETS,
        default="full",
        help="training budget (default: full)",
    )
    training.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        help="change a setting, as in extra_trees.n_trees=100",
    )
    training.add_argument(
        "--settings",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        help="JSON file of such changes",
    )
    keyless.add_argument(
        "--path",
        type=_source_path,
        action="append",
        default=[],
        help="one source, as SPLIT.SOURCE=PATH",
    )
    boosting.add_argument("booster", choices=BOOSTERS)
    submitting.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time in the submission's name",
    )
    submitting.add_argument(
        "--with-net", action="store_true", help="average in a net as the second level"
    )
    bucketing.add_argument(
        "--bucketed-events",
        help="folder in which to keep and use a bucketed copy of the events",
    )
    bucketing.add_argument(
        "--buckets",
        type=int,
        help="its number of buckets (default: that of shuffle partitions)",
    )
    streaming.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )
    streaming.add_argument("--max-files-per-batch", type=int)
    saved.add_argument(
        "--ensemble", required=True, help="the folder 'models' of an ensemble run"
    )

    parser = argparse.ArgumentParser(
        prog="cohortcast", description="Predict the gender and age group of devices."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: argparse.ArgumentParser, formats: Sequence[str] = ()
    ):
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            parents=[locations, *groups],
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run, format="parquet", bucketed_events=None)
        if formats:
            added.add_argument(
                "--format",
                choices=formats,
                default=formats[0],
                help="how the sources are stored",
            )
        return added

    ensemble = command(
        _ensemble, training, submitting, bucketing, formats=list(FORMATS)
    )
    ensemble.add_argument(
        "--save-models", action="store_true", help="keep every fit, for score-ensemble"
    )
    first_level = command(_first_level, training, bucketing, formats=list(FORMATS))
    first_level.add_argument("--models", nargs="+", choices=MODELS, default=MODELS)
    first_level.add_argument(
        "--folds", choices=["shuffled", "ordered"], default="shuffled"
    )
    stack = command(_stack, training, submitting, keyless)
    stack.add_argument(
        "--keyless", help="folder of keyless CSV sources named SPLIT_SOURCE.csv"
    )
    stack.add_argument(
        "--device-lists",
        action="store_true",
        help="take their ids from SPLIT.devices, not stack_devices",
    )
    command(_hand_over, keyless).add_argument(
        "--versioned",
        action="store_true",
        help="write versions below the paths, which supersede earlier ones",
    )
    command(_boost, boosting, training).add_argument(
        "--stop-after", type=int, help="pause after this many rounds"
    )
    net = command(_net, training)
    net.add_argument("net", choices=NETS)
    net.add_argument("--stop-after", type=int, help="pause after this many epochs")
    command(_holdout, training, bucketing).add_argument(
        "--fold", type=int, default=0, help="the fold to reserve"
    )
    command(_tune, boosting, training).add_argument(
        "--grid",
        type=_assignment,
        action="append",
        required=True,
        help="values to try, as in depth=4,6,7",
    )
    command(_load, formats=["csv", "raw-csv"])
    command(_features, training, bucketing, formats=list(FORMATS))
    command(_fit, training).add_argument(
        "--model", required=True, choices=["extra_trees", "random_forest"]
    )
    command(_score).add_argument("--model-path", required=True)
    command(_refresh_features).add_argument(
        "--delivery", help="folder of csv_lines, if not that of the sources"
    )
    score_ensemble = command(_score_ensemble, saved)
    score_ensemble.add_argument(
        "--changed-only",
        action="store_true",
        help="skip devices that no delivery has changed",
    )
    for run in (
        _quarantine,
        _merge_handsets,
        _merge_events,
        _store_predictions,
        _merge_rerun,
    ):
        command(run)
    promote = command(_promote)
    promote.add_argument(
        "--labels", help="folder of stack_devices, if not that of the rerun"
    )
    promote.add_argument(
        "--min-gain",
        type=float,
        default=MIN_GAIN,
        help="how much lower a rerun's log loss must be",
    )
    command(_stream, streaming).add_argument("job", choices=STREAMS)
    command(_live_scores, saved, streaming)
    command(_query).add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
