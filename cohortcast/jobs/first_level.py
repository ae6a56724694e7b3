"""Cross-validate the first-level models and populate the prediction store.

Under the output directory, the job writes the feature table, the fold table, ``predictions``, ``reports`` and
the ``progress`` checkpoints of boosters and neural networks.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cohortcast.domain import DEVICE_KEY, MODELS
from cohortcast.jobs.encoders import Encoder
from cohortcast.jobs.loading import load_sources
from cohortcast.jobs.reporting import report_scores
from cohortcast.jobs.settings import FULL, Settings
from cohortcast.jobs.stages import Stage, progress_folder, stamp_of
from cohortcast.learners import Examples, cross_validate
from cohortcast.operators.encoding import get_class_names
from cohortcast.operators.skew import scale_shuffle_partitions
from cohortcast.plans.devices import (
    attach_folds,
    assign_device_folds,
    listed_devices,
    count_devices_per_split,
)
from cohortcast.plans.features import activity_features, handset_features
from cohortcast.session import run_concurrently
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.sources.tables import (
    ALL_SOURCES,
    HANDSET_SOURCES,
    ParquetTables,
    Tables,
)
from cohortcast.storage import materialize, short_lived_scratch

log = logging.getLogger(__name__)

# Models that can be trained without the event tables.
HANDSET_MODELS = ("boosted_handset", "net_handset")


@dataclass(frozen=True)
class FirstLevelResult:
    """Inputs for the second level. ``stamps`` are fingerprints that change whenever a model's predictions change."""

    tables: ParquetTables
    store: PredictionStore
    classes: Sequence[str]
    stamps: Sequence[str]


def train_first_level(
    tables: Tables,
    output_dir: str,
    settings: Settings = FULL,
    models: Sequence[str] = MODELS,
    shuffle_folds: bool = True,
    save_models: bool = False,
) -> FirstLevelResult:
    """Train ``models`` on a shared fold table and store their out-of-fold and test probabilities.

    Only these models' existing predictions are overwritten. A model that has already been trained on the same sources
    with the same settings is skipped, so a restarted job trains only the unfinished models. Of those, boosters and
    neural networks resume from their checkpoints. ``save_models`` also saves all fitted models and their encoders
    in the ``models`` subdirectory.
    """
    unknown_models = [model for model in models if model not in MODELS]
    if unknown_models:
        raise ValueError(
            f"Unknown models {unknown_models}; choose from {', '.join(MODELS)}."
        )
    spark = tables.spark
    sources = get_required_sources(models)
    if not isinstance(tables, ParquetTables):
        tables = load_sources(tables, f"{output_dir}/sources", sources)
    _, signatures, split_counts, classes = run_concurrently(
        spark,
        [
            lambda: tables.require(sources),
            lambda: tables.signatures(sources),
            lambda: count_devices_per_split(listed_devices(tables)),
            lambda: get_class_names(tables["gender_age_train"], "target"),
        ],
    )
    seed = settings.fold_seed if shuffle_folds else None
    features_df, folds_df = run_concurrently(
        spark,
        [
            lambda: _build_feature_table(
                tables, signatures, models, output_dir, settings
            ),
            lambda: _build_fold_table(
                tables, signatures, output_dir, settings.n_folds, seed
            ),
        ],
    )
    store = PredictionStore(spark, f"{output_dir}/predictions")

    def get_dependencies(model: str) -> tuple:
        learner = getattr(settings, model)
        return (
            _get_feature_dependencies(signatures, [model], settings),
            settings.n_folds,
            seed,
            learner,
            save_models,
        )

    def is_finished(model: str) -> bool:
        published_dir = store.model_folder(model)
        return (
            bool(published_dir)
            and Stage(spark, published_dir, get_dependencies(model)).is_finished()
        )

    def train_model(model: str, with_folds_df: DataFrame) -> None:
        learner = getattr(settings, model)
        fingerprint = stamp_of(get_dependencies(model))
        with short_lived_scratch():
            encoder = Encoder.fit(model, features_df)
            log.info(
                "%s: %d features, rows per split %s, %s",
                model,
                encoder.width,
                split_counts,
                learner,
            )
            encoded_df = encoder.transform(with_folds_df)
            examples = Examples(
                encoded_df,
                DEVICE_KEY,
                encoder.columns,
                classes,
                settings.n_folds,
                model,
            )
            fitted_model, predictions_df = cross_validate(
                learner, examples, progress_folder(output_dir, model, fingerprint)
            )
            stored_df = store.replace_model(model, predictions_df)
            metadata = {
                "n_features": encoder.width,
                "n_rows": split_counts,
                "settings": repr(learner),
            }
            report_scores(
                model, stored_df, classes, fitted_model.curve, output_dir, **metadata
            )
            if save_models:
                encoder.save(
                    spark, fitted_model.save(spark, f"{output_dir}/models/{model}").path
                )
        Stage(spark, store.model_folder(model), get_dependencies(model)).mark_finished()

    models = list(dict.fromkeys(models))
    if pending_models := [model for model in models if not is_finished(model)]:
        with scale_shuffle_partitions(features_df), short_lived_scratch():
            with_folds_df = materialize(attach_folds(features_df, folds_df), "folded")
            run_concurrently(
                spark,
                [
                    partial(train_model, model, with_folds_df)
                    for model in pending_models
                ],
            )
    return FirstLevelResult(
        tables, store, classes, [stamp_of(get_dependencies(model)) for model in models]
    )


def get_required_sources(models: Sequence[str]) -> Sequence[str]:
    return HANDSET_SOURCES if set(models) <= set(HANDSET_MODELS) else ALL_SOURCES


def _get_feature_dependencies(
    signatures: Mapping[str, int], models: Sequence[str], settings: Settings
) -> tuple:
    """Return the inputs that these models' features depend on. New events do not invalidate the handset models."""
    sources = get_required_sources(models)
    return [signatures[name] for name in sources], (
        settings.app_row_limit if "app_events" in sources else None
    )


def _build_feature_table(
    tables: Tables,
    signatures: Mapping[str, int],
    models: Sequence[str],
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Build or reuse one feature table for all models in a run; the activity table includes the handset codes."""
    dependencies = _get_feature_dependencies(signatures, models, settings)
    if get_required_sources(models) == HANDSET_SOURCES:
        return Stage(
            tables.spark, f"{output_dir}/handset_features", dependencies
        ).table(lambda: handset_features(tables))
    stage = Stage(tables.spark, f"{output_dir}/activity_features", dependencies)
    return stage.table(
        lambda: activity_features(tables, settings.app_row_limit, exact=False)
    )


def _build_fold_table(
    tables: Tables,
    signatures: Mapping[str, int],
    output_dir: str,
    n_folds: int,
    seed: int | None,
) -> DataFrame:
    folds_dir = f"{output_dir}/folds_{'ordered' if seed is None else 'shuffled'}"
    stage = Stage(
        tables.spark, folds_dir, (signatures["gender_age_train"], n_folds, seed)
    )
    return stage.table(
        lambda: assign_device_folds(tables["gender_age_train"], n_folds, seed)
    )
