"""Queries that evaluate individual learners: baselines, learning curves, model persistence and comparisons.

Folds are assigned in source order. Queries that fit a single model hold out fold 0 and label its devices 'held_out'.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import (
    ACTIVITY_FEATURES,
    CLASSES,
    DEVICE_KEY,
    HANDSET_CODES,
    MODELS,
    TRAIN,
)
from cohortcast.functions import probability as P
from cohortcast.jobs import experiments
from cohortcast.jobs.scoring import fit_on_all, score_table
from cohortcast.jobs.settings import QUICK
from cohortcast.jobs.stacking import second_level_examples
from cohortcast.learners import (
    BoostedStumps,
    ClassFrequencies,
    Examples,
    Model,
    cross_validate,
)
from cohortcast.learners.mllib import Perceptron
from cohortcast.learners.stopping import CURVE_SCHEMA
from cohortcast.ml import BoostedTreesClassifier, VocabularyIndexer
from cohortcast.operators.encoding import get_class_names
from cohortcast.operators.folds import split_fold
from cohortcast.operators.grouping import union_all
from cohortcast.operators.scaling import Scaler
from cohortcast.operators.skew import materialise_if_large, scale_shuffle_partitions
from cohortcast.plans.devices import attach_folds, assign_device_folds, listed_devices
from cohortcast.plans.features import activity_features
from cohortcast.plans.handsets import attach_handsets
from cohortcast.plans.matrices import with_log_scaled_totals
from cohortcast.plans.predictions import aligned_predictions, explode_by_class
from cohortcast.queries.folds import ORDERED_FOLDS_SQL
from cohortcast.queries.handsets import HANDSET_FEATURES_SQL
from cohortcast.queries.predictions import ALIGNED_PREDICTIONS_SQL
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import materialize, new_scratch_path, create_small_df

HELD_OUT_FOLD = 0


def oof_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline out-of-fold and fold-averaged probabilities from smoothed class frequencies per brand."""
    examples = experiments.build_handset_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )
    _, predictions = cross_validate(ClassFrequencies(by=["phone_brand"]), examples)
    return explode_by_class(predictions, examples.classes).select(
        *DEVICE_KEY, "class_name", "fold", "probability"
    )


_CLASS_FREQUENCIES_SQL = """
    WITH uses AS (
        SELECT *, unnest(range(5)) AS fit FROM ({examples})
    ), asked AS (
        SELECT *, unnest({classes}) AS class_name FROM uses WHERE fold IS NULL OR fold = fit
    ), per_category AS (
        SELECT fit, category, count(*) AS in_category FROM uses WHERE fold != fit GROUP BY ALL
    ), per_class AS (
        SELECT fit, category, target AS class_name, count(*) AS in_class FROM uses WHERE fold != fit GROUP BY ALL
    )
    SELECT split, device_id, class_name, fold,
           avg((coalesce(in_class, 0) + 1) / (coalesce(in_category, 0) + len({classes}))) AS probability
    FROM asked LEFT JOIN per_category USING (fit, category) LEFT JOIN per_class USING (fit, category, class_name)
    GROUP BY split, device_id, class_name, fold
"""

BRAND_BASELINE_SQL = _CLASS_FREQUENCIES_SQL.format(
    classes="(SELECT list(DISTINCT target) FROM gender_age_train)",
    examples=f"""
        SELECT split, device_id, target, phone_brand AS category, fold
        FROM ({HANDSET_FEATURES_SQL}) LEFT JOIN ({ORDERED_FOLDS_SQL}) USING (device_id, target)
    """,
)


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the stacking baseline: smoothed class frequencies grouped by the six models' soft vote."""
    tables = ParquetTables(spark, data_dir)
    aligned = aligned_predictions(tables["stored_predictions"], tables["stack_devices"])
    blended = aligned.withColumn("blend", P.elementwise_mean(MODELS, len(CLASSES)))
    votes = materialize(
        blended.withColumn("vote", P.argmax("blend")).drop("blend"), "aligned"
    )
    examples = second_level_examples(
        votes, votes.filter(F.col("split") == TRAIN), CLASSES, QUICK.n_folds
    )
    _, predictions = cross_validate(ClassFrequencies(by=["vote"]), examples)
    return explode_by_class(predictions, CLASSES).select(
        *DEVICE_KEY, "class_name", "fold", "probability"
    )


_BLEND_SQL = ", ".join(
    f"({' + '.join(f'{model}_p{class_index}' for model in MODELS)}) / 6"
    for class_index in range(len(CLASSES))
)

VOTE_BASELINE_SQL = _CLASS_FREQUENCIES_SQL.format(
    classes=list(CLASSES),
    examples=f"""
        SELECT split, device_id, target, list_position(blend, list_max(blend)) AS category,
               if(target IS NULL, NULL, ntile(5) OVER (PARTITION BY target ORDER BY row_pos) - 1)::INT AS fold
        FROM (SELECT split, device_id, [{_BLEND_SQL}] AS blend FROM ({ALIGNED_PREDICTIONS_SQL}))
        JOIN stack_devices USING (device_id)
    """,
)


def boosted_fixed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with boosted trees trained without early stopping, so held-out devices cannot leak into the fit."""
    examples = _load_activity_examples(spark, data_dir)
    with scale_shuffle_partitions(examples.rows):
        model = replace(QUICK.boosted_activity, patience=None).fit(
            examples, [HELD_OUT_FOLD]
        )
    n_rounds = F.lit(model.rounds_used[0]).alias("n_rounds")
    return _predict_held_out(model, examples).select(
        *DEVICE_KEY, "class_name", n_rounds, "probability"
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with ten rounds of exact-split stumps fitted on all training devices, reproducibly on any cluster."""
    features = materialize(
        activity_features(ParquetTables(spark, data_dir), exact=False), "features"
    )
    model = fit_on_all(features, BoostedStumps())
    return explode_by_class(model.predict(features), model.classes).select(
        *DEVICE_KEY, "class_name", "probability"
    )


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handset booster's training and validation loss per fold and round, with early stopping."""
    examples = experiments.build_handset_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )
    learner = replace(QUICK.boosted_handset, max_rounds=10, patience=2)
    curve = create_small_df(
        spark, learner.fit(examples, range(examples.n_folds)).curve, CURVE_SCHEMA
    )
    stopping_cols = F.lit(learner.patience).alias("patience"), F.lit(
        learner.max_rounds
    ).alias("max_rounds")
    return curve.select(
        "fold",
        F.col("step").alias("round"),
        "train_loss",
        "valid_loss",
        "is_best",
        *stopping_cols,
    )


def predict_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one booster's held-out predictions at its first, best and last rounds, without refitting.

    Ten rounds at depth 3 and learning rate 1.2 are aggressive enough to overfit a small dataset.
    """
    examples = _load_activity_examples(spark, data_dir)
    model = replace(QUICK.boosted_activity, depth=3, rate=1.2, max_rounds=10).fit(
        examples, [HELD_OUT_FOLD]
    )
    _, held_out = split_fold(examples.rows, HELD_OUT_FOLD)
    staged_predictions = union_all(
        model.first_rounds(n_rounds)
        .predict(held_out)
        .withColumns({"stage": F.lit(stage), "n_rounds": F.lit(n_rounds)})
        for stage, n_rounds in (
            ("first", 1),
            ("best", model.rounds_used[0]),
            ("last", model.rounds_run[0]),
        )
    )
    return explode_by_class(staged_predictions, examples.classes).select(
        "stage", "device_id", "class_name", "n_rounds", "probability"
    )


def net_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one handset network's loss and accuracy per epoch, for up to 20 epochs with early-stopping patience 5."""
    examples = experiments.build_handset_matrix_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )
    model = replace(QUICK.net_handset, n_bags=1, max_epochs=20, patience=5).fit(
        examples, [HELD_OUT_FOLD]
    )
    return (
        create_small_df(spark, model.curve, CURVE_SCHEMA)
        .drop("fold", "bag")
        .withColumnRenamed("step", "epoch")
    )


def training_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handset network's best held-out loss when trained on 1/64, 1/16, 1/4 and all of the other folds."""
    examples = experiments.build_handset_matrix_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )
    curve = experiments.vary_training_size(
        examples, replace(QUICK.net_handset, n_bags=1), HELD_OUT_FOLD
    )
    return curve.withColumnRenamed("best_step", "best_epoch")


def app_matrix_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on handset, app and label indicators instead of activity totals; predict with its best epoch."""
    examples, matrix = experiments.build_app_matrix_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )
    model = replace(QUICK.net_activity, n_bags=1, max_epochs=10, keep_best=True).fit(
        examples, [HELD_OUT_FOLD]
    )
    scores = model.predict_blocked(
        experiments.select_unseen_rows(matrix.head.rows, HELD_OUT_FOLD),
        matrix.blocks,
        matrix.key,
    )
    return explode_by_class(scores, examples.classes).select(
        *DEVICE_KEY, "class_name", "probability"
    )


def mllib_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an MLlib pipeline that predicts class probabilities from raw brand and model names.

    ``first_round_probability`` comes from the same loaded pipeline, with the booster's round limit set to 1.
    """
    tables = ParquetTables(spark, data_dir)
    path = new_scratch_path(spark, "pipeline")
    train = tables["gender_age_train"]
    code_cols = ["brand_code", "model_code"]
    classes = get_class_names(train, "target")
    folds = assign_device_folds(train, QUICK.n_folds)
    devices = attach_folds(
        attach_handsets(listed_devices(tables), tables["phone_brand_device_model"]),
        folds,
    )
    training_cols = {
        "label": P.class_code("target", classes),
        "held_out": F.col("fold") == HELD_OUT_FOLD,
    }
    devices = materialize(devices.withColumns(training_cols), "devices")
    stages = [
        VocabularyIndexer(inputCols=list(HANDSET_CODES), outputCols=code_cols),
        VectorAssembler(inputCols=code_cols, outputCol="features"),
        BoostedTreesClassifier.like(
            QUICK.boosted_handset, validationIndicatorCol="held_out"
        ),
    ]
    Pipeline(stages=stages).fit(devices).save(path)

    pipeline_model = PipelineModel.load(path)
    booster = pipeline_model.stages[-1]
    probability_cols = ["probability", "first_round_probability"]
    first_round_params = {
        booster.roundLimit: 1,
        booster.probabilityCol: probability_cols[1],
        booster.predictionCol: "",
    }
    scores = booster.transform(
        pipeline_model.transform(
            experiments.select_unseen_rows(devices, HELD_OUT_FOLD)
        ),
        first_round_params,
    )
    scores = scores.withColumns(
        {name: vector_to_array(name) for name in probability_cols}
    )
    return explode_by_class(scores, classes, probability_cols).select(
        *DEVICE_KEY, "class_name", *probability_cols
    )


def neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with MLlib's two-hidden-layer perceptron on scaled activity features. Needs no Python workers."""
    examples = _load_activity_examples(spark, data_dir)
    log_scaled = with_log_scaled_totals(examples.rows)
    examples = replace(
        examples,
        rows=Scaler.fit(
            log_scaled.filter(F.col("split") == TRAIN), ACTIVITY_FEATURES
        ).transform(log_scaled),
    )
    model = Perceptron(hidden_layers=(32, 16), max_iterations=40).fit(
        examples, [HELD_OUT_FOLD]
    )
    return _predict_held_out(model, examples).select(
        *DEVICE_KEY, "class_name", "probability"
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batch predictions from a saved and reloaded random forest, and join them to the in-memory model's."""
    examples = _load_activity_examples(spark, data_dir)
    output_dir = new_scratch_path(spark, "batch_predict")
    with scale_shuffle_partitions(examples.rows):
        model = QUICK.random_forest.fit(examples, [HELD_OUT_FOLD])
        model.save(spark, f"{output_dir}/model")
        unseen = experiments.select_unseen_rows(examples.rows, HELD_OUT_FOLD)
        batch_scores = score_table(
            unseen, f"{output_dir}/model", f"{output_dir}/scores"
        )
        joined = materialise_if_large(
            batch_scores.join(
                model.predict(unseen, "fitted_probability"), list(DEVICE_KEY)
            ),
            "scores",
        )
    joined = joined.withColumn(
        "top", P.class_name(P.argmax("probability"), model.classes)
    )
    probability_cols = ["probability", "fitted_probability"]
    return explode_by_class(joined, model.classes, probability_cols).selectExpr(
        *DEVICE_KEY, "class_name", *probability_cols, "class_name = top AS is_top"
    )


def pluggable_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the class prior, random forest and extra trees on the same folds, and score each fold."""
    learners = {
        "class_prior": ClassFrequencies(),
        "random_forest": QUICK.random_forest,
        "extra_trees": QUICK.extra_trees,
    }
    return experiments.compare_learners(
        _load_activity_examples(spark, data_dir), learners
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the random forest's out-of-fold loss when each engineered feature group is dropped."""
    return experiments.ablate_features(
        _load_activity_examples(spark, data_dir), QUICK.random_forest
    )


def _load_activity_examples(spark: SparkSession, data_dir: str) -> Examples:
    return experiments.build_activity_examples(
        ParquetTables(spark, data_dir), QUICK.n_folds
    )


def _predict_held_out(model: Model, examples: Examples) -> DataFrame:
    return explode_by_class(
        model.predict(experiments.select_unseen_rows(examples.rows, HELD_OUT_FOLD)),
        examples.classes,
    )
