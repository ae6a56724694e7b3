"""Ensemble the ``probability`` arrays of several fits or models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import probability as P
from cohortcast.storage import materialize


def average(
    df: DataFrame, keys: Sequence[str], n_classes: int, *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs`` and the element-wise mean ``probability`` per key, without renormalising."""
    return df.groupBy(*keys).agg(
        *extra_aggs, P.mean("probability", n_classes).alias("probability")
    )


def align_predictions(
    predictions: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot predictions to one row per key, with a probability column named after each ``model``.

    ``complete`` is true if the key has exactly one prediction from every model. Models not in ``models`` are ignored.
    """
    is_model = {model: F.col("model") == model for model in models}
    pivot_cols = [
        F.first(F.when(is_model[model], F.col("probability")), ignorenulls=True).alias(
            model
        )
        for model in models
    ]
    counts = F.array(*(F.count_if(is_model[model]) for model in models))
    is_complete = counts == F.lit([1] * len(models)).cast("array<bigint>")
    return (
        predictions.filter(F.col("model").isin(*models))
        .groupBy(*keys)
        .agg(*pivot_cols, is_complete.alias("complete"))
    )


def meta_feature_names(models: Sequence[str], n_classes: int) -> list[str]:
    return [
        name
        for model in models
        for name in P.probability_column_names(n_classes, f"{model}_p")
    ]


def build_meta_features(
    aligned_df: DataFrame, models: Sequence[str], n_classes: int
) -> DataFrame:
    """Expand each model's probability array into one numeric column per class, as input to a stacking meta-learner."""
    feature_exprs = [
        f"get({model}, {i}) AS {model}_p{i}"
        for model in models
        for i in range(n_classes)
    ]
    return aligned_df.selectExpr("*", *feature_exprs).drop(*models)


class MixingStep(NamedTuple):
    weights: list[float]
    log_loss: float


def fit_mixing_weights(
    aligned_df: DataFrame,
    models: Sequence[str],
    label_col: str,
    n_classes: int,
    iterations: int,
) -> list[MixingStep]:
    """Estimate the mixture weights that minimise log loss, using expectation maximisation.

    Returns the initial step (uniform weights) and one step per iteration, or an empty list if there are no rows. Each
    iteration is a single aggregation over a narrow table of each model's probability for the true class, whose code is
    in ``label_col``.
    """
    likelihoods = aligned_df.select(
        *(
            P.class_probability(model, label_col, n_classes).alias(model)
            for model in models
        )
    )
    likelihoods = materialize(likelihoods, "chances").persist()
    weights = [1 / len(models)] * len(models)
    steps = []
    try:
        for _ in range(iterations + 1):
            mixture_expr = " + ".join(
                f"{weight!r}D * {model}" for weight, model in zip(weights, models)
            )
            mixture_df = likelihoods.selectExpr("*", f"{mixture_expr} AS _mix")
            loss, *multipliers = mixture_df.selectExpr(
                "avg(-ln(_mix))", *(f"avg({model} / _mix)" for model in models)
            ).first()
            if loss is None:
                break
            steps.append(MixingStep(weights, loss))
            weights = [
                weight * multiplier for weight, multiplier in zip(weights, multipliers)
            ]
    finally:
        likelihoods.unpersist()
    return steps
