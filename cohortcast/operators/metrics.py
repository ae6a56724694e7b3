"""Evaluation metrics for predicted class probabilities, optionally computed per group.

Every metric reads a ``probability`` array ordered like ``classes``. The ``label`` column may hold class names,
integer codes that start at ``first_code``, or one-hot arrays. Rows whose label matches no class are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from cohortcast.functions import probability as P


def with_class_code(
    rows: DataFrame, label: str, classes: Sequence[str], first_code: int = 0
) -> DataFrame:
    """Add the 0-based ``class_code`` and drop rows whose label is not a known class."""
    label_type = rows.schema[label].dataType
    if isinstance(label_type, StringType):
        code = P.class_code(label, classes)
    elif isinstance(label_type, IntegralType):
        code = F.col(label) - first_code
    elif isinstance(label_type, ArrayType):
        code = F.array_position(F.col(label).cast("array<double>"), 1.0) - 1
    else:
        raise TypeError(
            f"Labels must be names, codes or indicator lists, not {label_type.simpleString()}."
        )
    return rows.withColumn("class_code", code.try_cast("int")).filter(
        f"class_code >= 0 AND class_code < {len(classes)}"
    )


def log_loss(
    rows: DataFrame,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    first_code: int = 0,
) -> DataFrame:
    """Compute ``n_rows`` and mean ``log_loss``, with probabilities clipped away from 0 and 1 and renormalised."""
    loss = P.loss("probability", "class_code", len(classes))
    grouped = with_class_code(rows, label, classes, first_code).groupBy(*by)
    return grouped.agg(F.count("*").alias("n_rows"), F.avg(loss).alias("log_loss"))


def raw_log_loss(
    rows: DataFrame,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    first_code: int = 0,
) -> DataFrame:
    """Compute the unclipped ``log_loss``.

    ``n_zero`` counts the rows that give the true class zero probability, which makes the loss infinite.
    ``finite_log_loss`` is the mean over the remaining rows.
    """
    losses = with_class_code(rows, label, classes, first_code).withColumn(
        "_loss", P.unclipped_log_loss("probability", "class_code")
    )
    is_infinite = F.col("_loss") == float("inf")
    return losses.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_infinite).alias("n_zero"),
        F.avg("_loss").alias("log_loss"),
        F.avg(F.when(~is_infinite, F.col("_loss"))).alias("finite_log_loss"),
    )


def accuracy(
    rows: DataFrame,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    first_code: int = 0,
) -> DataFrame:
    """Compute ``accuracy`` as ``n_correct / n_rows``, taking the most probable class as the prediction."""
    is_correct = P.argmax("probability") == F.col("class_code")
    grouped = with_class_code(rows, label, classes, first_code).groupBy(*by)
    counts = grouped.agg(
        F.count("*").alias("n_rows"), F.count_if(is_correct).alias("n_correct")
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_rows"))


def confusion_matrix(
    rows: DataFrame,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    first_code: int = 0,
) -> DataFrame:
    """Count ``n_rows`` per ``target`` and ``predicted`` class, with each cell's ``share`` of its target class."""
    predictions = with_class_code(rows, label, classes, first_code).withColumn(
        "_likeliest", P.argmax("probability")
    )
    cell_counts = predictions.groupBy(*by, "class_code", "_likeliest").agg(
        F.count("*").alias("n_rows")
    )
    # Each window partition is one row of the matrix, so it holds at most one record per class.
    class_total = F.sum("n_rows").over(Window.partitionBy(*by, "class_code"))
    return cell_counts.select(
        *by,
        P.class_name("class_code", classes).alias("target"),
        P.class_name("_likeliest", classes).alias("predicted"),
        "n_rows",
        (F.col("n_rows") / class_total).alias("share"),
    )


def calibration(
    rows: DataFrame,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
    first_code: int = 0,
    n_bins: int = 10,
) -> DataFrame:
    """Compute the ``mean_probability`` and ``observed_share`` of each class per probability ``bin``.

    Bins have equal width, and a probability of 1 falls in the last bin.
    """
    labelled_df = with_class_code(rows, label, classes, first_code)
    exploded_df = labelled_df.select(
        "*", F.posexplode("probability").alias("_class", "_p")
    )
    bins = exploded_df.groupBy(
        *by, "_class", F.expr(f"least(int(_p * {n_bins}), {n_bins - 1})").alias("bin")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_class") == F.col("class_code")).alias("n_true"),
        F.avg("_p").alias("mean_probability"),
    )
    decoded_df = bins.withColumn(
        "_class", P.class_name("_class", classes)
    ).withColumnRenamed("_class", "class_name")
    return decoded_df.withColumn("observed_share", F.col("n_true") / F.col("n_rows"))
