"""Column expressions for class probability arrays and class labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking the logarithm.
EPSILON = 1e-15


def probability_column_names(n_classes: int, prefix: str = "p") -> list[str]:
    """Return the column names of a flattened probability array: ``p0``, ``p1`` and so on."""
    return [f"{prefix}{index}" for index in range(n_classes)]


def _element_exprs(probability_col: str, n_classes: int) -> list[str]:
    """Return a SQL expression per element. Unlike higher-order functions, unrolled expressions support codegen."""
    return [f"get({probability_col}, {index})" for index in range(n_classes)]


def _clip_expr(expr: str) -> str:
    return f"least(greatest({expr}, {EPSILON!r}D), {1 - EPSILON!r}D)"


def is_valid(probability_col: str, n_classes: int) -> Column:
    """Check that the array has exactly one value in [0, 1] per class. The result is never null."""
    in_range = " AND ".join(
        f"{expr} >= 0 AND {expr} <= 1"
        for expr in _element_exprs(probability_col, n_classes)
    )
    return F.expr(
        f"(array_size({probability_col}) = {n_classes} AND {in_range}) IS TRUE"
    )


def spread(probability_col: str, names: Sequence[str]) -> list[Column]:
    """Flatten the array into one column per element."""
    return [
        F.expr(expr).alias(name)
        for expr, name in zip(_element_exprs(probability_col, len(names)), names)
    ]


def mean(probability_col: str, n_classes: int) -> Column:
    """Aggregate function: return the element-wise mean of the arrays in a group."""
    return F.expr(
        f"array({', '.join(f'avg({expr})' for expr in _element_exprs(probability_col, n_classes))})"
    )


def max_elementwise_range(probability_col: str, n_classes: int) -> Column:
    """Aggregate function: return the largest element-wise range (max - min) of the arrays in a group."""
    ranges = ", ".join(
        f"max({expr}) - min({expr})"
        for expr in _element_exprs(probability_col, n_classes)
    )
    return F.expr(f"array_max(array({ranges}))")


def elementwise_mean(probability_cols: Sequence[str], n_classes: int) -> Column:
    """Return the element-wise mean of a row's non-null arrays. Short arrays are treated as zero-padded."""
    n_arrays = " + ".join(f"int({column} IS NOT NULL)" for column in probability_cols)
    exprs_by_index = zip(
        *(_element_exprs(column, n_classes) for column in probability_cols)
    )
    sums = (
        " + ".join(f"coalesce({expr}, 0D)" for expr in exprs)
        for exprs in exprs_by_index
    )
    return F.expr(f"array({', '.join(f'({total}) / ({n_arrays})' for total in sums)})")


def argmax(probability_col: str) -> Column:
    """Return the 0-based index of the maximum value. Ties resolve to the lowest index."""
    return F.expr(
        f"int(array_position({probability_col}, array_max({probability_col})) - 1)"
    )


def class_probability(probability_col: str, code_col: str, n_classes: int) -> Column:
    """Return the probability for a 0-based class code, after clipping the array and normalizing it to sum to 1."""
    total = " + ".join(
        _clip_expr(expr) for expr in _element_exprs(probability_col, n_classes)
    )
    class_prob = f"get({probability_col}, {code_col})"
    return F.expr(
        f"CASE WHEN {class_prob} IS NOT NULL THEN {_clip_expr(class_prob)} / ({total}) END"
    )


def loss(probability_col: str, code_col: str, n_classes: int) -> Column:
    """Return the per-row log loss. Clipping keeps it finite: about 34.54 for a fully confident wrong prediction."""
    return -F.log(class_probability(probability_col, code_col, n_classes))


def unclipped_log_loss(probability_col: str, code_col: str) -> Column:
    """Return the per-row log loss without clipping or normalizing. It is infinite if the true class has probability 0."""
    class_prob = f"get({probability_col}, {code_col})"
    return F.expr(
        f"CASE WHEN {class_prob} = 0 THEN double('infinity') ELSE -ln({class_prob}) END"
    )


def class_array(classes: Sequence[str]) -> Column:
    return F.lit(list(classes)).cast("array<string>")


def class_code(name: Column | str, classes: Sequence[str]) -> Column:
    """Return the 0-based index of a class name, or null if the name is unknown."""
    name = F.col(name) if isinstance(name, str) else name
    return (F.nullif(F.array_position(class_array(classes), name), F.lit(0)) - 1).cast(
        "int"
    )


def class_name(code_col: Column | str, classes: Sequence[str]) -> Column:
    """Return the class name for a 0-based code. This is the inverse of :func:`class_code`."""
    return F.get(class_array(classes), code_col)


def one_hot_array(code_col: str, n_classes: int) -> Column:
    """One-hot encode a class code as an array with 1 at the class index and 0 elsewhere."""
    indicators = ", ".join(f"int({code_col} = {index})" for index in range(n_classes))
    return F.expr(f"array({indicators})").cast("array<int>")
