"""Parallel reader for CSV files with multiline quoted values, using one task per file split.

A quote only opens a value at the start of a field, so ``5" m`` is plain text. Each line is a parser state transition:
it ends either inside or outside a quoted value, for each of the two possible initial states. Transitions are composed
within each split, then across the splits of a file, to resolve every line's state and the record it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.csv_text import unquote
from cohortcast.operators.joins import lookup_join
from cohortcast.storage import materialize

SOURCE_POSITION_EXPRS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split_start",
    "monotonically_increasing_id() AS _scan_id",
)

_SPLIT_KEY = ["_file", "_split_start"]
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\r?\z"
_INCOMPLETE_RECORD_PATTERN = rf"\A(?:(?>{_FIELD_PATTERN}),)*+{_OPEN_QUOTE_PATTERN}\z"


def has_only_single_line_records(spark: SparkSession, path: str) -> bool:
    line = F.col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-blank record's ``fields``, ``is_first`` (in its file) and ``SOURCE_POSITION_EXPRS`` columns.

    An unterminated quoted value raises immediately. Text after a closing quote fails the job that reads the record.
    """
    lines = _with_local_quote_states(
        spark.read.text(path, lineSep="\n").selectExpr("value", *SOURCE_POSITION_EXPRS)
    )
    splits = _compute_split_states(lines)
    unterminated_split = splits.filter("is_last AND ends_inside").first()
    if unterminated_split:
        raise ValueError(f"{unterminated_split['_file']} ends inside a quoted value.")

    # Lines before a split's first record start belong to the last record that started in an earlier split.
    record_lines = lookup_join(lines, splits, _SPLIT_KEY).selectExpr(
        "_file",
        "first_start",
        "struct(_split_start, _scan_id, value) AS line",
        "coalesce(if(starts_inside, start_if_inside, start_if_outside), earlier_start) AS start",
    )
    record_lines = record_lines.filter("start IS NOT NULL").selectExpr(
        "_file", "start.*", "start = first_start AS is_first", "line"
    )
    text = F.array_join(F.array_sort(F.collect_list("line"))["value"], "\n")
    records = (
        record_lines.repartition(*_SPLIT_KEY)
        .groupBy(*_SPLIT_KEY, "_scan_id", "is_first")
        .agg(text.alias("text"))
    )

    # Strip trailing blank lines, which were grouped with the preceding record.
    record = F.regexp_extract(
        "text",
        rf"\A(?>(?:{_OPEN_QUOTE_PATTERN}\"|(?!\")[^,\r\n]*+),?)*+(?=[ \r\n]*+\z)",
        0,
    )
    fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )
    error = F.raise_error(
        F.concat(
            "_file", F.lit(" has a malformed record: "), F.left("text", F.lit(200))
        )
    )
    return records.select(
        F.when((record != "") & record.rlike(_COMPLETE_RECORD_PATTERN), fields)
        .otherwise(error)
        .alias("fields"),
        "is_first",
        *_SPLIT_KEY,
        F.row_number()
        .over(Window.partitionBy(*_SPLIT_KEY).orderBy("_scan_id"))
        .cast("bigint")
        .alias("_scan_id"),
    )


def _running_quote_state(
    if_outside: str, if_inside: str, starts_inside: bool, window: Window
) -> Column:
    """Return whether the parser is inside a quoted value after each row, given the row's end state per initial state.

    Each row preserves, toggles or resets the state. The ``flips`` column must hold the running count of toggles.
    """
    reset_offset = F.expr(
        f"if({if_outside} = {if_inside}, int({if_outside}) - flips, NULL)"
    )
    base_offset = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(window), F.lit(int(starts_inside))
    )
    return F.pmod(base_offset + F.col("flips"), F.lit(2)) == 1


def _with_local_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's final quote state and record start position, for both possible initial states of its split."""
    line = F.col("value")
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("_scan_id")
    stays_open = ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _INCOMPLETE_RECORD_PATTERN
    )
    lines = lines.withColumns(
        {
            "opens": line.contains('"') & line.rlike(_INCOMPLETE_RECORD_PATTERN),
            "stays_open": stays_open,
        }
    )
    lines = lines.withColumn(
        "flips", F.count_if(F.expr("opens AND NOT stays_open")).over(window)
    )
    for state, starts_inside in (("outside", False), ("inside", True)):
        lines = lines.withColumn(
            f"open_if_{state}",
            _running_quote_state("opens", "stays_open", starts_inside, window),
        )
        is_record_start = ~F.lag(f"open_if_{state}", default=starts_inside).over(
            window
        ) & line.rlike(r"[^ \r]")
        record_start = F.when(is_record_start, F.struct("_split_start", "_scan_id"))
        lines = lines.withColumn(
            f"start_if_{state}", F.last(record_start, ignorenulls=True).over(window)
        )
    return materialize(lines.drop("opens", "stays_open", "flips"), "lines")


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial and final quote state and prior record starts. Windows run on one row per split."""
    states = F.struct(
        "open_if_outside", "open_if_inside", "start_if_outside", "start_if_inside"
    )
    last_line = F.max_by(states, "_scan_id")
    window = Window.partitionBy("_file").orderBy("_split_start")
    first_starts = (
        F.min(f"start_if_{state}").alias(f"first_if_{state}")
        for state in ("outside", "inside")
    )
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(last_line.alias("end"), *first_starts)
        .withColumn(
            "flips",
            F.count_if(F.expr("end.open_if_outside AND NOT end.open_if_inside")).over(
                window
            ),
        )
        .withColumn(
            "ends_inside",
            _running_quote_state(
                "end.open_if_outside", "end.open_if_inside", False, window
            ),
        )
        .withColumn("starts_inside", F.lag("ends_inside", default=False).over(window))
    )
    last_start = F.expr("if(starts_inside, end.start_if_inside, end.start_if_outside)")
    split_states = splits.select(
        *_SPLIT_KEY,
        "starts_inside",
        "ends_inside",
        F.lead("_split_start").over(window).isNull().alias("is_last"),
        F.min(F.expr("if(starts_inside, first_if_inside, first_if_outside)"))
        .over(window)
        .alias("first_start"),
        F.max(last_start)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_start"),
    )
    return materialize(split_states, "splits")
