"""Queries that validate delivered CSV files and merge them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.csv_text import NULL_MARKERS
from cohortcast.jobs.merges import AppCountTable, HandsetTable, quarantine
from cohortcast.queries.handsets import DEDUPLICATED_HANDSETS_SQL
from cohortcast.sources.deliveries import Delivery
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import new_scratch_path

PARSED_LINES_SQL = """
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file > 1 AS is_data
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                       if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                       FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
                  ] END AS fields
        FROM csv_lines WHERE line != ''
    )
    WINDOW file AS (PARTITION BY feed, file_name ORDER BY row_pos)
"""

_IS_BIGINT_SQL = (
    "(regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)"
)

_IS_DECIMAL_SQL = "regexp_full_match(field, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')"

VALIDATED_LINES_SQL = f"""
    SELECT *, CASE
        WHEN header IS NULL OR list_unique(header) < len(header) OR NOT list_has_all(header, needed) THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) != len(header) THEN 'field_count'
        WHEN len([field FOR field IN ids IF NOT {_IS_BIGINT_SQL}]) > 0 THEN 'id'
    END AS reason
    FROM (
        SELECT *, CASE feed WHEN 'handsets' THEN ['device_id', 'phone_brand', 'device_model']
                            WHEN 'events' THEN ['event_id', 'device_id']
                            WHEN 'app_events' THEN ['event_id', 'app_id'] ELSE [] END AS needed,
               [fields[list_position(header, name)] FOR name IN needed IF suffix(name, '_id')] AS ids
        FROM ({PARSED_LINES_SQL}) WHERE is_data
    )
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: every rejected CSV line with its rejection reason."""
    return quarantine(
        ParquetTables(spark, data_dir)["csv_lines"],
        new_scratch_path(spark, "quarantine"),
    )


REJECTED_LINES_SQL = f"SELECT row_pos, feed, file_name, line, reason FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL"


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the delivered handset files with an explicit schema, matching columns by header name."""
    delivery = Delivery(
        ParquetTables(spark, data_dir)["csv_lines"].filter("feed = 'handsets'")
    )
    delivery.set_aside_rejected(new_scratch_path(spark, "rejected"))
    return delivery.accepted("handsets")


DELIVERED_HANDSETS_SQL = f"""
    SELECT row_pos, file_name, try_cast(ids[1] AS BIGINT) AS device_id,
           if(brand IN {NULL_MARKERS}, NULL, brand) AS phone_brand,
           if(model IN {NULL_MARKERS}, NULL, model) AS device_model
    FROM (
        SELECT *, fields[list_position(header, 'phone_brand')] AS brand,
               fields[list_position(header, 'device_model')] AS model
        FROM ({VALIDATED_LINES_SQL}) WHERE feed = 'handsets' AND reason IS NULL
    )
"""


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file, to detect schema drift between files."""
    return Delivery(ParquetTables(spark, data_dir)["csv_lines"]).inferred_columns()


INFERRED_COLUMNS_SQL = f"""
    SELECT feed, file_name, column_pos::INT AS column_pos, any_value(header[column_pos + 1]) AS column_name,
           count(*) FILTER (is_data) AS n_rows, count(*) FILTER (is_data AND NOT has_value) AS n_null,
           CASE WHEN bool_and({_IS_BIGINT_SQL}) FILTER (has_value) THEN 'bigint'
                WHEN bool_and({_IS_DECIMAL_SQL}) FILTER (has_value) THEN 'double'
                WHEN bool_or(has_value) THEN 'string' END AS inferred_type
    FROM (
        SELECT *, is_data AND field NOT IN {NULL_MARKERS} AS has_value
        FROM (
            SELECT *, unnest(fields) AS field, unnest(range(len(fields))) AS column_pos
            FROM ({PARSED_LINES_SQL}) WHERE len(fields) = len(header)
        )
    )
    GROUP BY feed, file_name, column_pos
"""


def handset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered handset files into the handset table and return it, keeping each device's earliest report."""
    tables = ParquetTables(spark, data_dir)
    handset_table = HandsetTable(spark, new_scratch_path(spark, "handsets"))
    handset_table.start_from(tables["phone_brand_device_model"])
    handset_table.merge(tables["csv_lines"])
    return handset_table.read()


MERGED_HANDSETS_SQL = f"""
    SELECT device_id, phone_brand, device_model, 'existing' AS origin FROM ({DEDUPLICATED_HANDSETS_SQL})
    UNION ALL
    SELECT device_id, phone_brand, device_model, 'delivered'
    FROM ({DELIVERED_HANDSETS_SQL}) WHERE device_id NOT IN (SELECT device_id FROM phone_brand_device_model)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_pos) = 1
"""


def event_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered event files into the stored counts per device and app, and return the updated table."""
    tables = ParquetTables(spark, data_dir)
    app_count_table = AppCountTable(spark, new_scratch_path(spark, "app_counts"))
    app_count_table.start_from(tables["app_events"], tables["device_events"])
    app_count_table.merge(tables["csv_lines"], tables["device_events"])
    return app_count_table.read()


MERGED_APP_COUNTS_SQL = f"""
    WITH accepted AS (
        SELECT feed, row_pos, try_cast(ids[1] AS BIGINT) AS event_id, try_cast(ids[2] AS BIGINT) AS other_id
        FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL
    ), all_events AS (
        SELECT event_id, device_id, false AS new_event FROM device_events
        UNION ALL
        SELECT event_id, arg_min(other_id, row_pos), true FROM accepted
        WHERE feed = 'events' AND event_id NOT IN (SELECT event_id FROM device_events) GROUP BY event_id
    ), all_app_rows AS (
        SELECT event_id, app_id, false AS new_row FROM app_events
        UNION ALL
        SELECT event_id, other_id, true FROM accepted WHERE feed = 'app_events'
    )
    SELECT device_id, app_id, count(*) AS n_rows, count(*) FILTER (new_event OR new_row) AS n_added
    FROM all_app_rows JOIN all_events USING (event_id) WHERE device_id IS NOT NULL GROUP BY ALL
"""
