"""Small input tables for the tests. All rows are synthetic, including the intentionally malformed ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortcast.domain import MODELS
from cohortcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

# The smallest-magnitude id that a double cannot represent exactly.
FLOAT_UNSAFE_ID = -(2**53) - 1

# Seven devices whose expected features can be computed by hand.
WORKED_EXAMPLE = {
    "gender_age_train": [
        (1, "M", 35, "M32-38", 1),
        (2, "F", 24, "F24-26", 2),
        (3, "M", 20, "M22-", 3),
        (4, "F", 50, "F43+", 4),
        (5, "M", 35, "M32-38", 5),
    ],
    "gender_age_test": [(6,), (FLOAT_UNSAFE_ID,)],
    "phone_brand_device_model": [
        (3, 1, "c", "m9"),
        (1, 1, "b", "m1"),
        (2, 2, "a", "m2"),
        (4, 3, "b", "m2"),
        (5, 4, "品牌", "m3"),
        (6, 6, "b", "m1"),
        (7, 99, "a", "m0"),
        (8, FLOAT_UNSAFE_ID, None, "m1"),
    ],
    "device_events": [
        (event_id, device_id, None, None, None)
        for event_id, device_id in [
            (10, 1),
            (11, 1),
            (12, 2),
            (13, 3),
            (14, 6),
            (15, 4),
        ]
    ],
    "app_events": [
        (1, 10, 100, 0),
        (2, 10, 200, 0),
        (3, 11, 100, 1),
        (4, 11, 200, 0),
        (5, 12, 300, 0),
        (6, 12, 100, 0),
        (7, 13, 300, 1),
        (8, 14, 400, 0),
        (9, 14, 300, 0),
        (10, 77, 200, 0),
    ],
    "app_labels": [
        (100, 7),
        (100, 8),
        (200, 7),
        (200, 7),
        (400, 9),
        (400, 5),
        (400, 6),
        (500, 7),
    ],
    "label_categories": [
        (9, None, 1),
        (8, "game", 2),
        (7, "game", 3),
        (5, "finance", 4),
    ],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "007",
    "7",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "\uffee",
    "\U00020bb7",
    "x" * 5000,
]

EDGE_CASE_FILES = {
    ("handsets", "odd.csv"): [
        "",
        '"device_model",note,device_id,phone_brand',
        f'"m ""5"", big",x,{HIGHEST_ID}, spaced ',
        'NA,,"-0012","NULL"',
        "m,x,-12,second report",
        f"m,x,{HIGHEST_ID + 1},too large",
        "m,x,1e3,scientific",
        "m,x,+5,plus sign",
        "m,x, 5,space",
        "m,x,5\n,line break",
        "m,x,٥,other digits",
        "m,x,,no id",
        'm,x,5,"open',
        'm,x,5,in"side',
        '"m"x,x,5,after the quote',
        "m,x,5",
        " ",
        "device_model,note,device_id,phone_brand",
        '"' + 'long ""text"", ' * 20_000 + '",x,77,brand',
        "m,x,2,known device",
    ],
    ("handsets", "header_only.csv"): ["device_id,phone_brand,device_model"],
    ("handsets", "blank.csv"): ["", ""],
    ("handsets", "repeated_name.csv"): [
        "device_id,phone_brand,device_model,phone_brand",
        "1,a,b,c",
    ],
    ("handsets", "broken_header.csv"): ['device_id,"phone_brand,device_model', "1,a,b"],
    ("handsets", "upper_case.csv"): ["Device_id,phone_brand,device_model", "1,a,b"],
    ("events", "odd.csv"): [
        "device_id,event_id",
        "2,-77",
        "3,-77",
        "3,-1",
        "3,-3",
        "NA,-78",
    ],
    ("app_events", "odd.csv"): [
        "app_id,event_id",
        "9,-77",
        "9,-77",
        "9,-78",
        "10,-1",
        "10,-3",
    ],
    ("other", "odd.csv"): [
        "a,b,c,d,user_id,",
        "1,1.5,NA,1.,x,",
        "-2,3,,2,y,",
        f"3,{2**70},NaN,1e5,z,",
        "4,5",
    ],
}

_UNIFORM_PROBABILITIES = [1 / 12] * 12
_ONE_HOT_PROBABILITIES = [1.0] + [0.0] * 11
_INVALID_PROBABILITIES = [
    None,
    [],
    _UNIFORM_PROBABILITIES[1:],
    _UNIFORM_PROBABILITIES + [0.0],
    *(
        [invalid, *_UNIFORM_PROBABILITIES[1:]]
        for invalid in (None, float("nan"), -0.1, 1.5)
    ),
]
_EDGE_CASE_MODEL_NAMES = ["", "007", "Extra_Trees", "a/b=c %", "模型" * 200]
_LARGE_ROW_POS = 2**40


def _with_row_pos(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a non-contiguous ``row_pos`` that exceeds the 32-bit range to each row."""
    return [(_LARGE_ROW_POS + 7 * i, *row) for i, row in enumerate(rows)]


EDGE_CASE_ROWS = {
    "gender_age_train": [
        (1, None, None, "M39+", _LARGE_ROW_POS),
        (2, "F", 20, "a class of one", -5),
        (LOWEST_ID, "M", 40, "M39+", _LARGE_ROW_POS + 9),
    ],
    "gender_age_test": [
        (1,),
        (3,),
        (HIGHEST_ID,),
        *((100 + i,) for i in range(len(EDGE_CASE_TEXTS))),
    ],
    "phone_brand_device_model": _with_row_pos(
        [
            (1, None, None),
            (1, "later", "later"),
            (1, None, None),
            (2, "a", None),
            (2, None, "a"),
            (LOWEST_ID, "", ""),
        ]
        + [(100 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    ),
    "device_events": [
        (-1, 1, datetime(2025, 3, 9, 2, 30, 0, 123456), 0.0, None),
        (-2, 1, None, None, 1e-300),
        (-3, None, datetime(2025, 3, 9, 2, 59, 59, 999999), None, None),
        (-4, 3, datetime(1999, 12, 31, 23), None, None),
        (-5, HIGHEST_ID, None, None, None),
        (-6, None, datetime(2030, 1, 1), None, None),
    ],
    "app_events": _with_row_pos(
        [
            (-1, -1, 1),
            (-1, -1, None),
            (-2, -1, 0),
            (-1, 9, 0),
            (-1, 10, 0),
            (-2, -20, 0),
            (-3, 9, 0),
            (-77, 9, 0),
        ]
        + [(-5, LOWEST_ID, 0), (-5, 0, 0), (-78, 11, 0)]
    ),
    "app_labels": [
        (-1, -1),
        (-1, -1),
        (-1, 0),
        (9, -2),
        (9, -3),
        (10, -4),
        (10, -5),
        (10, -99),
        (11, -6),
        (12, -7),
    ],
    "label_categories": [
        (-1, "game", _LARGE_ROW_POS),
        (0, "Game", -1),
        (-2, "game", -2),
        (-3, None, -3),
        (-4, "", -4),
        (-5, "NA", -5),
    ],
    "csv_lines": _with_row_pos(
        [
            (feed, file_name, line)
            for (feed, file_name), lines in EDGE_CASE_FILES.items()
            for line in lines
        ]
    ),
    "stack_devices": [
        (1, "M39+", _LARGE_ROW_POS),
        (2, "no such class", -1),
        (3, None, -2),
        (HIGHEST_ID, None, -3),
        (4, "F23-", -4),
    ],
    "stored_predictions": _with_row_pos(
        [
            (device_id, model, "test", None, _ONE_HOT_PROBABILITIES)
            for device_id in (1, 2, HIGHEST_ID, 999)
            for model in MODELS
        ]
        + [
            (1, "extra_trees", "train", 2, [0.0] * 12),
            (4, "extra_trees", "", 0, _UNIFORM_PROBABILITIES),
        ]
        + [
            (device_id, "boosted_activity", "train", 0, invalid)
            for device_id in (1, 3)
            for invalid in _INVALID_PROBABILITIES
        ]
        + [
            (1, model, "Train", None, _ONE_HOT_PROBABILITIES)
            for model in _EDGE_CASE_MODEL_NAMES
        ]
    ),
    "fit_predictions": (
        [(1, "extra_trees", "test", 0, 0, _UNIFORM_PROBABILITIES)] * 3
        + [
            (1, "extra_trees", "test", 0, 1, _ONE_HOT_PROBABILITIES),
            (1, "extra_trees", "Test", 1, 0, _ONE_HOT_PROBABILITIES),
        ]
        + [
            (1, "extra_trees", "test", 2, bag, invalid)
            for bag, invalid in enumerate(_INVALID_PROBABILITIES)
        ]
        + [
            (device_id, model, "train", 0, 0, _UNIFORM_PROBABILITIES)
            for device_id in (1, 5)
            for model in [*_EDGE_CASE_MODEL_NAMES[:3], "brand_new"]
        ]
    ),
}


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[column_type]) for column, column_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def read_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").cast(
        to_arrow_table(table_name, []).schema
    )


def write_tables(
    output_dir: Path, tables: Mapping[str, Sequence[tuple] | pa.Table]
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(base_dir: str, output_dir: Path) -> str:
    tables = {
        name: pa.concat_tables(
            [to_arrow_table(name, rows[::-1]), read_table(base_dir, name)]
        )
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(output_dir, tables)
