"""Generate a dirty copy of the sample tables by injecting synthetic data quality issues.

The copy has extra missing values, infinities, edge-case strings and timestamps, very large and negative IDs, and
shuffled rows. Tables that allow duplicates are also skewed: copies of a single row make up a third of the table.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.sources.catalog import SCHEMAS

TABLES_WITHOUT_DUPLICATES = {
    "products",
    "csv_lines",
    "training_set",
    "scored_cases",
    "model_trees",
}
TABLES_WITH_BATCHES = {"scoring_batches", "prediction_log"}

EDGE_CASE_VALUES = {
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e-320],
    pa.int64(): [None, 0, -5],
    pa.string(): [
        None,
        "",
        " ",
        "😀",
        "\uffee",
        "a\x00b",
        "a\rb",
        "a\r\nb",
        "\ufeff",
        '"',
        "\\",
        "#x",
    ],
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 4, 30, 23, 59, 59, 999999),
        datetime(2025, 5, 1),
    ],
}
EDGE_CASE_FILE_NAMES = ["_b é=%41+:{}", "sub/😀{}", ".Ａ[1]*{}.gz", "{}"]
EDGE_CASE_LINES = [
    "#1,d,3,t,w,1,TRUE,1,2,3,4,5,6",
    '1,d,+3,"a""",\\,1,TRUE,1e1,.2,3.,4,5,"6"',
    '1,d,3," x ",w,1,true," 1",2,3,4,5,6',
    "1,d,3,\ufefft\x00u\u2028,w\x85,1,true,1,2,3,4,5,6",
    ",,,,,,,,,,,,,",
    '"",',
    '""',
]


def write_dirty_tables(source_dir: str, output_dir: Path) -> None:
    """Write a dirty copy of every table in ``source_dir`` to ``output_dir``."""
    rng = random.Random(5)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = list(
            {row[table.schema.names[0]]: row for row in table.to_pylist()}.values()
        )
        if name == "csv_lines":
            _inject_file_edge_cases(rows, rng)
        elif name != "model_trees":
            _inject_cell_edge_cases(name, table.schema, rows, rng)
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rows[::20]
            rows += [rows[7]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _inject_file_edge_cases(lines: list[dict], rng: random.Random) -> None:
    file_names = sorted({line["file_name"] for line in lines})
    for line in lines:
        template = EDGE_CASE_FILE_NAMES[
            file_names.index(line["file_name"]) % len(EDGE_CASE_FILE_NAMES)
        ]
        line["file_name"] = template.format(line["file_name"])
        if line["line_no"] and rng.random() < 0.1:
            line["line_text"] = rng.choice(EDGE_CASE_LINES)


def _inject_cell_edge_cases(
    name: str, schema: pa.Schema, rows: list[dict], rng: random.Random
) -> None:
    key_column = schema.names[0]
    required_columns = {
        key_column,
        "model_name",
        *(["batch_id", "product_id"] if name in TABLES_WITH_BATCHES else []),
    }
    for row in rows:
        if rng.random() < 0.2:
            row[key_column] = rng.randrange(-(2**63), 2**63)
        if name in TABLES_WITH_BATCHES:
            row["batch_id"] = (row["batch_id"] - 5) * 2**57
        for field in schema:
            if field.name not in required_columns and rng.random() < 0.08:
                row[field.name] = rng.choice(EDGE_CASE_VALUES.get(field.type, [None]))
