"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_struct_type
from pricewright.operators.frames import create_local_table
from pricewright.sources.catalog import SCHEMAS

NAN, INF = math.nan, math.inf


def sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = as_struct_type(schema)
    return create_local_table(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def collect_column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect the values of column ``name``, sorted by column ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write text files without newline translation and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` has exactly the ``expected`` rows, in any order, with a tolerance for floats."""
    actual_rows = sorted(_to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row, tolerance), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names and rows."""
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, _to_tuples(expected))


def _to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
