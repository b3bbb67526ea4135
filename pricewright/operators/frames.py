"""DataFrame reshaping and query plan helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.functions.columns import as_struct_type, cols, quote_identifier


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "double",
    keep: Sequence[str] = (),
    pad: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``position`` (the column's index in that list) and ``value``.

    Grouping by position computes a statistic for any number of columns in one scan and keeps the generated code small.
    ``pad`` adds one null value per column, so that every column has a group even if the input is empty.
    """
    if not columns:
        raise ValueError("At least one column is needed")
    if pad:
        df = df.select(*cols(dict.fromkeys([*keep, *columns])))
        df = df.unionByName(
            df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
        )
    cast_exprs = ", ".join(
        f"cast({quote_identifier(name)} as {value_type})" for name in columns
    )
    return df.select(
        *cols(keep),
        F.posexplode(F.expr(f"array({cast_exprs})")).alias("position", "value"),
    )


def pad_positions(df: DataFrame, n_positions: int) -> DataFrame:
    """Append one row per position, with all other columns null, so that every position appears after grouping."""
    positions_df = df.sparkSession.range(0, n_positions, 1, 1).select(
        F.col("id").cast("int").alias("position")
    )
    return df.unionByName(positions_df, allowMissingColumns=True)


def column_name_at(columns: Sequence[str], position_column: str = "position") -> Column:
    """Return an expression that maps the index in ``position_column`` to its name in ``columns``."""
    return F.lit(list(columns))[F.col(position_column)]


def evaluate_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent an expensive expression from being re-evaluated.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same text again for every
    condition. Wrapping the expression in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` as a local relation in the query plan. Missing fields are null."""
    schema = as_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_to_local_table(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a local relation. Use only for results whose size is independent of the input row count."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)
