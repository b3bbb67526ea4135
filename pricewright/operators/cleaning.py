"""Operators to detect, count and drop missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import moments
from pricewright.functions.columns import numeric_columns, quote_identifier
from pricewright.functions.missing import finite_or_null, is_missing, null_if_missing
from pricewright.operators.frames import melt, column_name_at


def normalise_missing(df: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return df.select(*[null_if_missing(field).alias(field.name) for field in df.schema])


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.dropna(subset=[quote_identifier(name) for name in columns or df.columns])


def count_missing_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return an expression that counts null or NaN values per row across ``columns`` (default: all columns)."""
    terms = [is_missing(df.schema[name]).cast("int") for name in columns or df.columns]
    # Sum pairwise to keep the expression tree shallow for tables with thousands of columns.
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return terms[0]


def check_complete(df: DataFrame) -> DataFrame:
    """Check for missing values and return one row of ``n_rows, n_incomplete, n_missing_cells, is_valid``.

    An empty table passes. A failed check sets ``is_valid`` to false instead of raising.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"Expected a Spark DataFrame, not {type(df).__name__}")
    return df.select(count_missing_cells(df).alias("gaps")).agg(
        *_completeness_aggregates(F.col("gaps"))
    )


def completeness_by_stage(df: DataFrame) -> DataFrame:
    """Compute the :func:`check_complete` metrics for all rows (``raw``) and complete rows (``cleaned``) in one scan."""
    n_missing = F.col("gaps")
    stages = {"raw": n_missing, "cleaned": F.when(n_missing == 0, n_missing)}
    stage_results = [
        F.struct(F.lit(stage).alias("stage"), *_completeness_aggregates(counts))
        for stage, counts in stages.items()
    ]
    totals_df = df.select(count_missing_cells(df).alias("gaps")).agg(
        F.array(*stage_results).alias("verdicts")
    )
    return totals_df.select(F.inline("verdicts"))


def _completeness_aggregates(n_missing: Column) -> list[Column]:
    return [
        F.count(n_missing).alias("n_rows"),
        F.count_if(n_missing > 0).alias("n_incomplete"),
        F.coalesce(F.sum(n_missing), F.lit(0)).alias("n_missing_cells"),
        (F.count_if(n_missing > 0) == 0).alias("is_valid"),
    ]


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_missing`` for each column with at least one missing value."""
    totals_df = df.agg(
        F.array(*[F.count_if(is_missing(field)) for field in df.schema]).alias("counts")
    )
    counts_df = totals_df.select(F.posexplode("counts").alias("position", "n_missing"))
    return counts_df.filter(F.col("n_missing") > 0).select(
        column_name_at(df.columns).alias("column_name"), "n_missing"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows by their combination of missing columns: ``missing_columns, n_columns, n_rows, share``."""
    missing_columns = F.concat_ws(
        ",", *[F.when(is_missing(field), field.name) for field in df.schema]
    )
    patterns_df = df.groupBy(
        missing_columns.alias("missing_columns"),
        count_missing_cells(df).alias("n_columns"),
    ).agg(F.count("*").alias("n_rows"))
    return patterns_df.withColumn(
        "share", F.col("n_rows") / patterns_df.agg(F.sum("n_rows")).scalar()
    )


def cleaning_impact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compare each column's count, mean and stddev of finite values before and after dropping incomplete rows."""
    columns = columns or numeric_columns(df)
    melted_df = melt(
        df.withColumn("_complete", count_missing_cells(df) == 0),
        columns,
        keep=["_complete"],
        pad=True,
    )
    stages = {
        "before": finite_or_null(F.col("value")),
        "after": F.when(F.col("_complete"), finite_or_null(F.col("value"))),
    }
    agg_funcs = {"n": F.count, "mean": moments.mean, "std": moments.sample_deviation}
    agg_exprs = {
        f"{name}_{stage}": agg_func(F.col(stage))
        for name, agg_func in agg_funcs.items()
        for stage in stages
    }
    return (
        melted_df.withColumns(stages)
        .groupBy("position")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(column_name_at(columns).alias("column_name"), *agg_exprs)
    )
