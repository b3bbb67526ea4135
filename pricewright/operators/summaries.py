"""Exact summary statistics for numeric and string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions import moments
from pricewright.functions.columns import col, cols, numeric_columns, text_columns
from pricewright.functions.missing import finite_or_null, is_finite, nan_to_null
from pricewright.operators.cleaning import normalise_missing
from pricewright.operators.frames import melt, column_name_at
from pricewright.operators.skew import RANGE_ID, Cuts
from pricewright.storage import checkpoint

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``mean_column``, the mean of the column's non-missing values."""
    return df.agg(
        nan_to_null(moments.mean(nan_to_null(col(column).cast("double")))).alias(
            "mean_column"
        )
    )


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``n_missing`` count and the ``n, mean, std, std_pop, min, max`` of its finite values.

    This is a single mergeable aggregation with one state row per column, so it also supports streaming DataFrames.
    """
    pad = not df.isStreaming
    melted_df = melt(df, columns, pad=pad).withColumns(
        {
            "missing": nan_to_null(F.col("value")).isNull(),
            "value": finite_or_null(F.col("value")),
        }
    )
    value = F.col("value")
    statistics = melted_df.groupBy("position").agg(
        F.count(value).alias("n"),
        (F.count_if("missing") - int(pad)).alias("n_missing"),
        moments.mean(value).alias("mean"),
        moments.sample_deviation(value).alias("std"),
        moments.population_stddev(value).alias("std_pop"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    return statistics.select(column_name_at(columns).alias("column_name"), "*")


def describe(df: DataFrame) -> DataFrame:
    """Summarise the numeric columns in schema order. If there are none, summarise all columns as categorical."""
    summary = (
        describe_numeric(df)
        if numeric_columns(df)
        else describe_categorical(df, df.columns)
    )
    return summary.orderBy(F.array_position(F.lit(df.columns), F.col("column_name")))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name, n, mean, std, min, q25, median, q75, max`` for each numeric column, with exact quartiles.

    Missing values are ignored. Infinite values are included, and any statistic they make undefined is null.
    """
    columns = columns or numeric_columns(df)
    summary = describe_groups(melt(df, columns, pad=True), "value", by=["position"])
    return summary.select(
        column_name_at(columns).alias("column_name"), *summary.columns[1:]
    )


def describe_groups(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe_numeric` statistics for one column per group.

    Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This instead computes
    value counts in a single scan and ranks them within ranges, so large groups are distributed across the cluster.
    """
    value_counts = (
        df.withColumn("_value", nan_to_null(col(column).cast("double")))
        .groupBy(*cols(by), "_value")
        .agg(F.count("_value").alias("_copies"))
        .select(F.struct(*cols(by)), "_value", "_copies")
        .toDF("group", "value", "copies")
    )
    group_stats = _aggregate_ranked_groups(_rank_values(checkpoint(value_counts)))

    n = F.col("n")
    is_constant = finite_or_null(F.col("min")) == F.col("max")
    stddev = F.when(is_constant, 0.0).otherwise(
        nan_to_null(F.sqrt(F.try_divide("squares", n - 1)))
    )
    return group_stats.select(
        "group.*",
        n,
        F.when(is_constant, F.col("min"))
        .otherwise(nan_to_null(F.col("mean")))
        .alias("mean"),
        F.when(n > 1, stddev).alias("std"),
        "min",
        *[
            _interpolate(
                F.col(f"{name}_low"), F.col(f"{name}_high"), (n - 1) * quantile % 1
            ).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        "max",
    )


def _rank_values(value_counts: DataFrame) -> DataFrame:
    """Add each value's 0-based ``first_rank`` within its group, plus the group's count ``n`` and sum ``total``."""
    boundaries = Cuts.sample(value_counts, "group", "value")
    row_count = F.sum("copies")
    value_sum = F.sum(F.col("copies") * F.col("value"))

    # Only hot groups need cross-range offsets and totals; every other group fits in a single range.
    group_window = Window.partitionBy("group")
    range_stats = (
        boundaries.assign(boundaries.in_large_groups(value_counts))
        .groupBy("group", RANGE_ID)
        .agg(row_count.alias("size"), value_sum.alias("total"))
        .select(
            "group",
            RANGE_ID,
            (F.sum("size").over(group_window.orderBy(RANGE_ID)) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("n"),
            F.sum("total").over(group_window).alias("total"),
        )
    )

    range_window = Window.partitionBy("group", RANGE_ID).orderBy("value")
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        boundaries.assign(value_counts)
        .join(F.broadcast(range_stats), ["group", RANGE_ID], "left")
        .withColumns(
            {
                "first_rank": F.coalesce("before", F.lit(0))
                + row_count.over(running_window)
                - F.col("copies"),
                "n": F.coalesce("n", row_count.over(full_window)),
                "total": F.coalesce("total", value_sum.over(full_window)),
            }
        )
    )


def _aggregate_ranked_groups(ranked_df: DataFrame) -> DataFrame:
    """Compute each group's moments, min and max, and the lower and upper values for interpolating each quartile."""
    value = F.col("value")
    frequency = F.col("copies")
    first_rank = F.col("first_rank")
    n = F.col("n")

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when((first_rank <= rank) & (rank < first_rank + frequency), value)
        )

    mean = F.try_divide("total", n)
    return ranked_df.groupBy("group").agg(
        F.max(n).alias("n"),
        F.max(mean).alias("mean"),
        F.sum(frequency * (value - mean) * (value - mean)).alias("squares"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *[
            value_at(F.floor((n - 1) * quantile)).alias(f"{name}_low")
            for name, quantile in QUARTILES.items()
        ],
        *[
            value_at(F.ceil((n - 1) * quantile)).alias(f"{name}_high")
            for name, quantile in QUARTILES.items()
        ],
    )


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high`` at ``fraction``.

    If one endpoint is infinite, the result is that infinity. Opposite infinities give null.
    """
    return (
        F.when(low == high, low)
        .when(is_finite(high - low), low + (high - low) * fraction)
        .otherwise(nan_to_null(low * (1 - fraction) + high * fraction))
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``column_name, n, n_distinct, top_value, top_count`` per string column, or for ``columns`` cast to string.

    Ties for the most frequent value are broken by ascending code point order.
    """
    columns = columns or text_columns(df)
    melted_df = melt(normalise_missing(df), columns, "string", pad=True)
    value_counts = melted_df.groupBy("position", "value").agg(
        F.count("value").alias("copies")
    )
    mode_candidate = F.when(
        F.col("copies") > 0, F.struct((-F.col("copies")).alias("rank"), "value")
    )
    summary = value_counts.groupBy("position").agg(
        F.sum("copies").alias("n"),
        F.count("value").alias("n_distinct"),
        F.min(mode_candidate).alias("top"),
    )
    return summary.select(
        column_name_at(columns).alias("column_name"),
        "n",
        "n_distinct",
        F.col("top.value").alias("top_value"),
        (-F.col("top.rank")).alias("top_count"),
    )
