"""Approximate, bounded-memory summaries using Spark's mergeable sketches. Sketches are shuffled, not raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, numeric_columns, text_columns
from pricewright.functions.missing import finite_or_null
from pricewright.operators.frames import melt, column_name_at
from pricewright.operators.summaries import QUARTILES

# Sketch sizes and their error bounds.
_QUARTILE_SKETCH_SIZE = 8_192  # rank error within 0.04% of the count
_HLL_BITS = 14  # distinct counts with a standard error of 0.8%
_MAX_TRACKED_ITEMS = 10_000  # frequency error within 0.03% of the count
_DAILY_SKETCH_SIZE = 800  # rank error within 0.4% of the count

# Partitions per first-stage merge. Merging in two stages keeps one task from receiving a sketch from every partition.
_MERGE_FAN_IN = 512


def approx_describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute exact ``n, mean, std, min, max`` and approximate quartiles of each column's finite values in one scan."""
    columns = columns or numeric_columns(df)
    value = F.col("value")
    melted_df = melt(df, columns, pad=True).withColumn("value", finite_or_null(value))
    partial_aggs = _group_by_column_and_partition_bucket(melted_df).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.kll_sketch_agg_double(value, _QUARTILE_SKETCH_SIZE).alias("sketch"),
    )
    n = F.col("n")
    column_window = Window.partitionBy("position")
    overall_mean = F.try_divide(
        F.sum(n * F.col("mean")).over(column_window), F.sum(n).over(column_window)
    )
    sum_of_squares = F.sum(
        n * (F.col("variance") + F.pow(F.col("mean") - F.col("overall"), 2))
    )
    is_constant = F.min("min") == F.max("max")
    summary = (
        partial_aggs.withColumn("overall", overall_mean)
        .groupBy("position")
        .agg(
            F.sum(n).alias("n"),
            F.when(is_constant, F.min("min")).otherwise(F.min("overall")).alias("mean"),
            F.sqrt(
                F.try_divide(
                    F.when(is_constant, 0.0).otherwise(sum_of_squares), F.sum(n) - 1
                )
            ).alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_double("sketch", _QUARTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quartiles = [
        F.when(
            n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
        ).alias(name)
        for name, quantile in QUARTILES.items()
    ]
    return summary.select(
        column_name_at(columns).alias("column_name"),
        "n",
        "mean",
        "std",
        "min",
        *quartiles,
        "max",
    )


def approx_describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute exact ``n`` and approximate ``n_distinct, top_value, top_count`` of each string column in one scan."""
    columns = columns or text_columns(df)
    partial_aggs = _group_by_column_and_partition_bucket(
        melt(df, columns, "string", pad=True)
    ).agg(
        F.count("value").alias("n"),
        _distinct_sketch(F.col("value")).alias("distinct"),
        F.expr(
            f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS}) FILTER (WHERE value IS NOT NULL)"
        ).alias("frequent"),
        F.min("value").alias("any_value"),
    )
    summary = partial_aggs.groupBy("position").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(
            F.hll_union_agg("distinct", allowDifferentLgConfigK=True)
        ).alias("n_distinct"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(frequent, {_MAX_TRACKED_ITEMS}), 1)"
        ).alias("frequent"),
        F.min("any_value").alias("any_value"),
    )
    # The top-k result is empty when no frequency exceeds the sketch's error bound, so any value is a valid fallback.
    top_item = F.get("frequent", 0)
    return summary.select(
        column_name_at(columns).alias("column_name"),
        "n",
        F.least("n_distinct", "n").alias("n_distinct"),
        F.coalesce(top_item["item"], "any_value").alias("top_value"),
        F.when(F.col("n") > 0, F.coalesce(top_item["count"], F.lit(1))).alias(
            "top_count"
        ),
    )


def daily_summaries(
    df: DataFrame, time_col: str, price_col: str, customer_col: str
) -> DataFrame:
    """Build one bounded-size summary per ``day``, which :func:`period_profiles` rolls up into longer periods."""
    sales = df.select(
        F.to_date(col(time_col)).alias("day"),
        finite_or_null(col(price_col)).alias("price"),
        col(customer_col),
    )
    return sales.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count("price").alias("n_prices"),
        F.sum("price").alias("price_sum"),
        F.kll_sketch_agg_double("price", _DAILY_SKETCH_SIZE).alias("price_sketch"),
        _distinct_sketch(col(customer_col)).alias("customer_sketch"),
    )


def period_profiles(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into one profile per month (``YYYY-MM``) and an overall profile (``all``)."""
    n_prices = F.coalesce(F.sum("n_prices"), F.lit(0))
    median = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("price_sketch", _DAILY_SKETCH_SIZE), F.lit(0.5)
    )
    profile_aggs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        n_prices.alias("n_prices"),
        F.try_divide(F.sum("price_sum"), n_prices).alias("mean_price"),
        F.when(n_prices > 0, median).alias("median_price"),
        F.hll_sketch_estimate(
            F.hll_union_agg("customer_sketch", allowDifferentLgConfigK=True)
        ).alias("n_customers"),
    ]
    monthly_df = summaries.groupBy(F.date_format("day", "yyyy-MM").alias("period")).agg(
        *profile_aggs
    )
    return monthly_df.unionByName(
        summaries.agg(F.lit("all").alias("period"), *profile_aggs)
    )


def _group_by_column_and_partition_bucket(melted_df: DataFrame) -> GroupedData:
    return melted_df.withColumn(
        "part", (F.spark_partition_id() / _MERGE_FAN_IN).cast("int")
    ).groupBy("position", "part")


def _distinct_sketch(value: Column) -> Column:
    """Aggregate values into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)
