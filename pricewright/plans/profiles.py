"""Data profiling reports: summary statistics, distributions and correlations.

Rows are not deduplicated, and missing values are skipped per column. The ``approx`` reports accept a small, documented
error in exchange for memory usage and shuffle sizes that do not grow with the table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.missing import finite_or_null
from pricewright.jobs.history import record_daily_summaries
from pricewright.operators import correlation, distributions, sketches, summaries
from pricewright.operators.cleaning import normalise_missing
from pricewright.operators.frames import union_all
from pricewright.operators.lookup import join_lookup_tables
from pricewright.operators.ordering import head
from pricewright.sources.catalog import (
    MEASURE_COLUMNS,
    load_table,
    load_product_categories,
)
from pricewright.storage import create_scratch_path

_load_observations = partial(load_table, name="price_observations")


def _load_training_columns(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "training_set").drop("sample_id")


def preview_first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Preview the first five observations ordered by ``obs_id``, numbered by ``position``."""
    return normalise_missing(head(_load_observations(spark, tables), ["obs_id"]))


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each observation measure column."""
    return summaries.describe_numeric(
        _load_observations(spark, tables), MEASURE_COLUMNS
    )


def describe_text(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column in the observations and products tables.

    Values are matched exactly, and the empty string counts as a value.
    """
    return union_all(
        summaries.describe_categorical(load_table(spark, tables, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("price_observations", "products")
    )


def describe_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact summary statistics of finite prices per product, including high-volume products."""
    prices_df = _load_observations(spark, tables).withColumn(
        "unit_price", finite_or_null(F.col("unit_price"))
    )
    return summaries.describe_groups(prices_df, "unit_price", by=["product_id"])


def price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a histogram of finite observed prices with 30 equal-width bins, including empty bins."""
    return distributions.histogram(_load_observations(spark, tables), "unit_price")


def price_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate at 200 points to overlay on the price histogram."""
    return distributions.kernel_density(_load_observations(spark, tables), "unit_price")


def column_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Build a 30-bin histogram for each training set column over that column's range."""
    return distributions.histograms(_load_training_columns(spark, tables)).drop(
        "bin_lo", "bin_hi"
    )


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the training set columns to identify redundant features.

    Each pair uses the ``n`` rows where both values are finite; ``r`` is null if either is constant over those rows.
    """
    return correlation.correlation_matrix(_load_training_columns(spark, tables))


def price_correlation_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation of each measure with price within each product category.

    Sales of products missing from the catalog are grouped under a null category.
    """
    sales_df = join_lookup_tables(
        _load_observations(spark, tables),
        {"product_id": load_product_categories(spark, tables)},
    )
    return correlation.correlation_with_target(
        sales_df, MEASURE_COLUMNS[:-1], "unit_price", by=["category"]
    )


def approx_describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each training set column in a single pass, with a quartile rank error of at most 0.1%."""
    return sketches.approx_describe_numeric(_load_training_columns(spark, tables))


def approx_describe_text(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the string columns of the observations in a single pass.

    ``n_distinct`` has a relative error of at most 5%. The error in ``top_count`` is at most 0.1% of ``n``, the exact
    value count.
    """
    return sketches.approx_describe_categorical(_load_observations(spark, tables))


def approx_density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the density curve of each training set column, with an error of at most 1% of its peak density."""
    return distributions.density_curves(
        _load_training_columns(spark, tables), exact=False
    ).drop("scaled")


def approx_monthly_profile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Roll up the daily summaries written to ``output`` into monthly and overall sales, price and customer statistics.

    Row counts and the mean price are exact. The median has a rank error of at most 2%, and the distinct customer count
    is accurate to within 5%.
    """
    return record_daily_summaries(
        _load_observations(spark, tables),
        output or create_scratch_path(spark, "daily_summaries"),
    )
