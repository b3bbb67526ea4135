"""Histograms and kernel density estimates over the finite values of numeric columns.

Each operator scans the table twice: once to compute the column ranges, which are broadcast as one row per column, and
once to aggregate the values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import numeric_columns
from pricewright.functions.missing import is_finite
from pricewright.operators.frames import collect_to_local_table, melt
from pricewright.operators.summaries import column_statistics

# Approximate mode bins values into this many cells per bandwidth and truncates the kernel at this many bandwidths.
# The combined error is within 1% of the curve's peak for up to 10**15 values, even if the grid only samples the tails.
_CELLS_PER_BANDWIDTH = 32
_APPROXIMATE_KERNEL_RADIUS = 10

# Beyond this many bandwidths the kernel underflows to zero in double precision, so truncating it is lossless.
_EXACT_KERNEL_RADIUS = 39


def histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram over each column's range: ``column_name, bin, lo, hi, bin_lo, bin_hi, n``.

    Empty bins are kept and the last bin includes ``hi``. A constant column uses a range of width 1 centred on its
    value. Columns with no finite values are omitted.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    columns = columns or numeric_columns(df)
    margin = F.when(F.col("min") == F.col("max"), 0.5).otherwise(0.0)
    ranges_df = collect_to_local_table(
        column_statistics(df, columns)
        .filter(F.col("n") > 0)
        .select(
            "position",
            "column_name",
            (F.col("min") - margin).alias("lo"),
            (F.col("max") + margin).alias("hi"),
        )
    )
    lo = F.col("lo")
    width = F.col("hi") - F.col("lo")
    bin_index = F.least(
        F.floor(F.try_divide(F.col("value") - lo, width) * bins), F.lit(bins - 1)
    ).cast("int")
    counts_df = (
        _melt_finite_values(df, columns, ranges_df)
        .groupBy("position", bin_index.alias("bin"))
        .count()
    )
    return _join_to_grid(ranges_df, counts_df, "bin", bins).select(
        "column_name",
        "bin",
        "lo",
        "hi",
        (lo + F.col("bin") * width / bins).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).alias("n"),
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Compute the histogram of a single column: ``bin, bin_lo, bin_hi, n``."""
    return histograms(df, [column], bins).select("bin", "bin_lo", "bin_hi", "n")


def density_curves(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    points: int = 200,
    bins: int = 30,
    exact: bool = True,
) -> DataFrame:
    """Compute Gaussian kernel density estimates on an evenly spaced grid: ``column_name, point, x, density, scaled``.

    The bandwidth follows Scott's rule, and ``scaled`` is the density scaled to overlay a histogram with ``bins`` bins.
    Columns with fewer than two distinct values are omitted. Exact mode evaluates the kernel for each distinct value at
    every grid point within its radius. Approximate mode bins nearby values first, so the cost after the scan is
    independent of the row count.
    """
    if points < 2:
        raise ValueError(f"A curve needs at least two points, not {points}")
    columns = columns or numeric_columns(df)
    kde_params_df = collect_to_local_table(
        column_statistics(df, columns)
        .filter(F.col("std") > 0)
        .select(
            "position",
            "column_name",
            "n",
            F.col("min").alias("lo"),
            (F.col("max") - F.col("min")).alias("width"),
            (F.col("std") * F.pow("n", -0.2)).alias("bandwidth"),
        )
    )
    value = F.col("value")
    lo = F.col("lo")
    width = F.col("width")
    bandwidth = F.col("bandwidth")
    melted_df = _melt_finite_values(df, columns, kde_params_df)
    if exact:
        value_counts_df = melted_df.groupBy("position", "value").count()
    else:
        cell_index = F.floor((value - lo) / bandwidth * _CELLS_PER_BANDWIDTH)
        value_counts_df = melted_df.groupBy("position", cell_index.alias("cell")).agg(
            F.count("*").alias("count"), (F.min(lo) + F.avg(value - lo)).alias("value")
        )

    radius = bandwidth * (_EXACT_KERNEL_RADIUS if exact else _APPROXIMATE_KERNEL_RADIUS)
    first_point = F.greatest(
        F.floor((value - lo - radius) / width * (points - 1)), F.lit(0)
    )
    last_point = F.least(
        F.ceil((value - lo + radius) / width * (points - 1)), F.lit(points - 1)
    )
    x = lo + F.col("point") * width / (points - 1)
    distance = (x - value) / bandwidth
    kernel_sums_df = (
        value_counts_df.join(F.broadcast(kde_params_df), "position")
        .withColumn(
            "point",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy("position", "point")
        .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("kernels"))
    )
    density = (
        F.coalesce("kernels", F.lit(0.0))
        / F.col("n")
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    scaled = density * F.col("n") * width / bins
    curves_df = _join_to_grid(kde_params_df, kernel_sums_df, "point", points)
    return curves_df.select(
        "column_name",
        "point",
        x.alias("x"),
        density.alias("density"),
        scaled.alias("scaled"),
    )


def kernel_density(
    df: DataFrame, column: str, points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute the exact kernel density estimate of a single column: ``point, x, density, scaled``."""
    return density_curves(df, [column], points, bins).drop("column_name")


def _melt_finite_values(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    return (
        melt(df, columns)
        .filter(is_finite(F.col("value")))
        .join(F.broadcast(stats_df), "position")
    )


def _join_to_grid(
    stats_df: DataFrame, aggregates_df: DataFrame, index_column: str, grid_size: int
) -> DataFrame:
    """Left join the aggregates to a dense (column, index) grid. They never exceed the grid size, so are broadcast."""
    grid_df = stats_df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    )
    return grid_df.join(F.broadcast(aggregates_df), ["position", index_column], "left")
