"""Pearson correlations with pairwise deletion: each column pair uses all rows where both values are finite."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, numeric_columns
from pricewright.functions.missing import finite_or_null, is_finite
from pricewright.functions.moments import is_constant
from pricewright.operators.frames import melt, column_name_at, pad_positions

_PARTIAL_SCHEMA = "position int, n double, mean_a double, mean_b double, aa double, bb double, ab double"

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``column_a, column_b, n, r`` for every ordered pair of numeric columns.

    ``r`` is null if either column is constant over the pair's rows. The table is scanned once. Thousands of SQL
    aggregates would not compile, so each task computes partial moments with matrix products, and Spark merges them
    per column pair.
    """
    columns = columns or numeric_columns(df)
    if not columns:
        raise ValueError("At least one column is needed")
    numeric_df = df.select(
        *[
            column.cast("double").alias(f"c{index}")
            for index, column in enumerate(cols(columns))
        ]
    )
    partials_df = pad_positions(
        numeric_df.mapInArrow(_partition_moments, _PARTIAL_SCHEMA), len(columns) ** 2
    )

    # Shift each partition's means by those of the largest partition, so the merge is stable, and exact for constants.
    pair_window = Window.partitionBy("position")
    shifted_means = {
        side: F.col(f"mean_{side}") - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in "ab"
    }
    n = F.col("n")

    def merge_comoment(first: str, second: str) -> Column:
        x, y = F.col(first), F.col(second)
        return F.sum(F.col(first + second) + n * x * y) - F.try_divide(
            F.sum(n * x) * F.sum(n * y), F.sum(n)
        )

    r = finite_or_null(
        F.try_divide(
            merge_comoment("a", "b"),
            F.sqrt(merge_comoment("a", "a")) * F.sqrt(merge_comoment("b", "b")),
        )
    )
    pairs_df = (
        partials_df.withColumns(shifted_means)
        .groupBy("position")
        .agg(F.coalesce(F.sum(n).cast("bigint"), F.lit(0)).alias("n"), r.alias("r"))
        .withColumns(
            {
                "a": F.floor(F.col("position") / len(columns)),
                "b": F.col("position") % len(columns),
            }
        )
    )
    return pairs_df.select(
        column_name_at(columns, "a").alias("column_a"),
        column_name_at(columns, "b").alias("column_b"),
        "n",
        "r",
    )


def correlation_with_target(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the correlation of each feature with ``target`` within each ``by`` group, as ``feature, n, r``."""
    melted_df = melt(
        df.withColumn("_target", col(target)), features, keep=[*by, "_target"]
    )
    both_finite = is_finite(F.col("value")) & is_finite(F.col("_target"))
    pairs_df = melted_df.withColumns(
        {
            "_x": F.when(both_finite, F.col("value")),
            "_y": F.when(both_finite, F.col("_target")),
        }
    )
    x, y = F.col("_x"), F.col("_y")
    r = F.when(
        ~is_constant(x) & ~is_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
    correlations_df = pairs_df.groupBy(*cols(by), "position").agg(
        F.count(x).alias("n"), finite_or_null(r).alias("r")
    )
    return correlations_df.select(
        *cols(by), column_name_at(features).alias("feature"), "n", "r"
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column ``a`` over rows where both columns are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        batch_moments = _block_moments(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        total = batch_moments if total is None else _merge_moments(total, batch_moments)
    if total is not None:
        matrices = {
            "position": np.arange(total.n.size, dtype=np.int32),
            "n": total.n,
            "mean_a": total.mean,
            "mean_b": total.mean.T,
            "aa": total.squares,
            "bb": total.squares.T,
            "ab": total.products,
        }
        yield pa.record_batch(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )


def _block_moments(values: np.ndarray) -> _Moments:
    """Compute the pairwise moments of one batch. ``values`` has shape ``(n_columns, n_rows)``."""
    finite = np.isfinite(values)
    origin = np.take_along_axis(
        np.where(finite, values, 0.0), finite.argmax(axis=1, keepdims=True), axis=1
    )
    shifted = np.where(finite, values - origin, 0.0)
    mask = finite.astype(np.float64)
    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = (shifted * shifted) @ mask.T
    shifted_mean = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        origin + shifted_mean,
        raw_squares - sums * shifted_mean,
        shifted @ shifted.T - sums * shifted_mean.T,
    )

    # Pairs whose values are far from the column's first finite value lose precision; recompute around their own mean.
    for a, b in zip(
        *np.nonzero(moments.squares < raw_squares * _CANCELLATION_THRESHOLD)
    ):
        pair_values = values[[a, b]][:, finite[a] & finite[b]]
        mean = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
        centred = pair_values - mean[:, None]
        symmetric_indices = ([a, b], [b, a])
        moments.mean[symmetric_indices] = mean
        moments.squares[symmetric_indices] = (centred * centred).sum(axis=1)
        moments.products[symmetric_indices] = centred[0] @ centred[1]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + left.n * right_weight * delta * delta,
        left.products + right.products + left.n * right_weight * delta * delta.T,
    )
