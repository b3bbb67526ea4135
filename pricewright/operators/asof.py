"""As-of (point-in-time) join: match each left row to the highest-ranked right row available at its timestamp.

Both sides are unioned and sorted per key, and a running maximum forward-fills the highest-ranked right row, so the join
never fans out. To mitigate skew, each hot key is split into time ranges. Each range is sorted independently and seeded
with the highest-ranked right row at or before the start of the range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.operators.skew import ON_BOUNDARY, RANGE_ID, Cuts


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    rank_by: Sequence[str],
) -> DataFrame:
    """Join each left row to at most one right row with the same ``key`` and an equal or earlier timestamp.

    If several rows qualify, the one with the greatest ``rank_by`` is used; if none do, the added columns are null. All
    columns of ``right_df`` are added except ``key`` and ``right_time``, unless they are listed in ``rank_by``.
    """
    value_columns = [
        *rank_by,
        *(name for name in right_df.columns if name not in (key, right_time, *rank_by)),
    ]
    probe_df = left_df.withColumns({"_key": col(key), "_time": col(left_time)})
    entries_df = right_df.select(
        col(key).alias("_key"),
        col(right_time).alias("_time"),
        F.struct(*cols(value_columns)).alias("_entry"),
    ).dropna(subset=["_key", "_time"])
    timeline_df = probe_df.unionByName(entries_df, allowMissingColumns=True)
    range_bounds = Cuts.sample(timeline_df, "_key", "_time")

    # Rows exactly on a range boundary are resolved by the range's seed, and rows with a null key or time never match.
    # Both can be salted across tasks, which avoids skew when many rows on either side share one timestamp.
    can_salt = F.col(ON_BOUNDARY) | F.col("_key").isNull() | F.col("_time").isNull()
    window = Window.partitionBy("_key", RANGE_ID, "_salt").orderBy(
        "_time", F.col("_entry").isNull()
    )
    matched_df = (
        range_bounds.assign(timeline_df)
        .withColumn("_salt", F.when(can_salt, F.spark_partition_id()))
        .withColumn(
            "_best",
            F.max("_entry").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .filter(F.col("_entry").isNull())
        .join(
            F.broadcast(_carry_forward_entries(entries_df, range_bounds)),
            ["_key", RANGE_ID],
            "left",
        )
        .withColumn("_best", F.greatest("_best", "_opening"))
    )
    return matched_df.select(
        *cols(left_df.columns),
        *[F.col("_best")[name].alias(name) for name in value_columns]
    )


def _carry_forward_entries(entries_df: DataFrame, range_bounds: Cuts) -> DataFrame:
    """Return the seed for each time range of each hot key: the highest-ranked entry at or before the range start."""
    range_max_df = (
        range_bounds.assign(range_bounds.in_large_groups(entries_df))
        .withColumn(
            RANGE_ID,
            F.when(F.col(ON_BOUNDARY), F.col(RANGE_ID)).otherwise(F.col(RANGE_ID) + 1),
        )
        .unionByName(range_bounds.all_spans(), allowMissingColumns=True)
        .groupBy("_key", RANGE_ID)
        .agg(F.max("_entry").alias("_entry"))
    )
    return range_max_df.select(
        "_key",
        RANGE_ID,
        F.max("_entry")
        .over(Window.partitionBy("_key").orderBy(RANGE_ID))
        .alias("_opening"),
    )
