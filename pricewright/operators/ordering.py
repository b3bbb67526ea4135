"""Order-dependent operators that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.storage import checkpoint

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def row_index(
    df: DataFrame, order_by: Sequence[str], name: str = "row_index"
) -> DataFrame:
    """Prepend a consecutive, zero-based row index in ascending ``order_by`` order.

    The table is range-partitioned and sorted. A row's index is its offset within its partition plus the row count of
    all preceding partitions. Tied rows get consecutive indices. Output partitions are in index order, as are any files
    written from them.
    """
    sort_keys = cols(order_by)
    # Break ties by source partition ID so that a heavily skewed key is still spread across many partitions.
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "_source")
    sorted_df = partitioned_df.drop("_source").sortWithinPartitions(*sort_keys)
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    # Checkpoint because the range boundaries are sampled and would change if the sort were recomputed.
    checkpointed_df = checkpoint(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_place": row_offset})
    )

    partition_sizes = dict(checkpointed_df.groupBy("_slice").count().collect())
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ],
        dtype=np.int64,
    )
    return checkpointed_df.select(
        (F.lit(partition_offsets)[F.col("_slice")] + F.col("_place")).alias(name),
        *cols(df.columns)
    )


def head(
    df: DataFrame, order_by: Sequence[str], n: int = 5, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with a zero-based index as the first column.

    The leading sort key is scanned first to find an upper bound, so a columnar scan can skip the other columns for
    nearly all rows.
    """
    sort_keys = cols(order_by)
    upper_bound = (
        df.select(sort_keys[0])
        .orderBy(sort_keys[0])
        .limit(n)
        .agg(F.max(sort_keys[0]))
        .scalar()
    )
    top_n_df = (
        df.filter(sort_keys[0].isNull() | (sort_keys[0] <= upper_bound))
        .orderBy(*sort_keys)
        .limit(n)
    )
    return top_n_df.select(
        (F.row_number().over(Window.orderBy(*sort_keys)) - 1).alias(name), "*"
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` value.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per partition before the shuffle.
    """
    grouped = df.groupBy(*cols(keys))
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation for numeric columns.
        latest_df = grouped.agg(
            *[
                F.max_by(col(name), col(order_by[0])).alias(name)
                for name in value_columns
            ]
        )
    else:
        latest_row = F.max_by(F.struct(*cols(value_columns)), F.struct(*cols(order_by)))
        latest_df = grouped.agg(latest_row.alias("_row")).select(*cols(keys), "_row.*")
    return latest_df.select(*cols(df.columns))
