"""Data skew handling: detect hot keys and split their rows across tasks.

For joins, hot keys are *salted*. For window functions, their rows are split into ordered *ranges*, and results are
combined across ranges using one summary row per range. Both plans come from a sample whose size depends only on the
partition count, so they are safe to broadcast. The sample affects load balancing only; any plan gives the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pricewright.functions.columns import cols
from pricewright.operators.frames import collect_to_local_table
from pricewright.session import get_shuffle_partitions
from pricewright.storage import checkpoint

RANGE_ID = "_span"
ON_BOUNDARY = "_on_cut"

_SAMPLES_PER_PARTITION = 16

# This many leading rows of each partition are always sample candidates; later rows have a decreasing probability.
_FULL_SAMPLE_ROWS = 1024

# Sample count at which a key is considered hot, equivalent to filling a quarter of a partition.
_HOT_KEY_MIN_SAMPLES = 4


def plan_key_salting(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Return, for each column in ``keys``, the ``_hash`` of every hot key and the number of ``_salts`` it needs."""
    sampled_hashes = _sample_for_partitioning(
        df.select(F.array(*map(F.xxhash64, cols(keys))).alias("hashes"))
    )
    hash_counts = (
        sampled_hashes.select(F.posexplode("hashes").alias("position", "_hash"))
        .groupBy("position", "_hash")
        .count()
    )
    hot_keys = collect_to_local_table(
        hash_counts.filter(F.col("count") > _HOT_KEY_MIN_SAMPLES)
    )
    n_salts = F.ceil(F.col("count") / _HOT_KEY_MIN_SAMPLES).alias("_salts")
    return {
        key: hot_keys.filter(F.col("position") == position).select("_hash", n_salts)
        for position, key in enumerate(keys)
    }


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that split the hot keys of the ``key`` column along the ``order`` column.

    ``points`` is a single constant array. Each key in ``large_keys`` has ``_count`` ascending boundaries in it,
    starting at offset ``_first``. A per-key array would be copied into every joined row.
    """

    key: str
    order: str
    large_keys: DataFrame
    points: Column

    @classmethod
    def sample(cls, df: DataFrame, key: str, order: str) -> "Cuts":
        """Sample range boundaries in proportion to each key's row count, so most keys get none.

        ``order`` must be a numeric or temporal column.
        """
        non_null_df = df.select(key, order).filter(
            F.col(key).isNotNull() & F.col(order).isNotNull()
        )
        hot_key_samples = (
            _sample_for_partitioning(non_null_df)
            .groupBy(key)
            .agg(
                F.sort_array(F.collect_set(order)).cast("array<string>").alias("_cuts"),
                F.count("*").alias("_hits"),
            )
            .filter(F.col("_hits") >= _HOT_KEY_MIN_SAMPLES)
            .toArrow()
        )
        counts = pc.list_value_length(hot_key_samples["_cuts"])
        key_offsets = {
            key: hot_key_samples[key],
            "_first": pc.subtract(pc.cumulative_sum(counts), counts),
            "_count": counts,
        }
        schema = (
            StructType([df.schema[key]])
            .add("_first", "integer")
            .add("_count", "integer")
        )
        # Send the boundaries to the JVM as one string in a single call; the optimizer constant-folds it into an array.
        boundaries = F.split(
            F.lit(",".join(pc.list_flatten(hot_key_samples["_cuts"]).to_pylist())), ","
        )
        hot_keys = df.sparkSession.createDataFrame(pa.table(key_offsets), schema)
        return cls(
            key,
            order,
            hot_keys,
            boundaries.try_cast(ArrayType(df.schema[order].dataType)),
        )

    def all_spans(self) -> DataFrame:
        """Return one row with the key and ``RANGE_ID`` for every range of each hot key."""
        return self.large_keys.select(
            self.key, F.explode(F.sequence(F.lit(0), "_count")).alias(RANGE_ID)
        )

    def in_large_groups(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows with a hot key."""
        return df.join(F.broadcast(self.large_keys), self.key, "left_semi")

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a range by adding ``RANGE_ID`` and ``ON_BOUNDARY``.

        ``RANGE_ID`` is the number of the key's boundaries at or below the row's ``order`` value. ``ON_BOUNDARY`` is
        true if that value equals a boundary.
        """
        value = F.col(self.order)

        def boundary_at(position: Column) -> Column:
            return F.when(
                position.between(1, F.col("_count")),
                F.get(self.points, F.col("_first") + position - 1),
            )

        def search_step(position: Column, exponent: Column) -> Column:
            next_position = position + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(boundary_at(next_position) <= value, next_position).otherwise(
                position
            )

        binary_search = F.aggregate(
            F.sequence(F.ceil(F.log2("_count")).cast("int"), F.lit(0)),
            F.lit(0),
            search_step,
        )
        return (
            df.join(F.broadcast(self.large_keys), self.key, "left")
            .withColumn(RANGE_ID, F.coalesce(binary_search, F.lit(0)))
            .withColumn(
                ON_BOUNDARY,
                F.coalesce(boundary_at(F.col(RANGE_ID)) == value, F.lit(False)),
            )
            .drop("_first", "_count")
        )


def _sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Sample a few rows per shuffle partition in a single scan, without knowing the row count in advance.

    Each row gets a random value and becomes a candidate if that value is below an inclusion probability that decreases
    with the row's position in its partition. The candidate set grows only logarithmically with partition size and
    contains the rows with the lowest random values. Summing its inverse probabilities estimates the total row count.
    """
    random_value = F.col("_lot")
    probability = F.col("_chance")
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    randomized_df = df.withColumns(
        {
            "_lot": F.rand(0),
            "_chance": F.least(_FULL_SAMPLE_ROWS / row_number, F.lit(1.0)),
        }
    )
    candidates = checkpoint(randomized_df.filter(random_value < probability))
    estimated_rows = candidates.agg(F.sum(1 / probability)).first()[0] or 1
    sample_size = _SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return candidates.filter(random_value < sample_size / estimated_rows).drop(
        "_lot", "_chance"
    )
