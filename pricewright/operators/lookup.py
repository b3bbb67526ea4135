"""Left joins from a large fact table to lookup tables of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from pricewright.functions.columns import col
from pricewright.operators.skew import plan_key_salting

BROADCAST_BYTES = 32 * 2**20


def join_lookup_tables(
    facts_df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    table_sizes: Mapping[str, int] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``facts_df`` to each lookup table. The added columns are null where the key is null or unmatched.

    ``lookup_tables`` maps a join key in ``facts_df`` to a table with a column of the same name. Duplicate keys in a
    lookup table produce one output row per match. A table is broadcast only if its size is at most ``broadcast_bytes``;
    pass ``table_sizes`` to skip size estimation. Larger tables use a shuffle join with hot keys salted, so that a
    best-selling product or a null key does not overload one task.
    """
    table_sizes = table_sizes or {
        key: lookup_df.agg(F.sum(estimate_row_bytes(lookup_df.schema))).first()[0] or 0
        for key, lookup_df in lookup_tables.items()
    }
    shuffle_join_keys = [
        key for key in lookup_tables if table_sizes[key] > broadcast_bytes
    ]
    hot_keys = (
        plan_key_salting(facts_df, shuffle_join_keys) if shuffle_join_keys else {}
    )
    for key, lookup_df in lookup_tables.items():
        lookup_df = lookup_df.withColumnRenamed(key, "_key")
        if key in shuffle_join_keys:
            facts_df = _salted_join(facts_df, lookup_df, key, hot_keys[key])
        else:
            facts_df = facts_df.join(
                F.broadcast(lookup_df), col(key) == F.col("_key"), "left"
            )
        facts_df = facts_df.drop("_key")
    return facts_df


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates the in-memory size, in bytes, of a row with this schema."""
    size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(col(field.name)), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(F.octet_length(col(field.name).cast("string")), F.lit(0))
    return size


def _salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    def add_salt(
        df: DataFrame, join_key: Column, salt: Column, salt_column: str
    ) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.xxhash64(join_key) == F.col("_hash"), "left"
        )
        return joined_df.withColumn(salt_column, salt).drop("_hash", "_salts")

    # Salt by source partition ID: it is stable across task retries and also spreads out identical rows.
    n_salts = F.coalesce("_salts", F.lit(1))
    left_df = add_salt(facts_df, col(key), F.spark_partition_id() % n_salts, "_salt")
    lookup_key = F.col("_key").try_cast(facts_df.schema[key].dataType)
    right_df = add_salt(
        lookup_df, lookup_key, F.explode(F.sequence(F.lit(0), n_salts - 1)), "_copy"
    )
    join_condition = (col(key) == F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return left_df.join(right_df, join_condition, "left").drop("_salt", "_copy")
