import random

import pytest
from pyspark.sql import functions as F

from pricewright.operators.asof import asof_join
from pricewright.operators.lookup import join_lookup_tables
from pricewright.operators.ordering import head, keep_latest, row_index
from pricewright.operators.skew import ON_BOUNDARY, RANGE_ID, Cuts, plan_key_salting
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_column,
    make_df,
    physical_plan,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def largest_partition_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows have key 7 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 500 END"
    return spark.range(0, 8000, 1, 32).selectExpr("id", f"{key_expr} AS key")


def test_row_index_is_contiguous_and_distributes_ties_across_partitions(skewed):
    indexed_df = row_index(skewed.select("key").dropna(), ["key"])
    assert_rows(
        indexed_df, enumerate(sorted(row.key for row in skewed.dropna().collect()))
    )
    assert largest_partition_share(indexed_df) < 0.25


def test_row_index_handles_empty_input(skewed):
    assert row_index(skewed.limit(0), ["key"]).isEmpty()


def test_head_keeps_duplicate_rows(spark):
    df = make_df(spark, "id int", [(3,), (1,), (1,), (2,)])
    assert collect_column(head(df, ["id"], 3), "id", "position") == [1, 1, 2]


def test_head_sorts_nulls_first_and_breaks_ties_by_secondary_keys(spark):
    df = make_df(spark, "a int, b int", [(1, 9), (None, 5), (1, 7), (2, 0), (1, 8)])
    assert collect_column(head(df, ["a", "b"], 3), "b", "position") == [5, 7, 8]
    assert collect_column(head(df, ["a", "b"], 1), "b", "position") == [5]


def test_keep_latest_returns_latest_row_even_with_null_value(spark):
    df = make_df(
        spark,
        "key int, version int, x double",
        [(1, 1, 5.0), (1, 2, None), (2, 1, 6.0)],
    )
    assert_rows(keep_latest(df, ["key"], ["version"]), [(1, 2, None), (2, 1, 6.0)])


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_large_lookup_join_salts_hot_keys(spark, skewed, key_type):
    lookup_df = spark.range(400).select(
        F.col("id").cast(key_type).alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = join_lookup_tables(skewed, {"key": lookup_df}, broadcast_bytes=100)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", "left").select("id", "key", "value")
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.25


def test_small_lookup_join_does_not_shuffle(spark, skewed):
    joined_df = join_lookup_tables(
        skewed, {"key": spark.range(400).selectExpr("id AS key", "-id AS value")}
    )
    assert "hashpartitioning" not in physical_plan(joined_df)


@pytest.mark.parametrize("seed", range(3))
def test_asof_join_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def generate_key_and_time() -> tuple:
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])
        return key, rng.choice([50, None, *rng.sample(range(99), 6)])

    left_rows = [(n, *generate_key_and_time()) for n in range(900)]
    right_rows = [
        (*generate_key_and_time(), rng.randrange(1000), n)
        for n in range(rng.choice([30, 600]))
    ]

    def find_best_match(key, time) -> tuple:
        non_null_rows = [row for row in right_rows if None not in (key, time, row[1])]
        candidates = [
            row[2:] for row in non_null_rows if row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        make_df(spark, "id int, key string, at int", left_rows),
        make_df(
            spark,
            "key string, since int, rank int, payload int",
            right_rows + right_rows[:9],
        ),
        "key",
        "at",
        "since",
        rank_by=["rank"],
    )
    assert_rows(joined_df, [(*row, *find_best_match(*row[1:])) for row in left_rows])


@pytest.mark.parametrize("time", ["id", "5000"], ids=["over time", "in one instant"])
def test_asof_join_distributes_hot_key_across_partitions(spark, skewed, time):
    right_df = spark.range(500).selectExpr("id AS key", "id AS since", "id AS rank")
    joined_df = asof_join(
        skewed.withColumn("at", F.expr(time).cast("bigint")),
        right_df,
        "key",
        "at",
        "since",
        ["rank"],
    )
    assert largest_partition_share(joined_df) < 0.3


def test_ranges_preserve_order_and_split_only_large_groups(skewed):
    ranges_pdf = (
        Cuts.sample(skewed, "key", "id").assign(skewed).toPandas().sort_values("id")
    )
    large_group = ranges_pdf[ranges_pdf.key == 7]
    small_groups = ranges_pdf[ranges_pdf.key != 7]
    assert large_group[RANGE_ID].is_monotonic_increasing
    assert large_group[RANGE_ID].value_counts().max() < 0.1 * len(ranges_pdf)
    assert large_group[ON_BOUNDARY].sum() == large_group[RANGE_ID].max()
    assert (small_groups[RANGE_ID] == 0).all()


def test_heavily_duplicated_value_becomes_range_boundary_and_still_joins(spark):
    right_df = spark.range(0, 3000, 1, 8).selectExpr(
        "7 AS key", "IF(id < 2000, 2500, id) AS since", "since AS rank"
    )
    assert (
        Cuts.sample(right_df, "key", "since")
        .assign(right_df)
        .where(f"since = 2500 AND NOT {ON_BOUNDARY}")
        .isEmpty()
    )
    left_df = make_df(
        spark, "key int, at bigint", [(7, at) for at in (1999, 2499, 2500, 2501)]
    )
    assert collect_column(
        asof_join(left_df, right_df, "key", "at", "since", ["rank"]), "rank", "at"
    ) == [None, 2499, 2500, 2501]


def test_single_scan_detects_hot_key_at_end_of_each_partition(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    key_col = (
        F.when(F.col("id") % 30_000 >= 20_000, -1).otherwise(F.col("id")).alias("key")
    )
    facts_df = (
        spark.range(0, 90_000, 1, 3).mapInArrow(count_rows, "id bigint").select(key_col)
    )
    (hot_key_row,) = plan_key_salting(facts_df, ["key"])["key"].collect()
    assert rows_scanned.value == 90_000
    assert 6 <= hot_key_row._salts <= 16
