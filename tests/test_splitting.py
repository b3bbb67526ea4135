import hashlib

import pytest

from pricewright.operators import splitting
from tests.support import INF, NAN, assert_rows, make_df


def digest(key: int, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def validation_ids(df, **options) -> set[int]:
    return {row.id for row in splitting.split_sides(df, ["id"], **options)[1].collect()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_is_independent_of_partitioning(spark, partitions):
    assert validation_ids(spark.range(1, 12, 1, partitions)) == {5, 6, 8}


@pytest.mark.parametrize(
    ("n", "share", "size"),
    [(2, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (1001, 0.5, 501)],
)
def test_split_sizes_are_exact(spark, n, share, size):
    expected = sorted(range(n), key=lambda key: digest(key, seed=1))[:size]
    assert validation_ids(spark.range(n), test_size=share, seed=1) == set(expected)


def test_hash_cutoff_is_refined_iteratively_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_SORTABLE_ROWS", 1)
    assert validation_ids(spark.range(50_000)) == set(
        sorted(range(50_000), key=digest)[:10_000]
    )


@pytest.mark.parametrize(
    ("n", "share"), [(0, 0.2), (1, 0.2), (10, 0.95), (10, 0), (10, 1)]
)
def test_empty_train_or_validation_set_raises(spark, n, share):
    with pytest.raises(ValueError):
        splitting.train_val_split(spark.range(n), ["id"], share)


def test_split_preserves_all_columns_regardless_of_name(spark):
    train_df, validation_df = splitting.split_sides(
        spark.range(5).selectExpr("id", "-id AS split"), ["id"]
    )
    assert_rows(train_df.union(validation_df), [(key, -key) for key in range(5)])


def test_folds_are_assigned_by_key_hash(spark):
    folds_df = spark.range(200).withColumn("fold", splitting.fold_number(["id"], 5))
    assert_rows(folds_df, [(key, int(digest(key)[:8], 16) % 5) for key in range(200)])


def test_split_target_uses_last_column_as_target(spark):
    df = make_df(
        spark,
        "id int, a double, b bigint, y double",
        [(1, NAN, 0, 2.0), (2, INF, None, NAN)],
    )
    assert_rows(
        splitting.split_target(df, ["id"]),
        [(1, [None, 0.0], 2.0), (2, [INF, None], None)],
    )
