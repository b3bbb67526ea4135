import pytest
from pyspark.sql import functions as F

from pricewright.operators import cleaning
from tests.support import INF, NAN, assert_rows, make_df


@pytest.fixture
def table(spark):
    rows = [
        (1, "a", 1.0),
        (2, None, NAN),
        (3, "", INF),
        (4, "NA", 3.0),
        (4, "NA", 3.0),
        (None, "b", 9.0),
    ]
    return make_df(spark, "id bigint, `the.text` string, x double", rows)


def test_only_null_and_nan_are_missing(table):
    assert_rows(
        cleaning.drop_missing(table),
        [(1, "a", 1.0), (3, "", INF), (4, "NA", 3.0), (4, "NA", 3.0)],
    )
    assert cleaning.drop_missing(table, ["x"]).count() == 5


def test_completeness_check_passes_for_cleaned_or_empty_table(table):
    assert_rows(cleaning.check_complete(table), [(6, 2, 3, False)])
    assert_rows(
        cleaning.check_complete(cleaning.drop_missing(table)), [(4, 0, 0, True)]
    )
    assert_rows(cleaning.check_complete(table.limit(0)), [(0, 0, 0, True)])
    assert_rows(
        cleaning.completeness_by_stage(table),
        [("raw", 6, 2, 3, False), ("cleaned", 4, 0, 0, True)],
    )


def test_completeness_check_rejects_non_dataframe_input():
    with pytest.raises(TypeError):
        cleaning.check_complete([1, 2])


def test_completeness_check_handles_wide_table(spark):
    wide_df = spark.range(2).select(
        *[F.nullif("id", F.lit(0)).alias(f"c{n}") for n in range(600)]
    )
    assert_rows(cleaning.check_complete(wide_df), [(2, 1, 600, False)])


def test_missing_counts_omit_complete_columns(table):
    assert_rows(
        cleaning.missing_counts(table.filter("id > 0")), [("the.text", 1), ("x", 1)]
    )
    assert cleaning.missing_counts(table.limit(0)).isEmpty()


def test_missing_patterns(table):
    assert_rows(
        cleaning.missing_patterns(table),
        [("", 0, 4, 4 / 6), ("the.text,x", 2, 1, 1 / 6), ("id", 1, 1, 1 / 6)],
    )


def test_cleaning_impact(table):
    assert_rows(
        cleaning.cleaning_impact(table, ["x"]),
        [("x", 4, 3, 4.0, 7 / 3, 12**0.5, (4 / 3) ** 0.5)],
    )
    assert_rows(
        cleaning.cleaning_impact(table.limit(0), ["x"]),
        [("x", 0, 0, None, None, None, None)],
    )
