"""Test reports against hand-computed results on small tables with nulls, ties and duplicates."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.functions.columns import as_struct_type
from pricewright.plans import drift, evaluation, pricing, scoring
from pricewright.sources.catalog import SCHEMAS
from tests.support import INF, NAN, assert_rows
from tests.trees import stump

PRODUCTS = (
    "product_id title category",
    [(1, "Tea", "food"), (2, "Pen", "Food"), (3, "Box", None)],
)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes ``name=(columns, rows)`` tables as Parquet and returns their directory."""

    def write_tables(**table_data: tuple[str, list[tuple]]) -> str:
        for name, (columns, rows) in table_data.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            table = pa.Table.from_pylist(
                records, to_arrow_schema(as_struct_type(SCHEMAS[name]))
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_feature_changes_count_transitions_to_and_from_missing(spark, tables):
    before = [
        (1, 1, 1, 5.0),
        (2, 1, 2, 5.0),
        (3, 1, 3, None),
        (4, 1, 4, NAN),
        (5, 1, 5, 8.0),
        (6, 1, 6, 1.0),
    ]
    after = [
        (7, 3, 1, 9.0),
        (8, 3, 1, 2.0),
        (8, 3, 1, 2.0),
        (9, 3, 2, NAN),
        (10, 3, 3, 4.0),
        (11, 3, 4, None),
    ]
    rows = [*before, *after, (12, 3, 5, 8.0), (13, 4, 6, 99.0)]
    data_dir = tables(scoring_batches=("row_id batch_id product_id unit_cost", rows))
    report_df = drift.feature_changes_by_batch(spark, data_dir)
    assert_rows(
        report_df.where("feature = 'unit_cost'"),
        [(3, "unit_cost", 2, 3, 1, 1, -1.5, 3.0)],
    )


def test_latest_drift_verdict_includes_current_and_previous_batch_ids(spark, tables):
    def get_verdict(*rows: tuple):
        data_dir = tables(
            prediction_log=("entry_id batch_id product_id prediction", rows)
        )
        return drift.drift_latest_verdict(spark, data_dir)

    baseline = [(1, 4, 1, 1.0), (2, 4, 2, 1.0)]
    assert_rows(get_verdict(), [])
    assert_rows(get_verdict(*baseline), [(4, None, 0, 0, 0, None, False)])
    assert_rows(
        get_verdict((0, 2, 1, 50.0), *baseline, (3, 7, 1, 9.0), (4, 7, 1, 1.5)),
        [(7, 4, 1, 1, 1, 0.5, True)],
    )


def test_top_drifting_products(spark, tables):
    prices = {
        1: [1.0, 2.0, 2.0],
        2: [1.0, 1.0, 2.0],
        3: [1.0, NAN, 9.0],
        8: [1.0, 4.0, 4.0],
        9: [1.0, 1.5, 1.0],
    }
    rows = [
        (10 * key + batch, batch, key, price)
        for key in prices
        for batch, price in enumerate(prices[key], 1)
    ]
    log = ("entry_id batch_id product_id prediction", [*rows, rows[1], (0, 2, 2, 77.0)])
    expected = [
        (1, 9, None, None, 2, 0.5),
        (2, 8, None, None, 1, 3.0),
        (3, 1, "Tea", "food", 1, 1.0),
    ]
    assert_rows(
        drift.top_drifting_products(
            spark, tables(prediction_log=log, products=PRODUCTS), limit=3
        ),
        expected,
    )


def test_request_rejections_by_caller(spark, tables):
    rows = [
        (1, day(9), 7, 1, 2.0),
        (2, day(3), 7, 1, 0.0),
        (2, day(3), 7, 1, 0.0),
        (3, day(3), 7, None, -1.0),
    ]
    rows += [
        (4, day(1), 7, 1, 2.5),
        (5, day(2), None, 1, NAN),
        (6, day(4), None, 1, 1e30),
        (7, day(5), 8, -1, 1.0),
    ]
    data_dir = tables(
        bulk_requests=("request_id requested_at caller_id product_id quantity", rows)
    )
    expected = [
        (7, 4, 1, 2, 1, 0.75, day(3)),
        (None, 2, 0, 2, 0, 1.0, day(4)),
        (8, 1, 1, 0, 0, 0.0, None),
    ]
    assert_rows(pricing.request_rejections_by_caller(spark, data_dir), expected)


@pytest.fixture
def price_log():
    """Product 1 is priced at 4 from Jan 2 and 7 from Jan 5. A late entry for the old batch and a NaN are ignored."""
    rows = [
        (1, 1, 1, day(2), 4.0),
        (1, 1, 1, day(2), 4.0),
        (2, 2, 1, day(5), 6.0),
        (3, 2, 1, day(5), 7.0),
    ]
    rows += [(4, 1, 1, day(6), 99.0), (5, 3, 1, day(6), NAN), (6, 2, 3, day(5), 1.0)]
    return "entry_id batch_id product_id logged_at prediction", rows


def test_model_revenue_by_category(spark, tables, price_log):
    rows = [
        (1, day(1), 1, 1.0),
        (2, day(2), 1, 2.0),
        (2, day(2), 1, 2.0),
        (3, day(9), 1, 3.0),
        (4, day(9), 1, 0.0),
    ]
    rows += [(5, day(9), 3, 1.0), (6, day(9), 404, 2.0), (7, day(9), None, 5.0)]
    requests = ("request_id requested_at product_id quantity", rows)
    data_dir = tables(
        bulk_requests=requests, prediction_log=price_log, products=PRODUCTS
    )
    report_df = pricing.model_revenue_by_category(spark, data_dir)
    revenue_df = report_df.select(
        "category", "n_requests", "n_predicted", "flat_revenue", "model_revenue"
    )
    assert_rows(
        revenue_df,
        [("food", 3, 2, 60.0, 10 + 2 * 4 + 3 * 7.0), (None, 2, 1, 30.0, 1 + 20.0)],
    )


def test_live_error_by_batch(spark, tables, price_log):
    rows = [
        (1, day(1), 1, 5.0),
        (2, day(2), 1, 5.0),
        (2, day(2), 1, 5.0),
        (3, day(4), 1, 8.0),
        (4, day(9), 1, 9.0),
    ]
    rows += [
        (5, day(5), 3, 1.0),
        (6, day(9), 1, INF),
        (7, day(9), None, 1.0),
        (8, day(9), 1, None),
    ]
    data_dir = tables(
        price_observations=("obs_id observed_at product_id unit_price", rows),
        prediction_log=price_log,
    )
    assert_rows(
        evaluation.live_error_by_batch(spark, data_dir),
        [(1, 3, 1, (1 + 1 + 16) / 3), (2, 2, 2, (4 + 0) / 2)],
    )


def test_model_error_by_category(spark, tables):
    rows = [
        ("a", 1, 1.0, 2.0),
        ("a", 1, 1.0, 2.0),
        ("a", 2, 5.0, 3.0),
        ("a", 3, 0.0, 1.0),
        ("a", None, 0.0, 1.0),
    ]
    rows += [
        ("a", 404, 1.0, 1.0),
        ("a", 1, NAN, 1.0),
        ("a", 1, 1.0, INF),
        ("A", 1, 2.0, 2.0),
        ("b", 1, None, 1.0),
    ]
    data_dir = tables(
        scored_cases=("model_name product_id actual_price predicted_price", rows),
        products=PRODUCTS,
    )
    expected = [
        ("a", "food", 2, 1.0, 0.25),
        ("a", "Food", 1, 4.0, 0.5),
        ("a", None, 3, 2 / 3, 0.25),
    ]
    assert_rows(
        evaluation.model_error_by_category(spark, data_dir),
        [*expected, ("A", "food", 1, 0.0, None)],
    )


def test_compare_model_versions(spark, tables):
    trees = [
        (1, "price_v1", stump("unit_cost", 5.0, 1.0, 2.0)),
        (2, "price_v2", stump("unit_cost", 5.0, 1.0625, 5.0)),
    ]
    rows = [
        (1, "web", 5.0, 1.0),
        (2, "web", 6.0, 3.0),
        (2, "web", 6.0, 3.0),
        (3, None, None, NAN),
    ]
    observations = ("obs_id channel unit_cost unit_price", rows)
    data_dir = tables(
        price_observations=observations, model_trees=("tree_id model_name nodes", trees)
    )
    expected = [
        ("web", 3, 2, 3.0, 3, 2 / 3, (0.0625**2 + 8) / 3),
        (None, 1, 1, 3.0, 0, None, None),
    ]
    assert_rows(scoring.compare_model_versions(spark, data_dir), expected)
