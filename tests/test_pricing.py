from datetime import datetime
from decimal import Decimal

import pytest

from pricewright.jobs.pricing import merge_predictions, price_request_log
from pricewright.operators.pricing import (
    price_with_predictions,
    price_requests,
    revenue_by_product,
    validate_requests,
)
from pricewright.sources.catalog import SCHEMAS
from tests.support import INF, NAN, assert_rows, collect_column, make_df, physical_plan


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def test_types_are_validated_before_quantity(spark):
    cases = [
        (1, 2.0, "ok", 20.0),
        (-7, 1.0, "ok", 10.0),
        (2, 0.0, "invalid_quantity", None),
        (3, -(2.0**63), "invalid_quantity", None),
        (None, 0.0, "invalid_type", None),
        *[
            (4, quantity, "invalid_type", None)
            for quantity in (2.5, -2.5, None, NAN, INF, -INF, 2.0**63, 1e30)
        ],
    ]
    priced_df = price_requests(
        make_df(
            spark, "product_id bigint, quantity double", [case[:2] for case in cases]
        )
    )
    assert_rows(
        priced_df.drop("quantity"),
        [(product_id, status, price) for product_id, _, status, price in cases],
    )


@pytest.mark.parametrize(
    ("data_type", "values", "expected"),
    [
        ("string", ["2", " 2.0 ", "2.5", "two"], [2, 2, None, None]),
        (
            "decimal(30,2)",
            [Decimal("2.00"), Decimal("2.50"), Decimal(10**20)],
            [2, None, None],
        ),
        ("boolean", [True, False], [1, 0]),
        ("array<int>", [[2]], [None]),
    ],
)
def test_quantity_is_coerced_to_integer_or_null(spark, data_type, values, expected):
    requests_df = make_df(
        spark, f"product_id int, quantity {data_type}", enumerate(values)
    )
    assert (
        collect_column(validate_requests(requests_df), "quantity", "product_id")
        == expected
    )


def test_pricing_does_not_shuffle(spark):
    requests_df = spark.range(10).selectExpr(
        "id AS product_id", "id * 1.0D AS quantity"
    )
    assert "Exchange" not in physical_plan(price_requests(requests_df))


def test_revenue_beyond_64_bits_does_not_overflow(spark):
    rows = [
        (1, 5, 2.0**62),
        (1, 5, 2.0**62),
        (2, 5, 2.0**62),
        (3, 5, 2.0**62),
        (4, 6, 0.0),
    ]
    revenue_df = revenue_by_product(
        make_df(spark, "request_id bigint, product_id bigint, quantity double", rows)
    )
    assert_rows(revenue_df, [(5, 3, 3 * 2.0**62, 30 * 2.0**62)])


PREDICTION_LOG = [
    (1, 1, 7, day(2), 3.0),
    (2, 2, 7, day(4), 4.0),
    (3, 1, 7, day(5), 9.0),
    (4, 2, 7, day(6), 5.0),
    (5, 3, 7, day(7), NAN),
]


def test_requests_use_predicted_price_as_of_request_time(spark):
    requests_df = make_df(
        spark,
        SCHEMAS["bulk_requests"],
        [(n, day(n), None, 7, 2.0) for n in (1, 2, 5, 5, 8)],
    )
    quotes_df = price_with_predictions(
        requests_df, make_df(spark, SCHEMAS["prediction_log"], PREDICTION_LOG)
    )
    expected_prices = [(1, None, 10.0), (2, 1, 3.0), (5, 2, 4.0), (8, 2, 5.0)]
    assert_rows(
        quotes_df,
        [
            (request_id, 7, 2, batch_id, price, 2 * price)
            for request_id, batch_id, price in expected_prices
        ],
    )


def test_merge_predictions_is_idempotent_and_order_independent(spark, tmp_path):
    for rows in (PREDICTION_LOG[3:], PREDICTION_LOG[:3], PREDICTION_LOG[3:], []):
        current_df = merge_predictions(
            make_df(spark, SCHEMAS["prediction_log"], rows), str(tmp_path)
        )
        assert_rows(current_df, [(7, 2, 4, day(6), 5.0)])


def test_request_job_writes_responses_and_quarantine_and_overwrites_on_rerun(
    spark, tmp_path
):
    # Synthetic request bodies.
    valid_body = '{"product_id":3,"quantity":2}'
    invalid_body = '{"product_id":3,"quantity":0}'
    for first_id in (1, 11):
        rows = [
            (first_id, valid_body),
            (first_id, valid_body),
            (first_id + 1, invalid_body),
        ]
        price_request_log(
            make_df(spark, "request_id bigint, body string", rows), str(tmp_path)
        )
    assert_rows(spark.read.parquet(f"{tmp_path}/responses"), [(11, 3, 20.0)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(12, "invalid_quantity", invalid_body)],
    )
