"""Test that approximate reports stay within their documented error bounds of exact pandas results."""

import numpy as np
import pandas as pd
import pytest

from pricewright.operators.summaries import QUARTILES
from pricewright.plans import profiles
from tests.support import sample_tables_dir


@pytest.fixture(params=["sample", "rough"])
def tables(request, rough_tables):
    return sample_tables_dir("sf0.1") if request.param == "sample" else rough_tables


def finite_values(values: pd.Series) -> pd.Series:
    return values[np.isfinite(values)].astype(float)


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> None:
    rank_tolerance = error * len(values) + 1
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_numeric_summary(spark, tables):
    samples = pd.read_parquet(f"{tables}/training_set.parquet").drop(
        columns="sample_id"
    )
    summary = profiles.approx_describe_numeric(spark, tables).collect()
    assert sorted(row.column_name for row in summary) == sorted(samples)
    for row in summary:
        values = finite_values(samples[row.column_name])
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        assert (row.mean, row.std) == pytest.approx(
            (values.mean(), values.std()), rel=1e-9
        )
        for name, quantile in QUARTILES.items():
            assert_rank_within(values, row[name], quantile, error=0.001)


def test_text_summary(spark, tables):
    observations = pd.read_parquet(f"{tables}/price_observations.parquet")
    summary = profiles.approx_describe_text(spark, tables).collect()
    assert sorted(row.column_name for row in summary) == sorted(
        observations.select_dtypes(object)
    )
    for row in summary:
        counts = observations[row.column_name].value_counts()
        assert row.n == counts.sum()
        assert row.n_distinct == pytest.approx(len(counts), rel=0.05)
        assert counts[row.top_value] == pytest.approx(counts.max(), abs=0.001 * row.n)
        assert row.top_count == pytest.approx(counts[row.top_value], abs=0.001 * row.n)


def test_monthly_profile(spark, tables):
    observations = pd.read_parquet(f"{tables}/price_observations.parquet")
    sales_by_period = {
        "all": observations,
        **dict(
            iter(observations.groupby(observations.observed_at.dt.strftime("%Y-%m")))
        ),
    }
    profile = profiles.approx_monthly_profile(spark, tables).collect()
    assert sorted(row.period for row in profile) == sorted(sales_by_period)
    for row in profile:
        sales = sales_by_period[row.period]
        prices = finite_values(sales.unit_price)
        assert (row.n_rows, row.n_prices, row.mean_price) == (
            len(sales),
            len(prices),
            pytest.approx(prices.mean()),
        )
        assert_rank_within(prices, row.median_price, 0.5, error=0.02)
        assert row.n_customers == pytest.approx(
            len(set(sales.customer_ref.dropna())), rel=0.05
        )
