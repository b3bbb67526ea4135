"""Test summaries, distributions and correlations against NumPy and pandas."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from pricewright.jobs.history import record_daily_summaries
from pricewright.operators import correlation, distributions, sketches, summaries
from pricewright.plans import profiles, profiles_sql
from pricewright.session import session_settings
from tests.support import (
    INF,
    NAN,
    assert_rows,
    collect_column,
    make_df,
    run_sql,
    sample_tables_dir,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def make_numeric_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def or_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def test_summary_of_small_column(spark):
    df = make_numeric_df(spark, [1.0, 2.0, 3.0, 4.0, None, NAN])
    assert_rows(
        summaries.describe(df),
        [("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)],
    )
    assert_rows(summaries.column_mean(df, "x"), [(2.5,)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, *[None] * 7)),
        ([0.1], (1, 0.1, None, *[0.1] * 5)),
        ([0.1] * 3, (3, 0.1, 0.0, *[0.1] * 5)),
        ([1.0, 2.0, INF], (3, INF, None, 1.0, 1.5, 2.0, INF, INF)),
        ([-INF, INF], (2, None, None, -INF, None, None, None, INF)),
        ([INF, INF], (2, INF, None, *[INF] * 5)),
    ],
)
def test_summary_edge_cases(spark, values, expected):
    assert_rows(
        summaries.describe_numeric(make_numeric_df(spark, values)),
        [("x", *expected)],
        tolerance=0,
    )


def test_describe_preserves_column_order(spark):
    df = spark.range(3).selectExpr("id AS z", "'x' AS text", "id AS a", "id AS m")
    assert [row.column_name for row in summaries.describe(df).collect()] == [
        "z",
        "a",
        "m",
    ]


def test_group_summaries_are_exact_when_groups_span_many_partitions(spark):
    rng = np.random.default_rng(4)
    groups = np.where(rng.random(6000) < 0.5, 7, rng.integers(0, 60, 6000))
    values = np.where(
        rng.random(6000) < 0.3, 1e9, 1e9 + rng.normal(0, 1000, 6000).round(1)
    )
    rows = [(int(group) or None, float(value)) for group, value in zip(groups, values)]
    summary_pdf = pd.Series(values).groupby(groups).describe()
    expected = [
        (group or None, int(n), *map(or_none, stats))
        for group, n, *stats in summary_pdf.itertuples()
    ]
    assert_rows(
        summaries.describe_groups(make_df(spark, "g int, x double", rows), "x", ["g"]),
        expected,
    )


def test_categorical_summary_breaks_ties_by_code_point(spark):
    df = make_df(
        spark,
        "a string, unused string",
        [(value, None) for value in ["b", "b", "B", "B", "", None]],
    )
    assert_rows(
        summaries.describe(df), [("a", 5, 3, "B", 2), ("unused", 0, 0, None, None)]
    )


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(5).lognormal(size=2000)
    counts, edges = np.histogram(values, 30)
    histogram_df = distributions.histogram(
        make_numeric_df(spark, [*values.tolist(), NAN, INF, None]), "x"
    )
    assert 0 in counts
    assert_rows(
        histogram_df,
        zip(range(30), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()),
    )


def test_distributions_of_constant_and_all_null_columns(spark):
    assert_rows(
        distributions.histogram(make_numeric_df(spark, [3.0, 3.0]), "x", 2),
        [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)],
    )
    assert distributions.histogram(make_numeric_df(spark, [None]), "x").isEmpty()
    assert distributions.kernel_density(
        make_numeric_df(spark, [0.1] * 9), "x"
    ).isEmpty()


def test_density_of_small_column(spark):
    density_df = distributions.kernel_density(
        make_numeric_df(spark, [1.0, 2.0, 3.0, 4.0, NAN]), "x", points=3, bins=3
    )
    expected = [
        (0, 1.0, 0.175945, 0.703779),
        (1, 2.5, 0.241865, 0.967460),
        (2, 4.0, 0.175945, 0.703779),
    ]
    assert_rows(density_df, expected, tolerance=1e-5)


def test_approximate_density_is_within_tolerance_with_extreme_outliers(spark):
    df = make_numeric_df(
        spark, [*np.random.default_rng(6).normal(size=50_000).tolist(), -3.0e3, 1.0e3]
    )
    exact = np.array(
        collect_column(distributions.density_curves(df), "density", "point")
    )
    approximate = np.array(
        collect_column(
            distributions.density_curves(df, exact=False), "density", "point"
        )
    )
    assert np.abs(approximate - exact).max() <= 0.01 * exact.max()


def test_approximate_density_is_within_tolerance_on_training_set(spark):
    tables_dir = sample_tables_dir("sf0.01")
    exact = (
        run_sql(profiles_sql.EXACT_DENSITY_CURVES, tables_dir)
        .to_pandas()
        .set_index(["column_name", "point"])
        .density
    )
    approximate = (
        profiles.approx_density_curves(spark, tables_dir)
        .toPandas()
        .set_index(["column_name", "point"])
        .density
    )
    assert len(approximate) == len(exact)
    assert (
        (approximate - exact).abs() / exact.groupby("column_name").max() <= 0.01
    ).all()


def test_correlations_match_pandas_across_batches_and_partitions(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=700)
    pdf = pd.DataFrame(
        {
            "a": base,
            "offset": 1.7e9 + 1000 * (base + rng.normal(size=700)),
            "constant": 0.2,
            "gappy": np.where(base > 0, -base, np.nan),
            "flat_beside_gappy": np.where(base > 0, 0.1, base),
            "far_beside_gappy": np.where(base > 0, 1e6 + base, 0),
            "unused": np.nan,
        }
    )
    pdf.loc[::9, "a"] = np.inf
    finite_pdf = pdf.replace(np.inf, np.nan)
    corr_matrix = finite_pdf.corr()
    expected = [
        (a, b, len(finite_pdf[[a, b]].dropna()), or_none(corr_matrix[a][b]))
        for a in pdf
        for b in pdf
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        df = make_df(
            spark, ", ".join(f"{name} double" for name in pdf), pdf.to_numpy().tolist()
        )
        assert_rows(correlation.correlation_matrix(df), expected)
    target_corr_df = correlation.correlation_with_target(df, list(pdf), "gappy")
    assert_rows(
        target_corr_df, [(a, n, corr) for a, b, n, corr in expected if b == "gappy"]
    )


def test_correlation_matrix_handles_empty_input(spark):
    assert_rows(
        correlation.correlation_matrix(make_numeric_df(spark, [])),
        [("x", "x", 0, None)],
    )


def test_approximate_quartiles_are_within_rank_error(spark):
    df = spark.range(0, 300_000, 1, 40).selectExpr(
        "(id * 7919) % 300000 AS x", "CAST(NULL AS DOUBLE) AS unused"
    )
    summary = {
        row.column_name: row for row in sketches.approx_describe_numeric(df).collect()
    }
    assert [summary["x"][name] for name in summaries.QUARTILES] == pytest.approx(
        [75_000, 150_000, 225_000], abs=300
    )
    assert tuple(summary["unused"]) == ("unused", 0, *[None] * 7)


def test_approximate_categorical_summary(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 100 = 0, '', CAST(id AS STRING)) AS some",
        "CAST(id AS STRING) AS unique",
        "CAST(NULL AS STRING) AS unused",
    )
    repeated_stats, unique_stats, null_stats = sorted(
        sketches.approx_describe_categorical(df).collect()
    )
    assert (repeated_stats.n, repeated_stats.top_value, repeated_stats.top_count) == (
        200_000,
        "",
        pytest.approx(2000, abs=200),
    )
    assert unique_stats.n_distinct == pytest.approx(200_000, rel=0.05)
    assert unique_stats.top_value is not None and unique_stats.top_count <= 200
    assert tuple(null_stats) == ("unused", 0, 0, None, None)


def test_daily_summaries_roll_up_by_month_and_rerun_overwrites_affected_days(
    spark, tmp_path
):
    schema = "observed_at timestamp_ntz, unit_price double, customer_ref string"
    january_rows = [
        (datetime(2025, 1, 1) + timedelta(days=n % 31), float(n), f"c{n % 5000}")
        for n in range(20_001)
    ]
    february_rows = [
        (datetime(2025, 2, 3), NAN, ""),
        (datetime(2025, 2, 4), None, None),
    ]
    for batch in (january_rows, february_rows, february_rows):
        profile_df = record_daily_summaries(
            make_df(spark, schema, batch), str(tmp_path)
        )
    january, february, overall = sorted(profile_df.collect())
    assert tuple(january[1:]) == (
        20_001,
        20_001,
        10_000,
        pytest.approx(10_000, abs=400),
        pytest.approx(5000, rel=0.05),
    )
    assert tuple(february) == ("2025-02", 2, 0, None, None, 1)
    assert (overall.period, overall.n_rows, overall.n_customers) == (
        "all",
        20_003,
        pytest.approx(5001, rel=0.05),
    )
