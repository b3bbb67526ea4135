"""Check that every report with an exact result matches its reference SQL query."""

import pytest

from pricewright.plans import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    pricing,
    pricing_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
)
from pricewright.session import session_settings
from tests.support import assert_same_rows, run_sql, sample_tables_dir

SQL_MODULE_BY_REPORT_MODULE = {
    drift: drift_sql,
    evaluation: evaluation_sql,
    features: features_sql,
    pricing: pricing_sql,
    profiles: profiles_sql,
    quality: quality_sql,
    scoring: scoring_sql,
}
CASES = [
    pytest.param(report, getattr(sql_module, name.upper()), id=name)
    for report_module, sql_module in SQL_MODULE_BY_REPORT_MODULE.items()
    for name, report in vars(report_module).items()
    if getattr(report, "__module__", None) == report_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("report", "sql"), CASES)
def test_report_matches_sql(spark, report, sql):
    data_dir = sample_tables_dir("sf0.01")
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(report(spark, data_dir), expected)


@pytest.mark.parametrize(("report", "sql"), CASES)
def test_report_matches_sql_on_dirty_data(spark, rough_tables, report, sql):
    # The tables contain a timestamp that falls in this time zone's daylight saving time gap.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_same_rows(report(spark, rough_tables), run_sql(sql, rough_tables))
