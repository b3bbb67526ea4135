"""Check the physical plans of the reports for scalability regressions."""

import re

import pytest

from pricewright.plans.index import all_reports
from pricewright.session import session_settings
from tests.support import physical_plan, sample_tables_dir


@pytest.fixture
def plan_of(spark, spread_out):
    def get_plan(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return physical_plan(
                all_reports()[name](spark, sample_tables_dir("sf0.001"))
            )

    return get_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("split_features_target", 1, 0),
        ("standard_scale_columns", 1, 0),
        ("score_custom_model", 1, 0),
        ("encode_product_columns", 1, 0),
        ("price_bulk_requests", 1, 1),
        ("request_record_validity", 1, 1),
        ("missing_counts", 1, 1),
        ("cleaning_impact", 1, 1),
        ("correlation_matrix", 1, 1),
        ("compare_model_versions", 1, 1),
        ("forest_error_by_tree_count", 1, 1),
        ("price_correlation_by_category", 2, 1),
        ("quoted_revenue_by_product", 1, 2),
        ("approx_describe_numeric", 1, 2),
        ("classification_metrics_by_model", 1, 3),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (scans, shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "price_requests_with_predictions",
        "live_error_by_batch",
        "describe_by_product",
        "price_density",
        "column_histograms",
        "missing_patterns",
        "drift_threshold_sweep",
        "record_violation_report",
    ],
)
def test_plan_avoids_cartesian_and_nested_loop_joins_and_row_wise_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("price_histogram", "unit_price:double"),
        (
            "mse_by_model",
            "model_name:string,actual_price:double,predicted_price:double",
        ),
        (
            "score_custom_model",
            "obs_id:bigint,unit_cost:double,rival_price:double,demand_index:double,discount:double",
        ),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


def test_latest_batch_filters_are_pushed_down(plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: \[[^]]*EqualTo\(batch_id",
                plan_of("drift_latest_batch"),
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["drift_threshold_sweep", "feature_changes_by_batch"])
def test_batch_comparisons_use_broadcast_joins(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan and not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan
    )
