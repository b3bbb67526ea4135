import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from pricewright.jobs.history import (
    append_metric_reports,
    record_daily_metrics,
    upsert_model_results,
)
from pricewright.operators import metrics
from pricewright.sources.catalog import SCHEMAS
from pricewright.sources.metric_files import log_metrics, write_metrics
from tests.support import INF, NAN, assert_rows, make_df

EARLY = datetime(2025, 1, 1, 0, 0, 0, 1)
LATE = datetime(2025, 1, 2, 0, 0, 0, 2)


@pytest.fixture
def calls(spark):
    """Return label/prediction pairs where class 2 is never predicted and class 3 never appears as a label."""
    return make_df(
        spark,
        "label double, prediction double",
        [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1)],
    )


def test_weighted_metrics_match_mllib(calls):
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(calls)
        for name in metric_names
    ]
    assert expected == pytest.approx([0.5, 0.611111, 0.5, 0.533333], abs=1e-6)
    assert_rows(metrics.classification_metrics(calls, "label"), [(6, 0, *expected)])


def test_undefined_per_class_metrics_are_zero(calls):
    rare_classes_df = metrics.class_report(calls, "label").filter("class >= 2")
    assert_rows(
        rare_classes_df, [(2.0, 1, 0, 0, 0.0, 0.0, 0.0), (3.0, 0, 1, 0, 0.0, 0.0, 0.0)]
    )


def test_rows_with_null_label_or_prediction_are_skipped(spark):
    df = make_df(spark, "label string, prediction string", [("a", None), (None, "a")])
    assert_rows(
        metrics.classification_metrics(df, "label"), [(0, 2, None, None, None, None)]
    )
    assert_rows(
        metrics.classification_metrics(df.limit(0), "label"),
        [(0, 0, None, None, None, None)],
    )
    assert metrics.confusion_matrix(df, "label").isEmpty()


def test_classification_metrics_reject_continuous_values(spark):
    with pytest.raises(PySparkException, match="continuous"):
        metrics.classification_metrics(
            make_df(spark, "label double, prediction double", [(1, 1.5)]), "label"
        ).collect()


def test_mean_squared_error_skips_null_and_non_finite_values(spark):
    df = make_df(
        spark,
        "label double, prediction double",
        [(1, 3), (2, 2), (NAN, 1), (1, INF), (None, 1)],
    )
    assert_rows(metrics.mean_squared_error(df, "label"), [(2, 3, 2.0)])


def test_metrics_are_saved_as_one_json_object(spark, tmp_path):
    for accuracy in (0.1, 0.9):
        write_metrics(
            make_df(spark, "accuracy double, recall double", [(accuracy, None)]),
            str(tmp_path),
        )
    assert [json.loads(file.read_text()) for file in tmp_path.glob("*.json")] == [
        {"accuracy": 0.9, "recall": None}
    ]


def test_log_metrics_is_idempotent_per_run(spark, tmp_path):
    for run_id in ("first", "second", "first"):
        history_df = log_metrics(
            make_df(spark, "n bigint, mse double", [(3, 0.5)]), str(tmp_path), run_id
        )
    assert_rows(
        history_df,
        [
            (run_id, *metric)
            for run_id in ("first", "second")
            for metric in [("n", 3.0), ("mse", 0.5)]
        ],
    )


def test_reports_are_deduplicated_across_batches(spark, tmp_path):
    first = (1, "m", EARLY, [("mse", 1.0), ("mse", NAN), None])
    second = (2, "m", LATE, [("MSE", 2.0)])
    for batch in (
        [first, first],
        [],
        [first, second, (3, "m", LATE, None), (4, "m", LATE, [])],
    ):
        history_df = append_metric_reports(
            make_df(spark, SCHEMAS["metric_reports"], batch), str(tmp_path)
        )
    expected = [
        (1, 0, "mse", 1.0),
        (1, 1, "mse", None),
        (1, 2, None, None),
        (2, 0, "MSE", 2.0),
    ]
    assert_rows(history_df.drop("model_name", "reported_at"), expected)


def test_upsert_replaces_entire_model_row_with_latest_report(spark, tmp_path):
    batches = [
        [
            (1, "a", EARLY, [("accuracy", 0.5)]),
            (5, "B", LATE, [("mse", 1.0), ("mse", INF), ("Recall", 1.0)]),
        ],
        [(2, "a", EARLY, None), (9, "B", EARLY, [("mse", 3.0)])],
    ]
    for batch in batches * 2:
        results_df = upsert_model_results(
            make_df(spark, SCHEMAS["metric_reports"], batch), str(tmp_path)
        )
    assert_rows(
        results_df, [("a", 2, EARLY, *[None] * 5), ("B", 5, LATE, *[None] * 4, INF)]
    )


def test_daily_metrics_rerun_overwrites_only_affected_partition(spark, tmp_path):
    initial_rows = [
        (1, "m", EARLY, 1, 1.0, 2.0, None, None),
        (2, "m", LATE, 1, 1.0, 3.0, "cut", "cut"),
    ]
    assert (
        record_daily_metrics(
            make_df(spark, SCHEMAS["scored_cases"], initial_rows), str(tmp_path)
        ).count()
        == 6
    )
    other_day_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "scored_on=2025-01-01").iterdir()
    }
    rerun_df = make_df(
        spark, SCHEMAS["scored_cases"], [(2, "m", LATE, 1, None, 3.0, None, "cut")]
    )
    assert_rows(
        record_daily_metrics(rerun_df, str(tmp_path)),
        [("m", date(2025, 1, 1), "mse", 1.0)],
    )
    assert other_day_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in other_day_mtimes.items()
    )
