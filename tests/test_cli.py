import json
import shutil

import pytest

from pricewright.cli import main
from tests.support import (
    assert_same_rows,
    collect_column,
    sample_tables_dir,
    write_files,
)


@pytest.fixture
def tables(spark):
    return sample_tables_dir("sf0.001")


def test_preprocess_train_and_score_csv_end_to_end(spark, tmp_path):
    csv_text = "id,cost,price\n1,NA,1\n" + "".join(
        f"{n},{n},{2 * n}\n" for n in range(60)
    )
    raw_dir = write_files(tmp_path / "raw", {"a.csv": csv_text})
    clean_dir, model_dir, scored_dir = (
        f"{tmp_path}/{name}" for name in ("clean", "model", "scored")
    )
    assert main(["preprocess", raw_dir, clean_dir]) == 0
    assert (
        main(
            [
                "train",
                f"{clean_dir}/records",
                model_dir,
                "--keys",
                "id",
                "--trees",
                "5",
                "--depth",
                "3",
            ]
        )
        == 0
    )
    assert main(["score-csv", raw_dir, model_dir, scored_dir]) == 0
    assert (
        spark.read.csv(scored_dir, header=True)
        .filter("abs(double(price) - double(prediction)) < 25")
        .count()
        == 60
    )


def test_score_imputes_missing_features_with_mean(spark, tmp_path):
    csv_text = "id,cost,price\n" + "".join(f"{n},{n},{2 * n}\n" for n in range(200))
    raw_dir = write_files(tmp_path / "raw", {"a.csv": csv_text})
    main(
        [
            "train",
            raw_dir,
            f"{tmp_path}/model",
            "--keys",
            "id",
            "--trees",
            "5",
            "--depth",
            "4",
        ]
    )
    spark.sql("VALUES (1, NULL), (2, double('NaN')) AS gaps(id, cost)").write.parquet(
        f"{tmp_path}/gaps"
    )
    main(["score", f"{tmp_path}/gaps", f"{tmp_path}/model", f"{tmp_path}/scored"])
    price_at_mean_cost = pytest.approx(2 * 99.5, abs=15)
    assert (
        collect_column(spark.read.parquet(f"{tmp_path}/scored"), "prediction", "id")
        == [price_at_mean_cost] * 2
    )


def test_validate_returns_nonzero_exit_code_on_failure(tables, capsys):
    assert main(["validate", f"{tables}/price_observations.parquet"]) == 1
    assert "'is_valid': False" in capsys.readouterr().out
    assert main(["validate", f"{tables}/csv_lines.parquet"]) == 0


def test_evaluate_loads_stored_model_by_name(tables, tmp_path):
    main(
        [
            "evaluate",
            f"{tables}/price_observations.parquet",
            f"{tables}/model_trees.parquet#move_v1",
            str(tmp_path),
        ]
    )
    (metrics,) = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    assert metrics["recall"] == pytest.approx(metrics["accuracy"])


def test_evaluate_logs_metrics_to_history(spark, tables, tmp_path):
    inputs = [
        f"{tables}/price_observations.parquet",
        f"{tables}/model_trees.parquet#move_v1",
    ]
    main(
        [
            "evaluate",
            *inputs,
            f"{tmp_path}/metrics",
            "--log-as",
            f"{tmp_path}/history",
            "nightly",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/history").filter("run_id = 'nightly'").count()
        == 5
    )


def test_check_files_and_infer_schema(spark, tmp_path, capsys):
    raw_dir = write_files(tmp_path, {"whole.csv": "id,price\n1,2\n"})
    assert main(["check-files", raw_dir]) == 0
    write_files(tmp_path, {"gappy.csv": "id,price\n,2.5\n"})
    assert main(["check-files", raw_dir]) == 1
    assert "gappy.csv" in capsys.readouterr().out
    main(["infer-schema", raw_dir])
    assert "double" in capsys.readouterr().out


def test_monitor_stream_processes_all_available_input(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/scoring_batches.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    main(
        [
            "monitor",
            f"{tmp_path}/inbox",
            f"{tables}/model_trees.parquet#price_v1",
            f"{tmp_path}/monitor",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/monitor/verdicts").count() == 25


def test_report_prints_or_saves_output(spark, tables, tmp_path, capsys):
    main(["report", "price_histogram", tables])
    assert "bin_lo" in capsys.readouterr().out
    main(["report", "price_histogram", tables, "--save", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 30


def test_apply_features_matches_build_features(spark, tables, tmp_path):
    source_path = f"{tables}/price_observations.parquet"
    column_args = [
        "--categorical",
        "market",
        "--numeric",
        "unit_cost",
        "--keys",
        "obs_id",
    ]
    main(["build-features", source_path, f"{tmp_path}/built", *column_args])
    main(
        [
            "apply-features",
            source_path,
            f"{tmp_path}/built/fitted",
            f"{tmp_path}/applied",
        ]
    )
    built_df, applied_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("built/table", "applied")
    )
    assert_same_rows(
        built_df.drop("unit_price"), applied_df.select("obs_id", "market", "unit_cost")
    )


@pytest.mark.parametrize(
    ("command", "table", "models", "result"),
    [
        ("score", "price_observations", ["price_v1"], ""),
        ("price", "request_log", [], "responses"),
        ("merge-predictions", "prediction_log", [], ""),
        ("log-reports", "metric_reports", [], "history"),
        ("daily-metrics", "scored_cases", [], ""),
        ("daily-summaries", "price_observations", [], ""),
        ("stream-requests", "request_log", [], "responses"),
        ("stream-revenue", "bulk_requests", [], "totals"),
        ("stream-profile", "price_observations", [], "profile"),
        ("stream-scores", "price_observations", ["price_v1", "move_v1"], "scored"),
        ("stream-metrics", "scored_cases", [], "metrics"),
        ("stream-alerts", "prediction_log", [], "alerts"),
    ],
)
def test_command_writes_output(spark, tables, tmp_path, command, table, models, result):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{tables}/{table}.parquet", tmp_path / "inbox")
    model_paths = [f"{tables}/model_trees.parquet#{name}" for name in models]
    assert main([command, f"{tmp_path}/inbox", *model_paths, f"{tmp_path}/output"]) == 0
    assert not spark.read.parquet(f"{tmp_path}/output/{result}").isEmpty()
