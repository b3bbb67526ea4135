"""Test streaming jobs by restarting them for each input batch and replaying already published micro-batches."""

import logging
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pricewright import session
from pricewright.models.scoring import predict
from pricewright.models.stored import StoredForest
from pricewright.operators.frames import create_local_table
from pricewright.sources.catalog import SCHEMAS, stream_table
from pricewright.storage import exists, glob
from pricewright.streaming.model_metrics import SlidingModelMetrics
from pricewright.streaming.observations import (
    ColumnProfiler,
    CsvCleaner,
    ObservationScorer,
)
from pricewright.streaming.requests import (
    HourlyRevenue,
    RequestResponder,
    is_first_in_block,
)
from tests.support import INF, NAN, assert_rows, collect_column, write_files
from tests.trees import stump, make_trees_df

JANUARY = datetime(2025, 1, 1, 9, 30)
JUNE = datetime(2025, 6, 1, 9, 30)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source and run the job. With ``crash``, it first fails between publish and commit."""

    def append_and_run(job, table_name: str, rows: list[dict], crash: bool = False):
        input_dir = f"{tmp_path}/inbox"
        create_local_table(spark, rows, SCHEMAS[table_name]).coalesce(2).write.mode(
            "append"
        ).parquet(input_dir)
        if crash:
            crash_after_publishing(job, stream_table(spark, input_dir, table_name))
        return job.catch_up(stream_table(spark, input_dir, table_name))

    return append_and_run


def crash_after_publishing(job, stream_df) -> None:
    original_publish = job.publish

    def publish_and_fail(batch_df, epoch):
        original_publish(batch_df, epoch)
        raise RuntimeError("lost before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(job, "publish", publish_and_fail)
        job.catch_up(stream_df)


def test_requests_are_processed_exactly_once_regardless_of_lateness(
    spark, output, deliver
):
    def make_request(request_id: int, received_at: datetime, quantity: int) -> dict:
        # Synthetic request body.
        return {
            "request_id": request_id,
            "received_at": received_at,
            "body": f'{{"product_id":7,"quantity":{quantity}}}',
        }

    job = RequestResponder(spark, output)
    deliver(
        job,
        "request_log",
        [
            make_request(1, JANUARY, 2),
            make_request(1, JANUARY, 2),
            make_request(2, JUNE, 0),
        ],
    )
    late_rows = [
        make_request(1, JANUARY, 2),
        make_request(2, JUNE, 0),
        make_request(3, JANUARY, 1),
    ]
    assert_rows(
        deliver(job, "request_log", late_rows, crash=True),
        [(1, JANUARY, 7, 20.0), (3, JANUARY, 7, 10.0)],
    )
    assert_rows(
        job.quarantine.read().select("request_id", "status"), [(2, "invalid_quantity")]
    )


def test_hot_key_is_deduplicated_locally_before_shuffle(spark):
    requests_df = spark.range(0, 6000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 4611686018427387904 + id, 7) AS request_id"
    )
    deduped_df = requests_df.filter(is_first_in_block(requests_df.request_id))
    assert (deduped_df.count(), deduped_df.distinct().count()) == (2000 + 4, 2000 + 1)


@pytest.mark.parametrize("state_partitions", [None, 3])
def test_late_requests_update_hourly_totals(spark, output, deliver, state_partitions):
    def make_request(request_id: int, requested_at: datetime, quantity: float) -> dict:
        return {
            "request_id": request_id,
            "requested_at": requested_at,
            "product_id": 7,
            "quantity": quantity,
        }

    job = HourlyRevenue(spark, output, state_partitions=state_partitions)
    deliver(
        job, "bulk_requests", [make_request(1, JANUARY, 2), make_request(2, JUNE, NAN)]
    )
    totals_df = deliver(
        job,
        "bulk_requests",
        [make_request(1, JANUARY, 2), make_request(3, JANUARY, 1)],
        crash=True,
    )
    assert_rows(
        totals_df,
        [(JANUARY.replace(minute=0), 2, 0, 30.0), (JUNE.replace(minute=0), 1, 1, 0.0)],
    )
    assert len(glob(spark, f"{output}/checkpoint/state/0/[0-9]")) == (
        state_partitions or 8
    )


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, output, deliver, monkeypatch
):
    monkeypatch.setattr(session, "_STREAM_BYTES_PER_PARTITION", 1)
    job = RequestResponder(spark, output)
    deliver(
        job,
        "request_log",
        [{"request_id": i % 3, "received_at": JUNE} for i in range(4)],
    )
    assert (
        0 < job.quarantine.read(before=1).count() < job.quarantine.read().count() == 3
    )


def test_each_file_is_cleaned_exactly_once(spark, output, tmp_path):
    job = CsvCleaner(spark, output, "id bigint, price double")
    # Synthetic files with malformed records.
    input_dir = write_files(
        tmp_path / "inbox", {"b.csv": "id,price\n1,2\n1,2\n2,NA\n3,4,5\n"}
    )
    job.catch_up(job.watch(input_dir))
    write_files(tmp_path / "inbox", {"a.csv": "id,price\n4,1e1\nx,1\n"})
    crash_after_publishing(job, job.watch(input_dir))
    assert_rows(
        job.catch_up(job.watch(input_dir)),
        [("b.csv", 1, 2.0), ("b.csv", 1, 2.0), ("a.csv", 4, 10.0)],
    )
    assert_rows(job.quarantine.read(), [("b.csv", "surplus_fields", "3,4,5")])


def test_csv_stream_preserves_carriage_returns_and_whitespace_only_lines(
    spark, output, tmp_path
):
    job = CsvCleaner(spark, output, "name string")
    input_dir = write_files(
        tmp_path / "inbox",
        {"a.csv": 'name\n"a\rb"\nc\rd\n  \n\n\t\nname\n', "b.csv": "name\r\ne\r\n"},
    )
    names_df = job.catch_up(job.watch(input_dir)).select("name")
    assert_rows(
        names_df, [(name,) for name in ("a\rb", "c\rd", "  ", "\t", "name", "e")]
    )


def test_column_profile_is_published_after_each_input_batch(spark, output, deliver):
    job = ColumnProfiler(spark, output, ["unit_cost"])
    assert_rows(
        deliver(job, "price_observations", []),
        [("unit_cost", 0, 0, None, None, None, None)],
    )
    first_profile_df = deliver(
        job, "price_observations", [{"unit_cost": cost} for cost in (1.0, NAN, INF)]
    )
    assert_rows(first_profile_df, [("unit_cost", 1, 1, 1.0, 0.0, 1.0, 1.0)])
    second_profile_df = deliver(
        job, "price_observations", [{"unit_cost": 3.0}, {}], crash=True
    )
    assert_rows(second_profile_df, [("unit_cost", 2, 2, 2.0, 1.0, 1.0, 3.0)])


def test_observations_with_missing_features_are_quarantined(spark, output, deliver):
    price_model, move_model = (
        StoredForest(make_trees_df(spark, [stump("unit_cost", 5.0, *leaves)]))
        for leaves in [(1.0, 2.0), "ab"]
    )
    job = ObservationScorer(
        spark, output, price_model, move_model, features=["unit_cost"]
    )
    rows = [{"obs_id": 1, "unit_cost": 9.0}, {"obs_id": 2, "unit_cost": NAN}]
    deliver(job, "price_observations", rows)
    assert_rows(
        deliver(job, "price_observations", rows[:1], crash=True),
        [(1, None, 2.0, "b")] * 2,
    )
    assert collect_column(job.quarantine.read(), "obs_id", "obs_id") == [2]


def test_late_record_updates_all_overlapping_windows(spark, output, deliver):
    def make_scored_case(day: int, error: float, predicted_move: str | None) -> dict:
        prices = {"actual_price": 1.0, "predicted_price": 1.0 + error}
        moves = {"actual_move": "cut", "predicted_move": predicted_move}
        return {
            "model_name": "m",
            "scored_at": datetime(2025, 1, day),
            **prices,
            **moves,
        }

    job = SlidingModelMetrics(spark, output, days=2)
    deliver(
        job,
        "scored_cases",
        [make_scored_case(11, 1.0, "cut"), make_scored_case(30, INF, "hold")],
    )
    expected = [
        (9, 1, 9.0, 0, None),
        (10, 2, 5.0, 1, 1.0),
        (11, 1, 1.0, 1, 1.0),
        (29, 0, None, 1, 0.0),
        (30, 0, None, 1, 0.0),
    ]
    windows_df = deliver(
        job, "scored_cases", [make_scored_case(10, 3.0, None)], crash=True
    )
    assert_rows(
        windows_df, [("m", date(2025, 1, day), *metrics) for day, *metrics in expected]
    )


def make_scoring_row(batch_id: int, cost: float, row_index: int = 0) -> dict:
    sent_at = datetime(2025, 1, batch_id)
    return {
        "row_id": 10 * batch_id + row_index,
        "batch_id": batch_id,
        "product_id": 7,
        "sent_at": sent_at,
        "unit_cost": cost,
    }


def make_log_entry(
    entry_id: int, batch_id: int, product_id: int, prediction: float
) -> dict:
    return {
        "entry_id": entry_id,
        "batch_id": batch_id,
        "product_id": product_id,
        "prediction": prediction,
    }


OLD_PRICES = [(datetime(2024, 12, 1), 1.0, 2.0), (datetime(2024, 12, 1), 9.0, 18.0)]
