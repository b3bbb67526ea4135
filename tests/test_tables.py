import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricewright.sources import tables
from pricewright.sources.tables import AppendTable, BatchTable, SnapshotTable
from pricewright.storage import create_scratch_path, get_shared_temp_dir, write_bytes
from tests.support import assert_rows, make_df

SCHEMA = "key bigint, value bigint"
BATCH_SCHEMA = "batch_id bigint, value bigint"


def make_failing_df(spark):
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(0, 4, 1, 4).select(
        F.col("id").alias("key"), value.alias("value")
    )


def test_failed_publish_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.publish(make_df(spark, SCHEMA, [(1, 5)]))
    with pytest.raises(PySparkException):
        table.publish(make_failing_df(spark))
    assert_rows(table.read(), [(1, 5)])
    table.upsert(make_df(spark, SCHEMA, [(1, 4), (2, 1)]), ["key"], ["value"])
    assert_rows(table.read(), [(1, 5), (2, 1)])


def test_append_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for epoch, rows in [(0, [(1, 5)]), (1, []), (2, [(-2, 6)]), (2, [(-2, 6)])]:
        table.append(make_df(spark, SCHEMA, rows), epoch)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark))
    assert_rows(table.read(), [(1, 5), (-2, 6)])
    assert_rows(table.read(before=2), [(1, 5)])


def test_crash_during_commit_preserves_earlier_epochs(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for value in range(3):
        table.append(make_df(spark, SCHEMA, [(1, value)]))
    with monkeypatch.context() as patch:
        patch.setattr(
            tables,
            "write_json",
            lambda session, path, _: write_bytes(session, path, b""),
        )
        table.append(make_df(spark, SCHEMA, [(1, 3)]))
    assert_rows(table.read(), [(1, 0), (1, 1), (1, 2)])
    table.append(make_df(spark, SCHEMA, [(1, 3)]))
    assert_rows(table.read(), [(1, 0), (1, 1), (1, 2), (1, 3)])


def test_snapshot_table_retains_bounded_number_of_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for version in range(11):
        previous_df = table.read()
        table.publish(make_df(spark, SCHEMA, [(1, version)]))
    assert_rows(table.read(), [(1, 10)])
    assert_rows(previous_df, [(1, 9)])
    assert len(list(tmp_path.iterdir())) == 3


def test_batch_table_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), BATCH_SCHEMA)
    for epoch, rows in [
        (0, [(1, 5)]),
        (1, []),
        (2, [(-2, 6), (1, 7)]),
        (2, [(-2, 6), (1, 7)]),
    ]:
        assert table.append(make_df(spark, BATCH_SCHEMA, rows), epoch) == [
            batch_id for batch_id, _ in rows
        ]
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark).toDF("batch_id", "value"), 3)
    assert table.batches() == [-2, 1]
    assert_rows(table.read(), [(1, 5), (1, 7), (-2, 6)])
    assert all("batch_id=-2" in file for file in table.read([-2]).inputFiles())


def test_replace_clears_batches_with_no_new_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), BATCH_SCHEMA)
    table.replace(make_df(spark, BATCH_SCHEMA, [(1, 1), (2, 2), (3, 3)]), [1, 2, 3])
    table.replace(make_df(spark, BATCH_SCHEMA, [(2, 9)]), [2, 3])
    assert_rows(table.read(), [(1, 1), (2, 9)])


def test_scratch_paths_are_unique_and_under_shared_temp_dir(spark):
    first_path = create_scratch_path(spark, "x")
    second_path = create_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(get_shared_temp_dir(spark).rstrip("/"))
