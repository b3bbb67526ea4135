"""Tables that jobs append to or update across runs, stored as plain directories of files.

If a job fails mid-write, the previous contents remain readable and the write is safe to retry. Concurrent writers to
the same table are not supported.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import as_struct_type, col, cols
from pricewright.operators.frames import create_local_table
from pricewright.operators.ordering import keep_latest
from pricewright.session import run_concurrently
from pricewright.storage import exists, glob, read_json, write_json, write_table

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A snapshot is committed once its directory contains this marker file, suffixed with the version number.
_MARKER = "_COMMITTED-"

# Retain the previous snapshot version as well as the latest, for readers that are still using it.
_SNAPSHOT_SLOTS = 3


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = as_struct_type(schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _read_folders(
        self, folders: Sequence[str], file_format: str = "parquet", **options: str
    ) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], self.schema)
        stored_df = self.spark.read.load(
            list(folders), file_format, self.schema, basePath=self.path, **options
        )
        return stored_df.select(*cols(self.schema.names))


class AppendTable(_Table):
    """An append-only Parquet table with one partition per load or micro-batch, called an epoch.

    Epochs increase monotonically, so readers and writers only need the latest committed epoch. It is written to two
    marker files alternately, so a crash can only corrupt the one with the older epoch.
    """

    def append(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Write ``rows`` as ``epoch``, which defaults to the next one. An existing epoch is overwritten."""
        (_, older_marker), (latest_epoch, _) = self._finished()
        epoch = latest_epoch + 1 if epoch is None else epoch
        write_table(self._conform(rows), f"{self.path}/epoch={epoch}")
        write_json(self.spark, older_marker, max(epoch, latest_epoch))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed epochs, or only those earlier than ``before``."""
        _, (latest_epoch, _) = self._finished()
        max_epoch = latest_epoch if before is None else min(latest_epoch, before - 1)
        if max_epoch < 0:
            return self._read_folders([])
        stored_df = self.spark.read.schema(
            StructType([*self.schema]).add("epoch", "long")
        ).parquet(self.path)
        return stored_df.filter(F.col("epoch") <= max_epoch).select(
            *cols(self.schema.names)
        )

    def _finished(self) -> list[tuple[int, str]]:
        def read_epoch(marker: str) -> int:
            try:
                return read_json(self.spark, marker)
            except (FileNotFoundError, JSONDecodeError):
                return -1

        return sorted(
            (read_epoch(marker), marker)
            for marker in (f"{self.path}/_finished-{slot}.json" for slot in range(2))
        )


class SnapshotTable(_Table):
    """A keyed table where each update writes a full snapshot over the oldest retained version.

    Intended for current-state tables with one row per product, model or hour, which stay much smaller than their
    source logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema)
        self.file_format = file_format
        self.options = JSON_OPTIONS if file_format == "json" else {}

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest_folders = [self._folder(version) for version in self._committed()[-1:]]
        return self._read_folders(latest_folders, self.file_format, **self.options)

    def publish(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a new version that replaces the table's contents."""
        version = max(self._committed(), default=-1) + 1
        self._conform(rows).write.save(
            self._folder(version), self.file_format, "overwrite", **self.options
        )
        write_json(self.spark, f"{self._folder(version)}/{_MARKER}{version}", {})

    def replace(self, rows: DataFrame, outdated: DataFrame) -> None:
        """Delete the stored rows that match ``outdated`` on all of its columns, and insert ``rows``."""
        self.publish(
            self.read()
            .join(outdated, outdated.columns, "left_anti")
            .unionByName(self._conform(rows))
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``rows``, keeping the row with the greatest ``order_by`` per key regardless of arrival order."""
        self.publish(
            keep_latest(self.read().unionByName(self._conform(rows)), keys, order_by)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot={version % _SNAPSHOT_SLOTS}"

    def _committed(self) -> list[int]:
        return sorted(
            int(marker.rpartition(_MARKER)[2])
            for marker in glob(self.spark, f"{self.path}/*/{_MARKER}*")
        )


class PartitionedTable(_Table):
    """A Parquet table partitioned by ``key``, an integer or date column.

    Operations on selected partitions never list or open files in the others. Writes are not atomic across partitions:
    a failure during commit leaves only some updated, so the write must be retried. Streaming jobs do so automatically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def replace(self, rows: DataFrame, partition_values: Sequence[int | date]) -> None:
        """Overwrite the partitions in ``partition_values`` with ``rows``, leaving the others unchanged."""
        previous_files = {
            folder: glob(self.spark, f"{folder}/*")
            for folder in map(self._folder, partition_values)
        }
        self._overwrite(self._conform(rows), self.key)
        # Dynamic overwrite skips partitions with no new rows. Detect them by their leftover files and truncate them.
        stale_folders = [
            folder
            for folder, files in previous_files.items()
            if files and exists(self.spark, files[0])
        ]
        empty_df = self.read([]).drop(self.key)
        run_concurrently(
            self.spark,
            [partial(write_table, empty_df, folder) for folder in stale_folders],
        )

    def read(self, partition_values: Sequence[int | date] | None = None) -> DataFrame:
        """Read the given partitions, which must exist, or the whole table by default."""
        if partition_values is None:
            return self._read_folders(
                [self.path] if exists(self.spark, self.path) else []
            )
        return self._read_folders([self._folder(value) for value in partition_values])

    def _folder(self, value: int | date | str) -> str:
        return f"{self.path}/{self.key}={value}"

    def _overwrite(self, rows: DataFrame, *partition_by: str) -> None:
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", list(partition_by)
        )


class BatchTable(PartitionedTable):
    """A table partitioned by ``batch_id``, written either by appending or by replacing batches, but not both.

    Rows with a null ``batch_id`` are stored in a separate partition and belong to no batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, "batch_id")

    def append(self, rows: DataFrame, epoch: int) -> list[int]:
        """Append ``rows`` to their batches and return the affected batch IDs. An existing epoch is overwritten."""
        self._overwrite(
            self._conform(rows).withColumn("epoch", F.lit(epoch)), "batch_id", "epoch"
        )
        return self._batches_with(f"/epoch={epoch}")

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return self._batches_with("")

    def _batches_with(self, subfolder: str) -> list[int]:
        folders = glob(self.spark, self._folder("*[0-9]") + subfolder)
        return sorted(
            int(folder.removesuffix(subfolder).rpartition("=")[2]) for folder in folders
        )
