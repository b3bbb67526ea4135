"""Base class and state store settings for streaming jobs with checkpointing and idempotent writes."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.session import (
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
)
from pricewright.sources.tables import AppendTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

_QUERY_START_LOCK = threading.Lock()


def large_state_config(
    spark: SparkSession, num_partitions: int | None = None
) -> dict[str, str]:
    """Return Spark settings that keep state in RocksDB on executor disks, for state that grows with the row count.

    ``num_partitions`` defaults to the session's shuffle partition count and cannot be changed after the first run.
    """
    return {
        "spark.sql.shuffle.partitions": str(
            num_partitions or get_shuffle_partitions(spark)
        ),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count costs an extra lookup on every write.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }


def small_state_config(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for small aggregation state.

    Uses few partitions because every state partition writes a file per micro-batch, even when it is empty.
    """
    return {
        "spark.sql.shuffle.partitions": str(
            math.ceil(get_shuffle_partitions(spark) / 100)
        )
    }


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``output``.

    After a failure, Spark replays the last micro-batch with the same epoch ID. Every :meth:`publish` implementation
    is idempotent, so no rows are lost or duplicated.
    """

    output_mode = "append"
    # Only stateless jobs may disable caching, and they should when re-reading a micro-batch is cheap.
    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.output = output
        self.state_settings = state_settings or {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch of :meth:`prepare` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._publish_cached if self.cache_batches else self.publish)
        )
        # A query copies the session config on startup, so jobs that share a session must start one at a time.
        with _QUERY_START_LOCK, session_settings(
            stream_df.sparkSession, self.state_settings
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, stop the query, and return :meth:`result`."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def append_all(
        self, dfs_by_table: Mapping[AppendTable, DataFrame], epoch_id: int
    ) -> None:
        """Append one epoch's rows to several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(table.append, df, epoch_id) for table, df in dfs_by_table.items()],
        )

    def _publish_cached(self, batch_df: DataFrame, epoch_id: int) -> None:
        # count() evaluates every partition exactly once, which also makes stateful operators commit their state.
        batch_df.persist()
        try:
            batch_df.count()
            self.publish(batch_df, epoch_id)
        finally:
            batch_df.unpersist()
