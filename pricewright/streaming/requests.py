"""Streaming jobs for pricing requests that handle late and duplicate deliveries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.pricing import (
    FLAT_UNIT_PRICE,
    price_json_requests,
    is_valid_request,
    price_requests,
)
from pricewright.sources.tables import AppendTable, SnapshotTable
from pricewright.streaming.base import StreamJob, large_state_config


class _DeduplicatedRequestStream(StreamJob):
    """Base class for jobs that deduplicate requests by ``request_id``.

    IDs are never evicted from the state, so results are exact however late a request or duplicate arrives. Size
    ``state_partitions`` for the eventual number of IDs, because it cannot be changed after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        unit_price: float = FLAT_UNIT_PRICE,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, output, large_state_config(spark, state_partitions))
        self.unit_price = unit_price

    def first_arrivals(self, requests_df: DataFrame) -> DataFrame:
        """Deduplicate the stream by ``request_id``, keeping the first occurrence."""
        return requests_df.filter(
            is_first_in_block(F.col("request_id"))
        ).dropDuplicates(["request_id"])


class RequestResponder(_DeduplicatedRequestStream):
    """Prices JSON requests, appending the results to ``responses`` and rejected requests to ``quarantine``."""

    @property
    def responses(self) -> AppendTable:
        schema = "request_id bigint, received_at timestamp_ntz, product_id bigint, total_price double"
        return AppendTable(self.spark, f"{self.output}/responses", schema)

    @property
    def quarantine(self) -> AppendTable:
        schema = (
            "request_id bigint, received_at timestamp_ntz, status string, body string"
        )
        return AppendTable(self.spark, f"{self.output}/quarantine", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        priced_df = price_json_requests(
            stream_df.select("request_id", "received_at", "body"), self.unit_price
        )
        return self.first_arrivals(priced_df)

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.append_all(
            {
                self.responses: batch_df.filter(is_valid_request()),
                self.quarantine: batch_df.filter(~is_valid_request()),
            },
            epoch_id,
        )

    def result(self) -> DataFrame:
        return self.responses.read()


class HourlyRevenue(_DeduplicatedRequestStream):
    """Aggregates typed requests into hourly ``totals`` of requests, rejections and quoted revenue.

    Totals are upserted by hour, so a late request updates the hour in which it was made.
    """

    output_mode = "update"

    @property
    def totals(self) -> SnapshotTable:
        schema = "hour_start timestamp_ntz, n_requests bigint, n_rejected bigint, total_price double"
        return SnapshotTable(self.spark, f"{self.output}/totals", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        priced_df = price_requests(stream_df, self.unit_price).select(
            "request_id", "requested_at", "status", "total_price"
        )
        return (
            self.first_arrivals(priced_df)
            .groupBy(F.window("requested_at", "1 hour"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~is_valid_request()).alias("n_rejected"),
                F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_price"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.totals.replace(batch_df, outdated=batch_df.select("hour_start"))

    def result(self) -> DataFrame:
        return self.totals.read()


def is_first_in_block(key: Column) -> Column:
    """Return a boolean column that is true for the first occurrence of each key within an Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Deduplicating before the
    shuffle prevents a retry storm from skewing that task.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return is_first.asNondeterministic()(key)
