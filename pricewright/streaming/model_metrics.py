"""Streaming metrics for monitoring performance degradation in production models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.metrics import squared_error
from pricewright.sources.tables import SnapshotTable
from pricewright.streaming.base import StreamJob, small_state_config


class SlidingModelMetrics(StreamJob):
    """Maintains per-model MSE and accuracy in ``metrics``, over ``days``-day sliding windows that start each midnight.

    The state holds one row of partial aggregates per model and day, and the windows are rolled up from those rows.
    Each prediction is therefore aggregated once rather than once per window, and late data is never dropped.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str, days: int = 7):
        super().__init__(spark, output, small_state_config(spark))
        self.days = days
        schema = "model_name string, window_start date, n_priced bigint, mse double, n_labelled bigint, accuracy double"
        self.metrics = SnapshotTable(spark, f"{output}/metrics", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        error = squared_error("actual_price", "predicted_price")
        is_correct = F.col("actual_move") == F.col("predicted_move")
        return stream_df.groupBy("model_name", F.to_date("scored_at").alias("day")).agg(
            F.count(error).alias("n_priced"),
            F.sum(error).alias("squares"),
            F.count(is_correct).alias("n_labelled"),
            F.count_if(is_correct).alias("n_correct"),
        )

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        window_metrics_df = (
            batch_df.withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(self.days - 1)))
            )
            .groupBy("model_name", F.date_sub("day", "age").alias("window_start"))
            .agg(
                F.sum("n_priced").alias("n_priced"),
                F.try_divide(F.sum("squares"), F.sum("n_priced")).alias("mse"),
                F.sum("n_labelled").alias("n_labelled"),
                F.try_divide(F.sum("n_correct"), F.sum("n_labelled")).alias("accuracy"),
            )
        )
        self.metrics.publish(window_metrics_df)

    def result(self) -> DataFrame:
        return self.metrics.read()
