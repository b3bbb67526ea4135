"""Streaming jobs for sales observations: CSV ingestion and cleaning, column profiling and model scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewright.functions.columns import as_struct_type
from pricewright.models.scoring import TableModel, predict
from pricewright.operators.cleaning import drop_missing, count_missing_cells
from pricewright.operators.frames import create_local_table
from pricewright.operators.summaries import column_statistics
from pricewright.sources.catalog import MODEL_FEATURES, SCHEMAS
from pricewright.sources.csv_files import (
    FILE,
    REJECTED_LINE_SCHEMA,
    EXTRA_FIELDS,
    select_rejected_lines,
    stream_csv,
)
from pricewright.sources.tables import AppendTable, SnapshotTable
from pricewright.streaming.base import StreamJob, small_state_config


class CsvCleaner(StreamJob):
    """Appends CSV records with no missing values to ``records``, and those with extra fields to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str, schema: StructType | str):
        super().__init__(spark, output)
        self.schema = as_struct_type(schema)
        records_schema = StructType(
            [StructField("file_name", StringType()), *self.schema]
        )
        self.records = AppendTable(spark, f"{output}/records", records_schema)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", REJECTED_LINE_SCHEMA
        )

    def watch(self, input_dir: str) -> DataFrame:
        """Return the job's input stream: typed records from the CSV files that arrive in ``input_dir``."""
        return stream_csv(self.spark, input_dir, self.schema.names).typed(self.schema)

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        valid_df = drop_missing(batch_df, self.schema.names).withColumnRenamed(
            FILE, "file_name"
        )
        self.append_all(
            {
                self.records: valid_df,
                self.quarantine: select_rejected_lines(batch_df, EXTRA_FIELDS),
            },
            epoch_id,
        )

    def result(self) -> DataFrame:
        return self.records.read()


class ColumnProfiler(StreamJob):
    """Incrementally maintains missing-value counts and scaling statistics for numeric columns in ``profile``."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str, columns: Sequence[str]):
        super().__init__(spark, output, small_state_config(spark))
        self.columns = columns
        schema = "column_name string, n bigint, n_missing bigint, mean double, std_pop double, min double, max double"
        self.profile = SnapshotTable(spark, f"{output}/profile", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return column_statistics(stream_df, self.columns)

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.profile.publish(batch_df.coalesce(1))

    def result(self) -> DataFrame:
        profile_df = self.profile.read()
        default_rows = [
            {"column_name": name, "n": 0, "n_missing": 0} for name in self.columns
        ]
        return (
            create_local_table(self.spark, default_rows, profile_df.schema)
            if profile_df.isEmpty()
            else profile_df
        )


class ObservationScorer(StreamJob):
    """Appends price and move predictions to ``scored``, and observations with missing features to ``quarantine``."""

    cache_batches = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        price_model: TableModel,
        move_model: TableModel,
        features: Sequence[str] = MODEL_FEATURES,
    ):
        super().__init__(spark, output)
        self.models: Mapping[str, TableModel] = {
            "predicted_price": price_model,
            "predicted_move": move_model,
        }
        self.features = features
        schema = "obs_id bigint, observed_at timestamp_ntz, predicted_price double, predicted_move string"
        self.scored = AppendTable(spark, f"{output}/scored", schema)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", SCHEMAS["price_observations"]
        )

    def publish(self, batch_df: DataFrame, epoch_id: int) -> None:
        is_complete = count_missing_cells(batch_df, self.features) == F.lit(0)
        scored_df = batch_df.filter(is_complete)
        for output_col, model in self.models.items():
            scored_df = predict(model, scored_df, output=output_col)
        self.append_all(
            {self.scored: scored_df, self.quarantine: batch_df.filter(~is_complete)},
            epoch_id,
        )

    def result(self) -> DataFrame:
        return self.scored.read()
