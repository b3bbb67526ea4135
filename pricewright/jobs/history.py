"""Incremental history jobs. Each takes one batch, updates the table at ``output`` and returns its contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.missing import nan_to_null
from pricewright.operators.metrics import (
    CLASSIFICATION_METRICS,
    classification_metrics,
    mean_squared_error,
    unpivot_metrics,
)
from pricewright.operators.sketches import daily_summaries, period_profiles
from pricewright.session import get_shuffle_partitions
from pricewright.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from pricewright.storage import checkpoint

RESULT_METRICS = (*CLASSIFICATION_METRICS, "mse")

_METRIC_HISTORY_SCHEMA = "report_id bigint, position int, model_name string, reported_at timestamp_ntz, metric string, value double"
_MODEL_RESULT_SCHEMA = (
    "model_name string, report_id bigint, reported_at timestamp_ntz, "
    + ", ".join(f"{metric} double" for metric in RESULT_METRICS)
)
_DAILY_METRIC_SCHEMA = "model_name string, scored_on date, metric string, value double"


def append_metric_reports(reports_df: DataFrame, output: str) -> DataFrame:
    """Append the readings in the evaluation reports to the metric history. Idempotent: logged reports are skipped."""
    history_table = AppendTable(reports_df.sparkSession, output, _METRIC_HISTORY_SCHEMA)
    readings_df = reports_df.select(
        "*", F.posexplode("readings").alias("position", "entry")
    ).withColumns(
        {"metric": F.col("entry.metric"), "value": nan_to_null(F.col("entry.reading"))}
    )
    # Duplicates share the original's timestamp, so only the history within this batch's time range needs to be read.
    min_reported_at, max_reported_at = (
        F.lit(bound).cast("timestamp_ntz")
        for bound in reports_df.agg(
            F.min("reported_at").cast("string"), F.max("reported_at").cast("string")
        ).first()
    )
    existing_df = history_table.read().filter(
        F.col("reported_at").between(min_reported_at, max_reported_at)
    )
    history_table.append(
        readings_df.select(*history_table.schema.names)
        .distinct()
        .join(existing_df, ["report_id", "position"], "left_anti")
    )
    return history_table.read()


def upsert_model_results(reports_df: DataFrame, output: str) -> DataFrame:
    """Upsert one JSON record per model with its latest report's metrics. Older values are not carried forward."""

    def get_last_reading(metric: str) -> Column:
        matching_entries = F.filter("readings", lambda entry: entry["metric"] == metric)
        return nan_to_null(F.try_element_at(matching_entries, F.lit(-1))["reading"])

    results_table = SnapshotTable(
        reports_df.sparkSession, output, _MODEL_RESULT_SCHEMA, "json"
    )
    updates_df = reports_df.withColumns(
        {metric: get_last_reading(metric) for metric in RESULT_METRICS}
    )
    results_table.upsert(updates_df, ["model_name"], ["reported_at", "report_id"])
    return results_table.read()


def record_daily_metrics(cases_df: DataFrame, output: str) -> DataFrame:
    """Compute metrics per model and day, overwriting only the history partitions for the days in ``cases_df``."""
    dated_df = cases_df.withColumn("scored_on", F.to_date("scored_at"))
    group_cols = ["model_name", "scored_on"]
    mse_df = mean_squared_error(
        dated_df, "actual_price", "predicted_price", group_cols
    ).select(*group_cols, "mse")
    classification_df = classification_metrics(
        dated_df, "actual_move", "predicted_move", group_cols
    ).select(*group_cols, *CLASSIFICATION_METRICS)
    metrics_df = checkpoint(
        unpivot_metrics(mse_df, group_cols).unionByName(
            unpivot_metrics(classification_df, group_cols)
        )
    )
    history_table = PartitionedTable(
        cases_df.sparkSession, output, _DAILY_METRIC_SCHEMA, "scored_on"
    )
    return _overwrite_daily_partitions(
        history_table, metrics_df.dropna(subset=["value"]), days_of=metrics_df
    )


def record_daily_summaries(observations_df: DataFrame, output: str) -> DataFrame:
    """Store a compact summary of each day in ``observations_df``, and return monthly profiles over all stored days."""
    summaries_df = checkpoint(
        daily_summaries(observations_df, "observed_at", "unit_price", "customer_ref")
    )
    summary_table = PartitionedTable(
        observations_df.sparkSession, output, summaries_df.schema, "day"
    )
    return period_profiles(
        _overwrite_daily_partitions(summary_table, summaries_df, days_of=summaries_df)
    )


def _overwrite_daily_partitions(
    table: PartitionedTable, df: DataFrame, days_of: DataFrame
) -> DataFrame:
    """Overwrite only the partitions for the days in ``days_of``, with one file per day, and return the full table."""
    days = [day for (day,) in days_of.select(table.key).dropna().distinct().collect()]
    table.replace(
        df.repartition(get_shuffle_partitions(df.sparkSession), table.key), days
    )
    return table.read()
