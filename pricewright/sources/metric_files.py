"""Sinks for evaluation results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.metrics import unpivot_metrics
from pricewright.sources.tables import JSON_OPTIONS, AppendTable


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row of ``metrics``. Undefined metrics are written as null."""
    metrics.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def log_metrics(metrics: DataFrame, path: str, run_id: str) -> DataFrame:
    """Append each column of ``metrics`` to a ``run_id, metric, value`` history table and return the full history.

    Idempotent: metrics already logged for ``run_id`` are skipped.
    """
    history = AppendTable(
        metrics.sparkSession, path, "run_id string, metric string, value double"
    )
    entries = unpivot_metrics(metrics).withColumn("run_id", F.lit(run_id))
    history.append(
        entries.join(
            history.read().filter(F.col("run_id") == run_id), "metric", "left_anti"
        )
    )
    return history.read()
