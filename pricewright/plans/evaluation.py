"""Reports that evaluate production model predictions against actual outcomes.

Regression metrics use rows where both the actual and predicted price are finite; classification metrics use rows where
both price moves are non-null. Model names, moves and categories are matched exactly, so differences in whitespace or
case produce separate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.missing import is_finite
from pricewright.jobs.history import record_daily_metrics
from pricewright.operators import metrics
from pricewright.operators.pricing import with_prediction_as_of
from pricewright.sources.catalog import load_table, load_product_categories
from pricewright.storage import create_scratch_path

_load_scored_cases = partial(load_table, name="scored_cases")

_PRICES = {
    "label": "actual_price",
    "prediction": "predicted_price",
    "by": ["model_name"],
}
_MOVES = {"label": "actual_move", "prediction": "predicted_move", "by": ["model_name"]}


def mse_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's price MSE over its ``n_rows`` valid rows; ``n_skipped`` counts the excluded rows."""
    return metrics.mean_squared_error(_load_scored_cases(spark, tables), **_PRICES)


def model_error_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each model's price error by product category.

    ``error_share`` is the category's fraction of the model's total squared error, which helps prioritise fixes.
    Products missing from the catalog are grouped under a null category.
    """
    categories_df = load_product_categories(spark, tables)
    return metrics.error_by_segment(
        _load_scored_cases(spark, tables),
        segments=categories_df,
        key="product_id",
        **_PRICES
    )


def classification_metrics_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's accuracy and support-weighted precision, recall and F1 on price moves.

    Models with no move predictions are included with null metrics.
    """
    return metrics.classification_metrics(_load_scored_cases(spark, tables), **_MOVES)


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 per price move, exposing weak classes that weighted averages hide."""
    return metrics.class_report(
        _load_scored_cases(spark, tables), **_MOVES
    ).withColumnRenamed("class", "move")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each model's price move confusion matrix, with counts and each cell's ``share`` of the actual class."""
    return metrics.confusion_matrix(_load_scored_cases(spark, tables), **_MOVES)


def daily_metric_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute daily ``mse`` and four classification metrics per model, and write them to the metric history.

    Rerunning with the same ``output`` overwrites the dates present in the input and preserves all others.
    """
    return record_daily_metrics(
        _load_scored_cases(spark, tables),
        output or create_scratch_path(spark, "daily_metrics"),
    )


def live_error_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each prediction batch's MSE against the prices charged while that batch was active.

    An as-of join matches each sale to the latest prediction logged for its product by the time of the sale.
    Unmatched sales are excluded.
    """
    observations_df = load_table(spark, tables, "price_observations").select(
        "product_id", "observed_at", "unit_price"
    )
    valid_sales_df = observations_df.filter(
        is_finite(F.col("unit_price")) & F.col("product_id").isNotNull()
    )
    return (
        with_prediction_as_of(
            valid_sales_df, load_table(spark, tables, "prediction_log"), "observed_at"
        )
        .filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("product_id").alias("n_products"),
            F.avg(metrics.squared_error("unit_price")).alias("mse"),
        )
    )
