"""Reports that validate and price requests."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs.pricing import price_request_log
from pricewright.operators import pricing
from pricewright.sources.catalog import load_table, load_product_categories
from pricewright.storage import create_scratch_path


def answer_request_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the ``status`` and price of each logged JSON request, writing responses and rejects separately.

    A valid body is a JSON object with an integer ``product_id`` and a positive integer ``quantity``. Rejected requests
    have a null ``product_id`` and ``total_price``. Requests are deduplicated.
    """
    return price_request_log(
        load_table(spark, tables, "request_log"),
        output or create_scratch_path(spark, "answers"),
    )


def price_bulk_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ``status`` and ``total_price`` of each bulk request, priced at the flat unit price.

    Requests are deduplicated. Rejected requests keep their ``product_id`` and have a null price.
    """
    priced_df = pricing.price_requests(load_table(spark, tables, "bulk_requests"))
    return priced_df.select(
        "request_id", "product_id", "status", "total_price"
    ).distinct()


def quoted_revenue_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the count, quantity and quoted revenue of valid requests per product, as a measure of demand."""
    return pricing.revenue_by_product(load_table(spark, tables, "bulk_requests"))


def request_rejections_by_caller(spark: SparkSession, tables: str) -> DataFrame:
    """Count each caller's rejections by reason, with the latest rejection time. Anonymous callers form one group."""
    return pricing.rejections_by_caller(load_table(spark, tables, "bulk_requests"))


def price_requests_with_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Price each valid request at the predicted unit price as of the request time, falling back to the flat price.

    ``batch_id`` identifies the batch that supplied ``unit_price``, and is null for the flat price. The lookup is
    point-in-time correct: predictions logged after a request are ignored, so later reruns give the same result.
    """
    return _build_model_quotes(spark, tables).drop("quantity")


def model_revenue_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compare revenue at predicted prices with revenue at the flat price for each product category.

    ``n_predicted`` of the ``n_requests`` valid requests have a predicted price; the rest use the flat price in both
    ``flat_revenue`` and ``model_revenue``. Quantities are assumed not to depend on price.
    """
    return pricing.compare_model_and_flat_revenue(
        _build_model_quotes(spark, tables), load_product_categories(spark, tables)
    )


def _build_model_quotes(spark: SparkSession, tables: str) -> DataFrame:
    requests_df = load_table(spark, tables, "bulk_requests")
    prediction_log_df = load_table(spark, tables, "prediction_log")
    return pricing.price_with_predictions(requests_df, prediction_log_df)
