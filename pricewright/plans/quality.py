"""Data quality reports on missing values and malformed records.

A value is missing if it is null or NaN. Infinity, empty strings and strings such as ``NA`` do not count as missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import cleaning, records
from pricewright.operators.frames import union_all
from pricewright.operators.ordering import row_index
from pricewright.sources.catalog import MEASURE_COLUMNS, load_table
from pricewright.sources.csv_files import read_csv, write_csv
from pricewright.storage import create_scratch_path

MODEL_INPUTS = ("price_observations", "training_set", "scoring_batches")

# Expected schema of a pricing request body.
REQUEST_RECORD = {
    "product_id": int,
    "quantity": (int, float),
    "currency": str,
    "context": dict,
}


def model_input_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Check each model input table for missing values at the ``raw`` and ``cleaned`` stages.

    A failed check does not raise; it sets ``is_valid`` to false and reports the number of affected rows and cells.
    """
    return union_all(
        cleaning.completeness_by_stage(load_table(spark, tables, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in MODEL_INPUTS
    )


def complete_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the observations with no missing values, with a zero-based ``row_index`` ordered by ``obs_id``."""
    return row_index(
        cleaning.drop_missing(load_table(spark, tables, "price_observations")),
        ["obs_id"],
    )


def missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per observation column, omitting columns that have none."""
    return cleaning.missing_counts(load_table(spark, tables, "price_observations"))


def missing_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Group observations by their combination of missing columns, with the ``share`` of rows cleaning drops for each.

    Complete rows are also included, with an empty ``missing_columns``.
    """
    return cleaning.missing_patterns(load_table(spark, tables, "price_observations"))


def cleaning_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each measure before and after dropping incomplete observations, to detect bias before training."""
    return cleaning.cleaning_impact(
        load_table(spark, tables, "price_observations"), MEASURE_COLUMNS
    )


def request_record_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Validate that each logged request body has all the keys in ``REQUEST_RECORD`` with the expected types."""
    validated_df = records.validate_records(
        load_table(spark, tables, "request_log"), "body", REQUEST_RECORD
    )
    return validated_df.select("request_id", "is_valid").distinct()


def record_violation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count ``REQUEST_RECORD`` schema violations by date, field and reason, with the first request ID as an example.

    ``problem`` is ``missing_key``, ``wrong_type``, or ``not_object`` if the body is not a JSON object.
    """
    request_log_df = load_table(spark, tables, "request_log").withColumn(
        "received_on", F.to_date("received_at")
    )
    counts_df = records.count_violations(
        request_log_df, "body", REQUEST_RECORD, key="request_id", by=["received_on"]
    )
    return counts_df.withColumnsRenamed(
        {"n_records": "n_requests", "first_key": "first_request_id"}
    )


def export_products(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the product catalog as CSV and return the data read back from those files.

    The round trip is lossless, except that strings matching a missing-value token, such as ``N/A``, are read as null.
    """
    products_df = load_table(spark, tables, "products")
    output = output or create_scratch_path(spark, "products")
    write_csv(products_df, output)
    return read_csv(spark, output, products_df.schema, multiline=True)
