"""Schemas, column groups and readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import bounded_stream_reader
from pricewright.storage import require_path

MODEL_FEATURES = ("unit_cost", "rival_price", "demand_index", "stock_level", "discount")
CATEGORICAL_COLUMNS = ("customer_ref", "market", "channel")
MEASURE_COLUMNS = ("quantity", *MODEL_FEATURES, "unit_price")

_FEATURE_FIELDS = "unit_cost double, rival_price double, demand_index double, stock_level bigint, discount double"
_RIVAL_FIELDS = ", ".join(f"rival_price_{rival} double" for rival in range(1, 8))
_LAG_FIELDS = ", ".join(f"units_lag_{days} bigint" for days in range(1, 15))

SCHEMAS = {
    "price_observations": f"""
        obs_id bigint, observed_at timestamp_ntz, product_id bigint, customer_ref string, market string,
        channel string, note string, quantity bigint, {_FEATURE_FIELDS}, price_move string, unit_price double""",
    "products": """
        product_id bigint, title string, category string, brand string, pack_size bigint, list_price double,
        is_active boolean, legacy_code string, description string""",
    "csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "training_set": f"""
        sample_id bigint, unit_cost double, {_RIVAL_FIELDS}, {_LAG_FIELDS}, stock_cover double, discount double,
        promo_flag bigint, day_of_week bigint, temperature double, tax_rate double, epoch_seconds bigint,
        unit_price double""",
    "request_log": "request_id bigint, received_at timestamp_ntz, caller_id bigint, body string",
    "bulk_requests": """
        request_id bigint, requested_at timestamp_ntz, caller_id bigint, product_id bigint, quantity double""",
    "scoring_batches": f"row_id bigint, batch_id bigint, product_id bigint, sent_at timestamp_ntz, {_FEATURE_FIELDS}",
    "prediction_log": "entry_id bigint, batch_id bigint, product_id bigint, logged_at timestamp_ntz, prediction double",
    "scored_cases": """
        case_id bigint, model_name string, scored_at timestamp_ntz, product_id bigint, actual_price double,
        predicted_price double, actual_move string, predicted_move string""",
    "metric_reports": """
        report_id bigint, model_name string, reported_at timestamp_ntz,
        readings array<struct<metric: string, reading: double>>""",
    "model_trees": """
        tree_id bigint, model_name string,
        nodes array<struct<feature: string, threshold: double, missing_left: boolean, left_pos: int, right_pos: int,
                           leaf_price: double, leaf_move: string>>""",
}

# Schema of the raw sales CSV files. The types are wide enough for pack sizes such as "2x6" and fractional stock.
RAW_SALE_SCHEMA = """
    record_id bigint, sold_on string, product_id bigint, title string, channel string, pack_size string,
    on_promo boolean, unit_cost double, rival_price double, demand_index double, stock_level double, discount double,
    unit_price double"""

# Warehouse schema for the same records, where the pack size must be an integer.
TYPED_SALE_SCHEMA = RAW_SALE_SCHEMA.replace("pack_size string", "pack_size bigint")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder}/{name}.parquet"
    require_path(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``product_id`` to ``category`` mapping from the products table."""
    return load_table(spark, folder, "products").select("product_id", "category")


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in the directory ``path``, using the schema of table ``name``.

    A large backlog is split across micro-batches.
    """
    require_path(spark, path)
    return bounded_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
