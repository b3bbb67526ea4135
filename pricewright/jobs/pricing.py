"""Jobs that process pricing requests and maintain the current predicted prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.missing import is_finite
from pricewright.operators.pricing import (
    FLAT_UNIT_PRICE,
    price_json_requests,
    is_valid_request,
)
from pricewright.session import run_concurrently
from pricewright.sources.tables import SnapshotTable
from pricewright.storage import materialise, write_table

_CURRENT_PREDICTION_SCHEMA = "product_id bigint, batch_id bigint, entry_id bigint, logged_at timestamp_ntz, prediction double"


def price_request_log(
    requests_df: DataFrame, output_path: str, unit_price: float = FLAT_UNIT_PRICE
) -> DataFrame:
    """Price a log of JSON requests, producing one result per ``request_id``.

    Valid requests overwrite ``<output_path>/responses``. Rejected requests overwrite ``<output_path>/quarantine``, with
    their status and original body. Returns ``request_id, status, product_id, total_price`` for all requests.
    """
    columns = ["request_id", "status", "product_id", "total_price"]
    priced_df = materialise(
        price_json_requests(requests_df, unit_price).select(*columns, "body").distinct()
    )
    responses_df = priced_df.filter(is_valid_request()).select(
        "request_id", "product_id", "total_price"
    )
    rejected_df = priced_df.filter(~is_valid_request()).select(
        "request_id", "status", "body"
    )
    run_concurrently(
        requests_df.sparkSession,
        [
            lambda: write_table(responses_df, f"{output_path}/responses"),
            lambda: write_table(rejected_df, f"{output_path}/quarantine"),
        ],
    )
    return priced_df.select(*columns)


def merge_predictions(predictions_df: DataFrame, output_path: str) -> DataFrame:
    """Upsert prediction log entries into the table of current product prices and return that table.

    Keeps the finite prediction with the highest ``(batch_id, entry_id)`` per product, so loads are idempotent and may
    arrive out of order.
    """
    table = SnapshotTable(
        predictions_df.sparkSession, output_path, _CURRENT_PREDICTION_SCHEMA
    )
    table.upsert(
        predictions_df.filter(is_finite(F.col("prediction"))),
        ["product_id"],
        ["batch_id", "entry_id"],
    )
    return table.read()
