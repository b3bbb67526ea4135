"""Request validation and pricing. Invalid requests are flagged with a status instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.functions.json_values import extract_json_tokens, token_whole_number
from pricewright.functions.missing import is_finite
from pricewright.functions.numbers import cast_to_long_exact
from pricewright.operators.asof import asof_join
from pricewright.operators.frames import evaluate_once

# Default unit price, used when no model prediction is available.
FLAT_UNIT_PRICE = 10.0

OK = "ok"
INVALID_TYPE = "invalid_type"
INVALID_QUANTITY = "invalid_quantity"

_REQUEST_FIELDS = ("product_id", "quantity")


def is_valid_request() -> Column:
    """Return a predicate that is true for requests that passed validation."""
    return F.col("status") == OK


def validate_requests(requests: DataFrame) -> DataFrame:
    """Cast ``product_id`` and ``quantity`` to bigint and add a ``status`` column.

    Types are checked first: if either field is not a whole number, it is set to null and the status is
    ``invalid_type``. Otherwise, a quantity of zero or less is ``invalid_quantity``. Product ids have no range check.
    """
    status = (
        F.when(F.col("product_id").isNull() | F.col("quantity").isNull(), INVALID_TYPE)
        .when(F.col("quantity") <= 0, INVALID_QUANTITY)
        .otherwise(OK)
    )
    typed_df = requests.withColumns(
        {name: cast_to_long_exact(requests.schema[name]) for name in _REQUEST_FIELDS}
    )
    return typed_df.withColumn("status", status)


def price_requests(
    requests: DataFrame, unit_price: float = FLAT_UNIT_PRICE
) -> DataFrame:
    """Validate ``requests`` and add ``total_price``, which is null for rejected requests."""
    total_price = F.when(
        is_valid_request(), F.col("quantity").cast("double") * float(unit_price)
    )
    return validate_requests(requests).withColumn("total_price", total_price)


def price_json_requests(
    request_log: DataFrame, unit_price: float = FLAT_UNIT_PRICE, body_col: str = "body"
) -> DataFrame:
    """Parse and price JSON requests, adding ``status``, ``product_id`` and ``total_price``.

    The body is kept only for rejected requests, which need it for quarantine. This keeps downstream shuffles small.
    """
    parsed_df = evaluate_once(
        request_log,
        "_numbers",
        F.transform(
            extract_json_tokens(col(body_col), _REQUEST_FIELDS), token_whole_number
        ),
    )
    fields = {
        name: F.col("_numbers")[index] for index, name in enumerate(_REQUEST_FIELDS)
    }
    priced_df = price_requests(parsed_df.withColumns(fields), unit_price).drop(
        "_numbers", "quantity"
    )
    return priced_df.withColumns(
        {
            "product_id": F.when(is_valid_request(), F.col("product_id")),
            body_col: F.when(~is_valid_request(), col(body_col)),
        }
    )


def revenue_by_product(
    requests: DataFrame, unit_price: float = FLAT_UNIT_PRICE
) -> DataFrame:
    """Aggregate deduplicated valid requests into ``n_requests``, ``total_quantity`` and ``total_price`` per product."""
    valid_df = price_requests(requests, unit_price).filter(is_valid_request())
    # Sum quantities as doubles: each value fits in a bigint, but the total could overflow.
    quotes = valid_df.select(
        "request_id", "product_id", F.col("quantity").cast("double"), "total_price"
    ).distinct()
    return quotes.groupBy("product_id").agg(
        F.count("*").alias("n_requests"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price").alias("total_price"),
    )


def rejections_by_caller(requests: DataFrame) -> DataFrame:
    """Return each caller's request counts by status, rejection rate and latest rejection time."""
    validated_df = (
        validate_requests(requests)
        .select("request_id", "caller_id", "requested_at", "status")
        .distinct()
    )
    return validated_df.groupBy("caller_id").agg(
        F.count("*").alias("n_requests"),
        *[
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in (OK, INVALID_TYPE, INVALID_QUANTITY)
        ],
        (F.count_if(~is_valid_request()) / F.count("*")).alias("rejected_share"),
        F.max(F.when(~is_valid_request(), F.col("requested_at"))).alias(
            "last_rejected_at"
        ),
    )


def with_prediction_as_of(
    df: DataFrame, prediction_log: DataFrame, time_col: str
) -> DataFrame:
    """Add the ``batch_id``, ``entry_id`` and ``prediction`` in effect for each row's product as of ``time_col``.

    The as-of join selects the finite prediction with the highest batch and entry id among those logged by that time,
    so a correction supersedes the original entry, while a late-arriving entry for an older batch has no effect.
    """
    finite_df = prediction_log.filter(is_finite(F.col("prediction")))
    predictions = finite_df.select(
        "product_id", "logged_at", "batch_id", "entry_id", "prediction"
    )
    return asof_join(
        df,
        predictions,
        "product_id",
        time_col,
        "logged_at",
        rank_by=["batch_id", "entry_id"],
    )


def price_with_predictions(
    requests: DataFrame,
    prediction_log: DataFrame,
    fallback_price: float = FLAT_UNIT_PRICE,
) -> DataFrame:
    """Price deduplicated valid requests using the prediction as of request time, or ``fallback_price`` if none."""
    valid_df = validate_requests(requests).filter(is_valid_request())
    orders = valid_df.select("request_id", "product_id", "requested_at", "quantity")
    unit_price = F.coalesce("prediction", F.lit(float(fallback_price)))
    quotes = with_prediction_as_of(orders, prediction_log, "requested_at").withColumns(
        {"unit_price": unit_price, "total_price": unit_price * F.col("quantity")}
    )
    return quotes.select(
        "request_id", "product_id", "quantity", "batch_id", "unit_price", "total_price"
    ).distinct()


def compare_model_and_flat_revenue(
    quotes: DataFrame, segments: DataFrame, flat_price: float = FLAT_UNIT_PRICE
) -> DataFrame:
    """Compare ``model_revenue`` and ``flat_revenue`` per segment for quotes from :func:`price_with_predictions`.

    ``segments`` maps ``product_id`` to a segment defined by its other columns; unmatched products get a null segment.
    Quotes are pre-aggregated per product so that best-selling products do not skew the join.
    """
    metrics = {
        "n_requests": F.count("*"),
        "n_predicted": F.count("batch_id"),
        "flat_revenue": F.sum(F.col("quantity") * float(flat_price)),
        "model_revenue": F.sum("total_price"),
    }
    return (
        quotes.groupBy("product_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(segments, "product_id", "left")
        .groupBy(*cols(segments.drop("product_id").columns))
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
