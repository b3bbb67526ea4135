"""DuckDB SQL equivalents of the pricing reports."""

from pricewright.plans.common_sql import REQUEST_VALUES_CTE

ANSWER_REQUEST_LOG = rf"""
    WITH {REQUEST_VALUES_CTE},
    whole AS (
        SELECT request_id, key, CASE
            WHEN kind = 'BOOLEAN' THEN (text = 'true')::BIGINT
            WHEN kind = 'VARCHAR' THEN try_cast(regexp_extract(text, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) % 1 = 0
                THEN try_cast(text AS BIGINT) END AS number
        FROM request_values),
    checked AS (
        SELECT request_id,
               max(number) FILTER (key = 'product_id') AS product, max(number) FILTER (key = 'quantity') AS quantity,
               CASE WHEN product IS NULL OR quantity IS NULL THEN 'invalid_type'
                    WHEN quantity <= 0 THEN 'invalid_quantity' ELSE 'ok' END AS status
        FROM requests LEFT JOIN whole USING (request_id) GROUP BY request_id)
    SELECT request_id, status, if(status = 'ok', product, NULL) AS product_id,
           if(status = 'ok', quantity::DOUBLE * 10, NULL) AS total_price
    FROM checked"""

CHECKED_BULK_REQUESTS = """(
    SELECT DISTINCT *,
           CASE WHEN product_id IS NULL OR quantity IS NULL OR NOT isfinite(quantity) OR quantity <> floor(quantity)
                     OR quantity < -pow(2, 63) OR quantity >= pow(2, 63) THEN 'invalid_type'
                WHEN quantity <= 0 THEN 'invalid_quantity' ELSE 'ok' END AS status,
           if(status = 'ok', quantity * 10, NULL) AS total_price
    FROM bulk_requests)"""

PRICE_BULK_REQUESTS = (
    f"SELECT request_id, product_id, status, total_price FROM {CHECKED_BULK_REQUESTS}"
)

QUOTED_REVENUE_BY_PRODUCT = f"""
    SELECT product_id, count(*) AS n_requests, sum(quantity) AS total_quantity, sum(total_price) AS total_price
    FROM {CHECKED_BULK_REQUESTS} WHERE status = 'ok' GROUP BY product_id"""

REQUEST_REJECTIONS_BY_CALLER = f"""
    SELECT caller_id, count(*) AS n_requests, count(*) FILTER (status = 'ok') AS n_ok,
           count(*) FILTER (status = 'invalid_type') AS n_invalid_type,
           count(*) FILTER (status = 'invalid_quantity') AS n_invalid_quantity,
           (n_requests - n_ok) / n_requests AS rejected_share,
           max(requested_at) FILTER (status <> 'ok') AS last_rejected_at
    FROM {CHECKED_BULK_REQUESTS} GROUP BY caller_id"""

PRICE_REQUESTS_WITH_PREDICTIONS = f"""
    SELECT request_id, request.product_id, batch_id, coalesce(prediction, 10) AS unit_price,
           coalesce(prediction, 10) * quantity AS total_price
    FROM {CHECKED_BULK_REQUESTS} request
    LEFT JOIN (SELECT * FROM prediction_log WHERE isfinite(prediction)) entry
        ON entry.product_id = request.product_id AND logged_at <= requested_at
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY batch_id DESC, entry_id DESC) = 1"""

MODEL_REVENUE_BY_CATEGORY = f"""
    SELECT category, count(*) AS n_requests, count(batch_id) AS n_predicted, sum(flat.total_price) AS flat_revenue,
           sum(quote.total_price) AS model_revenue
    FROM ({PRICE_REQUESTS_WITH_PREDICTIONS}) quote JOIN {CHECKED_BULK_REQUESTS} flat USING (request_id, product_id)
    LEFT JOIN products USING (product_id) GROUP BY category"""
