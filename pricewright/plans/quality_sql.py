"""DuckDB SQL equivalents of the data quality reports."""

from pricewright.functions.text_values import MISSING_TOKENS
from pricewright.plans.common_sql import (
    OBSERVATION_COLUMNS,
    REQUEST_VALUES_CTE,
    TRAINING_COLUMNS,
    finite_or_null,
    is_missing,
    not_nan,
)
from pricewright.sources.catalog import MEASURE_COLUMNS, MODEL_FEATURES

_INPUT_COLUMNS = {
    "price_observations": OBSERVATION_COLUMNS,
    "training_set": ("sample_id", *TRAINING_COLUMNS),
    "scoring_batches": ("row_id", "batch_id", "product_id", "sent_at", *MODEL_FEATURES),
}
_GAPS = {
    table: " + ".join(f"{is_missing(name)}::INT" for name in columns)
    for table, columns in _INPUT_COLUMNS.items()
}
_IS_COMPLETE = f"{_GAPS['price_observations']} = 0"

MODEL_INPUT_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{stage}' AS stage, count(*) AS n_rows, count(*) FILTER (gaps > 0) AS n_incomplete,
           coalesce(sum(gaps), 0)::BIGINT AS n_missing_cells, n_incomplete = 0 AS is_valid
    FROM (SELECT {missing_count_expr} AS gaps FROM {table}) WHERE {predicate}"""
    for table, missing_count_expr in _GAPS.items()
    for stage, predicate in [("raw", "true"), ("cleaned", "gaps = 0")]
)

COMPLETE_OBSERVATIONS = f"""
    SELECT row_number() OVER (ORDER BY obs_id) - 1 AS row_index, * FROM price_observations WHERE {_IS_COMPLETE}"""

MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_missing FROM price_observations WHERE {is_missing(name)}
    HAVING count(*) > 0""" for name in OBSERVATION_COLUMNS)

_MISSING_NAMES = ", ".join(
    f"if({is_missing(name)}, '{name}', NULL)" for name in OBSERVATION_COLUMNS
)
MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {_MISSING_NAMES}) AS missing_columns, {_GAPS["price_observations"]} AS n_columns,
           count(*) AS n_rows, count(*) / (SELECT count(*) FROM price_observations) AS share
    FROM price_observations GROUP BY 1, 2"""

CLEANING_IMPACT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS n_before, count(v) FILTER (complete) AS n_after,
           avg(v) AS mean_before, avg(v) FILTER (complete) AS mean_after,
           stddev_samp(v) AS std_before, stddev_samp(v) FILTER (complete) AS std_after
    FROM (SELECT {finite_or_null(name)} AS v, {_IS_COMPLETE} AS complete FROM price_observations)"""
    for name in MEASURE_COLUMNS
)

_VIOLATIONS = f"""
    {REQUEST_VALUES_CTE},
    violations AS (
        SELECT request_id, received_at, 'body' AS field, 'not_object' AS problem FROM requests WHERE object IS NULL
        UNION ALL
        SELECT request_id, received_at, key, if(kind IS NULL, 'missing_key', 'wrong_type')
        FROM (SELECT *, unnest(['product_id', 'quantity', 'currency', 'context']) AS key
              FROM requests WHERE object IS NOT NULL)
        LEFT JOIN request_values USING (request_id, key)
        WHERE kind IS NULL OR NOT CASE key
            WHEN 'product_id' THEN kind IN ('BIGINT', 'UBIGINT', 'BOOLEAN')
                                   OR (kind = 'DOUBLE' AND regexp_full_match(text, '-?[0-9]+'))
            WHEN 'quantity' THEN kind IN ('BIGINT', 'UBIGINT', 'BOOLEAN', 'DOUBLE')
            WHEN 'currency' THEN kind = 'VARCHAR'
            ELSE kind = 'OBJECT' END)"""

REQUEST_RECORD_VALIDITY = f"""
    WITH {_VIOLATIONS}
    SELECT request_id, request_id NOT IN (SELECT request_id FROM violations) AS is_valid FROM requests"""

RECORD_VIOLATION_REPORT = f"""
    WITH {_VIOLATIONS}
    SELECT received_at::DATE AS received_on, field, problem, count(*) AS n_requests, min(request_id) AS first_request_id
    FROM violations GROUP BY ALL"""

_TEXT_READ_BACK = ", ".join(
    f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
    for name in ("title", "category", "brand", "legacy_code", "description")
)
EXPORT_PRODUCTS = f"SELECT * REPLACE ({_TEXT_READ_BACK}, {not_nan('list_price')} AS list_price) FROM products"
