"""DuckDB SQL equivalents of the drift reports."""

from pricewright.plans.common_sql import finite_or_null, not_nan
from pricewright.sources.catalog import MODEL_FEATURES


def batch_changes_ctes(
    log_table: str = "prediction_log", version_column: str = "entry_id"
) -> str:
    """Build CTEs for the deduplicated ``entries``, ordered ``batches`` and batch-over-batch prediction ``changes``."""
    return f"""
        entries AS (
            SELECT batch_id, product_id, {not_nan("prediction")} AS prediction FROM {log_table}
            QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY {version_column} DESC) = 1),
        batches AS (
            SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id,
                   count(*) + lag(count(*)) OVER (ORDER BY batch_id) AS both_sizes
            FROM entries GROUP BY batch_id),
        changes AS (
            SELECT later.batch_id, later.product_id, earlier.prediction AS previous_prediction, later.prediction,
                   {not_nan("abs(later.prediction - earlier.prediction)")} AS change
            FROM entries later JOIN batches USING (batch_id)
            JOIN entries earlier ON earlier.batch_id = previous_batch_id AND earlier.product_id = later.product_id)"""


# Requires the CTEs from ``batch_changes_ctes``.
VERDICTS = """
    SELECT batch_id, previous_batch_id, count(product_id) AS n_compared,
           coalesce(both_sizes - 2 * n_compared, 0) AS n_unmatched, count(*) FILTER (change > 0.1) AS n_drifted,
           max(change) AS max_change, n_drifted > 0 AS drift
    FROM batches LEFT JOIN changes USING (batch_id) GROUP BY batch_id, previous_batch_id, both_sizes"""

DRIFT_HISTORY = f"WITH {batch_changes_ctes()} {VERDICTS}"

DRIFT_LATEST_BATCH = f"""
    WITH {batch_changes_ctes()}, newest AS (SELECT * FROM batches ORDER BY batch_id DESC LIMIT 1)
    SELECT product_id, earlier.prediction AS previous_prediction, later.prediction AS current_prediction,
           {not_nan("later.prediction - earlier.prediction")} AS change,
           CASE WHEN earlier.batch_id IS NULL THEN 'new' WHEN later.batch_id IS NULL THEN 'gone'
                WHEN change IS NULL THEN 'unusable' WHEN abs(change) > 0.1 THEN 'drifted' ELSE 'steady' END AS status
    FROM (SELECT * FROM entries WHERE batch_id = (SELECT previous_batch_id FROM newest)) earlier
    FULL JOIN (SELECT * FROM entries WHERE batch_id = (SELECT batch_id FROM newest)) later USING (product_id)"""

DRIFT_LATEST_VERDICT = f"{DRIFT_HISTORY} ORDER BY batch_id DESC LIMIT 1"

DRIFT_THRESHOLD_SWEEP = f"""
    WITH {batch_changes_ctes()}
    SELECT threshold, (SELECT count(change) FROM changes) AS n_differences, count(change) AS n_drifted,
           count(DISTINCT product_id) AS n_products, count(DISTINCT batch_id) AS n_batches
    FROM (SELECT unnest([0.01, 0.05, 0.1, 0.25, 0.5, 1, 2])::DOUBLE AS threshold)
    LEFT JOIN changes ON change > threshold GROUP BY threshold"""

DRIFT_HELD_BASELINE = f"""
    WITH RECURSIVE {batch_changes_ctes()},
    tallies AS (
        SELECT batch_id AS tallied, baseline, count(*) AS compared, count(*) FILTER (change > 0.1) AS drifted,
               max(change) AS greatest_change
        FROM (SELECT later.batch_id, earlier.batch_id AS baseline,
                     {not_nan("abs(later.prediction - earlier.prediction)")} AS change
              FROM entries later JOIN entries earlier USING (product_id) WHERE earlier.batch_id < later.batch_id)
        GROUP BY ALL),
    verdicts AS (
        SELECT batch_id, NULL::BIGINT AS baseline_batch_id, 0::BIGINT AS n_compared, 0::BIGINT AS n_drifted,
               NULL::DOUBLE AS max_change, false AS drift, batch_id AS held
        FROM batches WHERE previous_batch_id IS NULL
        UNION ALL
        SELECT batches.batch_id, held, coalesce(compared, 0), coalesce(drifted, 0), greatest_change,
               coalesce(drifted, 0) > 0, if(drifted > 0, batches.batch_id, held)
        FROM verdicts JOIN batches ON previous_batch_id = verdicts.batch_id
        LEFT JOIN tallies ON tallied = batches.batch_id AND baseline = held)
    SELECT * EXCLUDE (held) FROM verdicts"""

TOP_DRIFTING_PRODUCTS = f"""
    WITH {batch_changes_ctes()}
    SELECT (row_number() OVER (ORDER BY n_drifted DESC, max_change DESC, product_id))::INT AS place,
           product_id, title, category, n_drifted, max_change
    FROM (SELECT product_id, count(*) FILTER (change > 0.1) AS n_drifted, max(change) AS max_change
          FROM changes GROUP BY product_id)
    LEFT JOIN products USING (product_id) WHERE n_drifted > 0 ORDER BY place LIMIT 100"""

_BEFORE = ", ".join(not_nan(f"earlier.{feature}") for feature in MODEL_FEATURES)
_AFTER = ", ".join(not_nan(f"later.{feature}") for feature in MODEL_FEATURES)

FEATURE_CHANGES_BY_BATCH = f"""
    WITH snapshots AS (
        SELECT *, dense_rank() OVER (ORDER BY batch_id) AS place FROM scoring_batches
        QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY row_id DESC) = 1),
    moves AS (
        SELECT later.batch_id, unnest({list(MODEL_FEATURES)}) AS feature, unnest([{_BEFORE}]) AS was,
               unnest([{_AFTER}]) AS now
        FROM snapshots later
        JOIN snapshots earlier ON earlier.product_id = later.product_id AND earlier.place = later.place - 1)
    SELECT batch_id, feature, count(shift) AS n_compared, count(*) FILTER (now IS DISTINCT FROM was) AS n_changed,
           count(was) FILTER (now IS NULL) AS n_lost, count(now) FILTER (was IS NULL) AS n_regained,
           avg(shift) AS mean_shift, max(abs(shift)) AS max_change
    FROM (SELECT *, {finite_or_null("now")} - {finite_or_null("was")} AS shift FROM moves) GROUP BY batch_id, feature"""
