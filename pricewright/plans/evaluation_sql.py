"""DuckDB SQL equivalents of the evaluation reports."""

from pricewright.plans.common_sql import WEIGHTED_SCORES, class_scores, finite_or_null

SQUARED_ERROR = (
    f"pow({finite_or_null('actual_price')} - {finite_or_null('predicted_price')}, 2)"
)

MSE_BY_MODEL = f"""
    SELECT model_name, count({SQUARED_ERROR}) AS n_rows, count(*) - n_rows AS n_skipped, avg({SQUARED_ERROR}) AS mse
    FROM scored_cases GROUP BY model_name"""

MODEL_ERROR_BY_CATEGORY = f"""
    SELECT model_name, category, count(*) AS n_rows, avg(squared) AS mse,
           sum(squared) / nullif(sum(sum(squared)) OVER (PARTITION BY model_name), 0) AS error_share
    FROM (SELECT *, {SQUARED_ERROR} AS squared FROM scored_cases) LEFT JOIN products USING (product_id)
    WHERE squared IS NOT NULL GROUP BY model_name, category"""

CLASS_REPORT = f"SELECT * FROM {class_scores('scored_cases', 'model_name')}"

CLASSIFICATION_METRICS_BY_MODEL = f"""
    SELECT * FROM (
        SELECT model_name, count(actual_move = predicted_move) AS n_rows, count(*) - n_rows AS n_skipped
        FROM scored_cases GROUP BY model_name)
    LEFT JOIN (SELECT model_name, {WEIGHTED_SCORES} FROM ({CLASS_REPORT}) GROUP BY model_name) USING (model_name)"""

CONFUSION_MATRIX = """
    SELECT model_name, actual_move, predicted_move, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY model_name, actual_move) AS share
    FROM scored_cases WHERE actual_move IS NOT NULL AND predicted_move IS NOT NULL
    GROUP BY model_name, actual_move, predicted_move"""

DAILY_METRIC_HISTORY = f"""
    WITH cases AS (SELECT *, scored_at::DATE AS scored_on FROM scored_cases),
    errors AS (SELECT model_name, scored_on, avg({SQUARED_ERROR}) AS mse FROM cases GROUP BY ALL),
    scores AS (
        SELECT model_name, scored_on, {WEIGHTED_SCORES} FROM {class_scores("cases", "model_name, scored_on")}
        GROUP BY model_name, scored_on)
    SELECT * FROM (SELECT * FROM errors LEFT JOIN scores USING (model_name, scored_on))
    UNPIVOT (value FOR metric IN (mse, accuracy, "precision", recall, f1_score))"""

LIVE_ERROR_BY_BATCH = """
    WITH matched AS (
        SELECT batch_id, product_id, unit_price, prediction
        FROM (SELECT *, row_number() OVER () AS sale FROM price_observations WHERE isfinite(unit_price))
        JOIN prediction_log USING (product_id)
        WHERE isfinite(prediction) AND logged_at <= observed_at
        QUALIFY row_number() OVER (PARTITION BY sale ORDER BY batch_id DESC, entry_id DESC) = 1)
    SELECT batch_id, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
           avg(pow(unit_price - prediction, 2)) AS mse
    FROM matched GROUP BY batch_id"""
