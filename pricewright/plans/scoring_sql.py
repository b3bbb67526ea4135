"""DuckDB SQL equivalents of the scoring reports."""

from pricewright.plans.common_sql import (
    WEIGHTED_SCORES,
    class_scores,
    finite_or_null,
    leaf_assignments,
    predicted_moves,
    predicted_prices,
)

SCORE_STORED_FOREST = (
    f"SELECT * FROM {predicted_prices('price_observations', 'obs_id', 'price_v2')}"
)

SCORE_CUSTOM_MODEL = f"""
    SELECT obs_id, 1.5 + 0.8 * {finite_or_null("unit_cost")} + 0.4 * {finite_or_null("rival_price")}
                   + 2 * {finite_or_null("demand_index")} - 4 * {finite_or_null("discount")} AS prediction
    FROM price_observations"""

SCORE_SAVED_MODELS = f"""
    WITH sales AS (SELECT DISTINCT obs_id, observed_at, channel, {finite_or_null("unit_cost")} AS cost FROM price_observations),
    earlier AS (SELECT * FROM sales WHERE observed_at < '2025-05-01'),
    codes AS (
        SELECT channel, row_number() OVER (ORDER BY channel) - 1 AS code
        FROM earlier WHERE channel IS NOT NULL GROUP BY channel),
    costs AS (SELECT avg(cost) AS mean, if(min(cost) = max(cost), 1, stddev_pop(cost)) AS deviation FROM earlier)
    SELECT obs_id, prediction AS forest_price, predicted_move, 1.25 * cost AS custom_price,
           24 + 10 * (cost - mean) / deviation + coalesce(code, -1) AS prepared_price
    FROM costs, sales LEFT JOIN codes USING (channel)
    JOIN {predicted_prices("price_observations", "obs_id", "price_v1")} USING (obs_id)
    JOIN {predicted_moves("price_observations", "obs_id", "move_v1")} USING (obs_id)"""

EVALUATE_MOVE_MODEL = f"""
    WITH cases AS (
        SELECT 'move_v1' AS model_name, price_move AS actual_move, predicted_move
        FROM price_observations JOIN {predicted_moves("price_observations", "obs_id", "move_v1")} USING (obs_id))
    SELECT coalesce(sum(n_actual), 0)::BIGINT AS n_rows, {WEIGHTED_SCORES} FROM {class_scores("cases", "model_name")}"""

COMPARE_MODEL_VERSIONS = f"""
    SELECT channel, count(*) AS n_rows, count(*) FILTER (abs(v1.prediction - v2.prediction) > 0.1) AS n_drifted,
           max(abs(v1.prediction - v2.prediction)) AS max_change, count({finite_or_null("unit_price")}) AS n_labelled,
           avg(pow({finite_or_null("unit_price")} - v1.prediction, 2)) AS mse_v1,
           avg(pow({finite_or_null("unit_price")} - v2.prediction, 2)) AS mse_v2
    FROM price_observations
    JOIN {predicted_prices("price_observations", "obs_id", "price_v1")} v1 USING (obs_id)
    JOIN {predicted_prices("price_observations", "obs_id", "price_v2")} v2 USING (obs_id)
    GROUP BY channel"""

FOREST_ERROR_BY_TREE_COUNT = f"""
    WITH growing AS (
        SELECT id AS obs_id, (row_number() OVER so_far)::INT AS n_trees, avg(leaf_price) OVER so_far AS prediction
        FROM {leaf_assignments("price_observations", "obs_id", "price_v2")} WINDOW so_far AS (PARTITION BY id ORDER BY tree_id))
    SELECT n_trees, count({finite_or_null("unit_price")}) AS n_rows, avg(pow({finite_or_null("unit_price")} - prediction, 2)) AS mse
    FROM price_observations JOIN growing USING (obs_id) GROUP BY n_trees"""
