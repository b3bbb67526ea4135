"""DuckDB SQL fragments shared by the reports' reference queries."""

from collections.abc import Sequence

from pricewright.sources.catalog import MODEL_FEATURES

OBSERVATION_COLUMNS = (
    "obs_id",
    "observed_at",
    "product_id",
    "customer_ref",
    "market",
    "channel",
    "note",
    "quantity",
    *MODEL_FEATURES,
    "price_move",
    "unit_price",
)
TRAINING_COLUMNS = (
    "unit_cost",
    *(f"rival_price_{rival}" for rival in range(1, 8)),
    *(f"units_lag_{days}" for days in range(1, 15)),
    "stock_cover",
    "discount",
    "promo_flag",
    "day_of_week",
    "temperature",
    "tax_rate",
    "epoch_seconds",
    "unit_price",
)

# For each logged request whose body is a JSON object, extract the JSON type and text of each key's last value.
REQUEST_VALUES_CTE = """
    requests AS (
        SELECT DISTINCT request_id, received_at,
               CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
        FROM request_log),
    request_values AS (
        SELECT request_id, entry.key, arg_max(entry.type, entry.id) AS kind,
               arg_max_null(entry.value ->> '$', entry.id) AS text
        FROM requests, json_each(object) AS entry GROUP BY ALL)"""


def finite_or_null(column: str) -> str:
    """Return SQL that casts ``column`` to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def not_nan(expression: str) -> str:
    """Return SQL that casts ``expression`` to double and replaces NaN with null."""
    return (
        f"CASE WHEN NOT isnan(({expression})::DOUBLE) THEN ({expression})::DOUBLE END"
    )


def is_missing(column: str) -> str:
    """Return a SQL predicate that checks whether ``column``, of any type, is null or NaN."""
    return f"({column} IS NULL OR (typeof({column}) = 'DOUBLE' AND {column}::VARCHAR IN ('nan', '-nan')))"


def unpivot_columns(
    table: str, columns: Sequence[str], value_type: str = "DOUBLE"
) -> str:
    """Return a subquery that unpivots ``columns`` into ``column_name, v`` rows."""
    selects = [
        f"SELECT '{name}' AS column_name, {name}::{value_type} AS v FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def summary_aggregates(value: str) -> str:
    """Return the SQL aggregate expressions for a numeric summary of ``value``."""
    return f"""
        count({value}) AS n, nullif(avg({value}), 'nan') AS mean, nullif(stddev_samp({value}), 'nan') AS std,
        min({value}) AS min, quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS median,
        quantile_cont({value}, 0.75) AS q75, max({value}) AS max"""


def leaf_assignments(table: str, key: str, model_name: str) -> str:
    """Return a subquery with ``id, tree_id, leaf_price, leaf_move``: each row's leaf in each tree of a stored model."""
    features = ", ".join(MODEL_FEATURES)
    feature_value = (
        "CASE feature "
        + " ".join(f"WHEN '{name}' THEN {not_nan(name)}" for name in MODEL_FEATURES)
        + " END"
    )
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
            FROM model_trees WHERE model_name = '{model_name}'),
        walk AS (
            SELECT DISTINCT {key} AS id, {features}, tree_id, pos FROM {table}, nodes WHERE pos = 0
            UNION ALL
            SELECT id, {features}, tree_id, if(coalesce({feature_value} <= threshold, missing_left), left_pos, right_pos)
            FROM walk JOIN nodes USING (tree_id, pos) WHERE feature IS NOT NULL)
        SELECT id, tree_id, leaf_price, leaf_move FROM walk JOIN nodes USING (tree_id, pos) WHERE feature IS NULL)"""


def predicted_prices(table: str, key: str, model_name: str) -> str:
    """Return a subquery with ``key`` and the ``prediction`` of a stored price model."""
    return f"(SELECT id AS {key}, avg(leaf_price) AS prediction FROM {leaf_assignments(table, key, model_name)} GROUP BY id)"


def predicted_moves(table: str, key: str, model_name: str) -> str:
    """Return a subquery with ``key`` and the ``predicted_move`` of a stored classifier."""
    return f"""(
        SELECT id AS {key}, first(leaf_move ORDER BY votes DESC, leaf_move) AS predicted_move
        FROM (SELECT id, leaf_move, count(*) AS votes FROM {leaf_assignments(table, key, model_name)} GROUP BY ALL) GROUP BY id)"""


def class_scores(table: str, by: str) -> str:
    """Return a subquery with counts, precision, recall and F1 for each ``move`` class within each ``by`` group.

    ``table`` must have ``actual_move`` and ``predicted_move`` columns.
    """
    return f"""(
        SELECT {by}, move,
               count(*) FILTER (actual_move = move) AS n_actual,
               count(*) FILTER (predicted_move = move) AS n_predicted,
               count(*) FILTER (actual_move = predicted_move) AS n_correct,
               if(n_predicted = 0, 0, n_correct / n_predicted) AS precision,
               if(n_actual = 0, 0, n_correct / n_actual) AS recall,
               2 * n_correct / (n_actual + n_predicted) AS f1_score
        FROM (SELECT *, unnest(list_distinct([actual_move, predicted_move])) AS move FROM {table}
              WHERE actual_move IS NOT NULL AND predicted_move IS NOT NULL)
        GROUP BY {by}, move)"""


# Accuracy and support-weighted metrics, aggregated over the output of ``class_scores``.
WEIGHTED_SCORES = """
    sum(n_correct) / sum(n_actual) AS accuracy,
    sum(n_actual * precision) / sum(n_actual) AS precision,
    sum(n_actual * recall) / sum(n_actual) AS recall,
    sum(n_actual * f1_score) / sum(n_actual) AS f1_score"""
