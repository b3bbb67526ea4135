"""DuckDB SQL equivalents of the feature reports."""

from pricewright.plans.common_sql import (
    TRAINING_COLUMNS,
    finite_or_null,
    is_missing,
    not_nan,
)
from pricewright.sources.catalog import CATEGORICAL_COLUMNS, MODEL_FEATURES

_EARLIER = "(SELECT * FROM price_observations WHERE observed_at < '2025-05-01')"
_PRODUCT_ATTRIBUTES = (
    "title",
    "category",
    "brand",
    "pack_size",
    "list_price",
    "is_active",
    "legacy_code",
)


def _category_dictionary_sql(name: str, fit_table: str) -> str:
    return f"""(
        SELECT {name} AS v, row_number() OVER (ORDER BY {name}) - 1 AS code
        FROM {fit_table} WHERE NOT {is_missing(name)} GROUP BY {name})"""


def _encoded_columns_sql(columns: tuple[str, ...], fit_table: str) -> str:
    return ", ".join(
        f"coalesce((SELECT code FROM {_category_dictionary_sql(name, fit_table)} WHERE v = given.{name}), -1) AS {name}"
        for name in columns
    )


def _standardised_columns_sql(columns: tuple[str, ...], fit_table: str) -> str:
    def statistic_sql(agg_expr: str, name: str) -> str:
        return f"(SELECT {agg_expr} FROM (SELECT {finite_or_null(name)} AS v FROM {fit_table}))"

    return ", ".join(
        f"""({finite_or_null(f"given.{name}")} - {statistic_sql("if(min(v) = max(v), min(v), avg(v))", name)})
            / {statistic_sql("if(min(v) = max(v), 1, stddev_pop(v))", name)} AS {name}"""
        for name in columns
    )


FEATURE_TABLE = f"""
    SELECT obs_id, {_encoded_columns_sql(CATEGORICAL_COLUMNS, "price_observations")},
           {_standardised_columns_sql(("quantity", *MODEL_FEATURES), "price_observations")},
           (SELECT avg({finite_or_null("unit_cost")}) FROM price_observations) AS mean_column,
           {not_nan("unit_price")} AS unit_price
    FROM price_observations given"""

MEAN_UNIT_COST = f"SELECT nullif(avg({not_nan('unit_cost')}), 'nan') AS mean_column FROM price_observations"

CATEGORY_DICTIONARY = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, v::VARCHAR AS category, code FROM {_category_dictionary_sql(name, 'price_observations')}"
    for name in (*CATEGORICAL_COLUMNS, "product_id")
)

ENCODE_PRODUCT_COLUMNS = f"SELECT product_id, {_encoded_columns_sql(_PRODUCT_ATTRIBUTES, 'products')} FROM products given"

STANDARD_SCALE_COLUMNS = f"""
    SELECT sample_id, {_standardised_columns_sql(TRAINING_COLUMNS[:-1], "training_set")}, {not_nan("unit_price")} AS unit_price
    FROM training_set given"""

APPLY_FITTED_FEATURES = f"""
    SELECT obs_id, {_encoded_columns_sql(CATEGORICAL_COLUMNS, _EARLIER)}, {_standardised_columns_sql(MODEL_FEATURES, _EARLIER)}
    FROM price_observations given WHERE observed_at >= '2025-05-01'"""

SPLIT_FEATURES_TARGET = f"""
    SELECT sample_id, [{", ".join(map(not_nan, TRAINING_COLUMNS[:-1]))}] AS features, {not_nan("unit_price")} AS label
    FROM training_set"""

TRAIN_VALIDATION_SPLIT = """
    SELECT obs_id,
           if(row_number() OVER (ORDER BY md5('42:' || obs_id), obs_id) <= (count(*) OVER () + 4) // 5,
              'validation', 'train') AS split
    FROM (SELECT DISTINCT obs_id FROM price_observations)"""
