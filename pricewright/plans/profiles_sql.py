"""DuckDB SQL equivalents of the exact profiling reports."""

from collections.abc import Sequence

from pricewright.plans.common_sql import (
    TRAINING_COLUMNS,
    unpivot_columns,
    finite_or_null,
    not_nan,
    summary_aggregates,
)
from pricewright.sources.catalog import MEASURE_COLUMNS

_DOUBLES = ("unit_cost", "rival_price", "demand_index", "discount", "unit_price")
_TEXT_COLUMNS = {
    "price_observations": ("customer_ref", "market", "channel", "note", "price_move"),
    "products": ("title", "category", "brand", "legacy_code", "description"),
}
_PEARSON = "count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r"


def _histograms_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
        WITH numbers AS (SELECT * FROM {unpivot_columns(table, columns)} WHERE isfinite(v)),
        ranges AS (
            SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM numbers GROUP BY column_name),
        binned AS (
            SELECT column_name, least(29, floor((v - lo) / (hi - lo) * 30))::INT AS bin, v
            FROM numbers JOIN ranges USING (column_name))
        SELECT column_name, bin, lo, hi, count(v) AS n
        FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)
        GROUP BY ALL"""


def _densities_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
        WITH numbers AS (SELECT * FROM {unpivot_columns(table, columns)} WHERE isfinite(v)),
        shapes AS (
            SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
            FROM numbers GROUP BY column_name HAVING min(v) < max(v)),
        grid AS (
            SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes))
        SELECT column_name, point, x, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
               density * n * (hi - lo) / 30 AS scaled
        FROM grid JOIN numbers USING (column_name) GROUP BY column_name, point, x, h, n, lo, hi"""


PREVIEW_FIRST_ROWS = f"""
    SELECT (row_number() OVER (ORDER BY obs_id) - 1)::INT AS position,
           * REPLACE ({", ".join(f"{not_nan(name)} AS {name}" for name in _DOUBLES)})
    FROM price_observations ORDER BY position LIMIT 5"""

DESCRIBE_NUMERIC = f"""
    SELECT column_name, {summary_aggregates(not_nan("v"))} FROM {unpivot_columns("price_observations", MEASURE_COLUMNS)} GROUP BY column_name"""

DESCRIBE_TEXT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, sum(copies)::BIGINT AS n, count(v) AS n_distinct,
           first(v ORDER BY copies DESC, v) AS top_value, nullif(max(copies), 0) AS top_count
    FROM (SELECT column_name, v, count(v) AS copies FROM {unpivot_columns(table, columns, "VARCHAR")} GROUP BY column_name, v)
    GROUP BY column_name""" for table, columns in _TEXT_COLUMNS.items())

DESCRIBE_BY_PRODUCT = f"SELECT product_id, {summary_aggregates(finite_or_null('unit_price'))} FROM price_observations GROUP BY product_id"

PRICE_HISTOGRAM = f"""
    SELECT bin, lo + bin * (hi - lo) / 30 AS bin_lo, lo + (bin + 1) * (hi - lo) / 30 AS bin_hi, n
    FROM ({_histograms_sql("price_observations", ["unit_price"])})"""

PRICE_DENSITY = f"SELECT point, x, density, scaled FROM ({_densities_sql('price_observations', ['unit_price'])})"

COLUMN_HISTOGRAMS = _histograms_sql("training_set", TRAINING_COLUMNS)

EXACT_DENSITY_CURVES = _densities_sql("training_set", TRAINING_COLUMNS)

CORRELATION_MATRIX = f"""
    WITH numbers AS (
        SELECT sample_id, unnest({list(TRAINING_COLUMNS)}) AS name, unnest([{", ".join(TRAINING_COLUMNS)}]) AS v
        FROM training_set),
    pairs AS (
        SELECT a.name AS column_a, b.name AS column_b, isfinite(a.v) AND isfinite(b.v) AS usable,
               if(usable, a.v, NULL) AS x, if(usable, b.v, NULL) AS y
        FROM numbers a JOIN numbers b USING (sample_id))
    SELECT column_a, column_b, {_PEARSON} FROM pairs GROUP BY column_a, column_b"""

PRICE_CORRELATION_BY_CATEGORY = f"""
    WITH numbers AS (
        SELECT category, unit_price, unnest({list(MEASURE_COLUMNS[:-1])}) AS feature, unnest([{", ".join(MEASURE_COLUMNS[:-1])}]) AS v
        FROM price_observations LEFT JOIN products USING (product_id)),
    pairs AS (
        SELECT *, isfinite(v) AND isfinite(unit_price) AS usable,
               if(usable, v, NULL) AS x, if(usable, unit_price, NULL) AS y
        FROM numbers)
    SELECT category, feature, {_PEARSON} FROM pairs GROUP BY category, feature"""
