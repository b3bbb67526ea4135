"""DuckDB SQL for the training reports' training and validation sets. The models cannot be expressed in SQL."""

from pricewright.sources.catalog import MODEL_FEATURES

_EXAMPLES = f"""
    SELECT obs_id, observed_at, category, price_move, unit_price,
           row_number() OVER (ORDER BY md5('42:' || obs_id)) <= (count(*) OVER () + 4) // 5 AS is_validation,
           (('0x' || md5('42:' || obs_id)[:8])::BIGINT % 5)::INT AS fold
    FROM (SELECT DISTINCT * FROM price_observations) LEFT JOIN products USING (product_id)
    WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in MODEL_FEATURES)}"""

PRICE_EXAMPLES = f"{_EXAMPLES} AND isfinite(unit_price)"

MOVE_EXAMPLES = f"{_EXAMPLES} AND price_move IS NOT NULL"
