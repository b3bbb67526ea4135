"""Validation of semi-structured JSON records against a schema of required keys and types.

A schema maps each key to a Python type or a tuple of types. Checks follow ``isinstance`` semantics on the decoded
value: nothing is coerced, a boolean is an ``int``, and an integer is not a ``float``. Extra keys are ignored.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.functions.json_values import extract_json_tokens, json_token_type
from pricewright.operators.frames import evaluate_once

RecordSchema = Mapping[str, type | tuple[type, ...]]

# Maps each JSON type to the Python type it decodes to.
JSON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": int,
    "float": float,
    "string": str,
    "array": list,
    "object": dict,
}


def validate_records(df: DataFrame, json_col: str, schema: RecordSchema) -> DataFrame:
    """Add a non-null ``is_valid`` flag for the JSON in ``json_col``. An empty schema accepts any JSON object."""
    is_valid = F.coalesce(
        *[violation for _, violation in _field_violations(json_col, schema)]
    ).isNull()
    return (
        _with_tokens(df, json_col, schema)
        .withColumn("is_valid", is_valid)
        .drop("_tokens")
    )


def count_violations(
    df: DataFrame, json_col: str, schema: RecordSchema, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count schema violations per group, ``field`` and ``problem``.

    ``n_records`` is the number of distinct ``key`` values and ``first_key`` is the smallest. ``problem`` is
    ``missing_key`` or ``wrong_type`` for a schema field, or ``not_object`` for the JSON column as a whole.
    """
    checks = [
        F.struct(F.lit(field).alias("field"), violation.alias("problem"))
        for field, violation in _field_violations(json_col, schema)
    ]
    return (
        _with_tokens(df, json_col, schema)
        .select(col(key), *cols(by), F.inline(F.array(*checks)))
        .filter(F.col("problem").isNotNull())
        .distinct()
        .groupBy(*cols(by), "field", "problem")
        .agg(F.count("*").alias("n_records"), F.min(col(key)).alias("first_key"))
    )


def _with_tokens(df: DataFrame, json_col: str, schema: RecordSchema) -> DataFrame:
    return evaluate_once(
        df, "_tokens", extract_json_tokens(col(json_col), list(schema))
    )


def _field_violations(
    json_col: str, schema: RecordSchema
) -> Iterator[tuple[str, Column]]:
    """Yield a ``(field, violation)`` pair for each check. The violation is null when the check passes."""
    tokens = F.col("_tokens")
    yield json_col, F.when(tokens.isNull(), "not_object")
    for position, (key, expected_types) in enumerate(schema.items()):
        allowed_json_types = [
            json_type
            for json_type, python_type in JSON_TYPES.items()
            if issubclass(python_type, expected_types)
        ]
        token = tokens[position]
        violation = F.when(token.isNull(), "missing_key").when(
            ~json_token_type(token).isin(allowed_json_types), "wrong_type"
        )
        yield key, F.when(tokens.isNotNull(), violation)
