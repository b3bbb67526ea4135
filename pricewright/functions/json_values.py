"""Strict access to the top-level keys of JSON objects, without type coercion.

Validation depends on a value's literal form: ``2``, ``2.0`` and ``"2"`` are distinct, and a null value differs from a
missing key. ``from_json`` loses those distinctions, while the variant type rejects duplicate keys and converts large
integers to decimals. The text is therefore rewritten before parsing, and each value is returned as a *token* that
preserves its literal form:

* a string is its text prefixed with a space;
* a number, ``true``, ``false`` or ``null`` is its literal, possibly with a trailing space;
* an object or array is text starting with its opening bracket;
* a missing key is SQL null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pricewright.functions.text_values import parse_long_exact

_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf"{_STRING}|(?<![0-9])({_NUMBER}|true|false|null)(?=\s*+[,\]}}])"
_NUMBER_PARTS = r"(-?[0-9]+)\.?([0-9]*)[eE]?([+-]?[0-9]*)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def extract_json_tokens(json_text: Column, keys: Sequence[str]) -> Column:
    """Return an array with one token per key, or null unless ``json_text`` is exactly one strictly valid JSON object.

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    # The parser ignores trailing content after the first value, so wrap the object in an envelope and require a
    # sentinel right after it. The input cannot spoof the sentinel because all of its keys are prefixed with a space.
    wrapped = F.concat(
        F.lit('{"items":['),
        _escape_json_scalars(json_text, keys),
        F.lit(',{"end":"end"}]}'),
    )
    envelope_schema = (
        StructType()
        .add("items", _record_array_schema([f" {key}" for key in keys]))
        .add("corrupt", StringType())
    )

    def unwrap_envelope(parsed: Column) -> Column:
        # Spark resolves field names case-insensitively, so rename the fields by position first.
        field_names = [f"key_{position}" for position in range(len(keys))]
        items = F.when(
            parsed["corrupt"].isNull(),
            parsed["items"].cast(_record_array_schema(field_names)),
        )
        return _let(
            items,
            lambda pair: _build_token_array(
                F.get(pair, 0), F.get(pair, 1), field_names
            ),
        )

    return _let(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def json_token_type(token: Column) -> Column:
    """Return the token's type: string, object, array, boolean, null, float or integer; SQL null for a missing key."""
    return (
        F.when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.startswith("true") | token.startswith("false"), "boolean")
        .when(token.startswith("null"), "null")
        .when(token.rlike("[.eE]"), "float")
        .when(token.isNotNull(), "integer")
    )


def token_whole_number(token: Column) -> Column:
    """Convert a token to a 64-bit integer, or null if it does not represent one.

    Accepts integral numbers (``2``, ``2.0``, ``1e2``), booleans and strings of digits.
    """
    return (
        F.when(token.rlike(r"\A-?[0-9]++ ?\z"), token.try_cast("bigint"))
        .when(token.startswith(" "), parse_long_exact(token))
        .when(token.startswith("true"), 1)
        .when(token.startswith("false"), 0)
        .when(token.rlike(r"\A[-0-9]"), _parse_integral_float(token))
    )


def _escape_json_scalars(json_text: Column, keys: Sequence[str]) -> Column:
    """Prefix every string with a space, and quote nulls and floats so the parser does not drop or round them."""
    escaped = F.regexp_replace(json_text, _SCALAR, '"$2 $1"')
    if any('"' in key for key in keys):
        return escaped
    # Fast path: most records have no nulls or floats, so inserting a space after every quote is enough. After a closing
    # quote it is just whitespace, and after an escaped quote it only changes content that is never inspected.
    has_null_or_float = json_text.contains("null") | json_text.rlike("[0-9][.eE]")
    return F.when(has_null_or_float, escaped).otherwise(
        F.replace(json_text, F.lit('"'), F.lit('" '))
    )


def _record_array_schema(field_names: Sequence[str]) -> ArrayType:
    return ArrayType(
        StructType([StructField(name, StringType()) for name in [*field_names, "end"]])
    )


def _build_token_array(
    record: Column, sentinel: Column, field_names: Sequence[str]
) -> Column:
    tokens = F.array(*[record[name] for name in field_names]).cast("array<string>")
    return F.when(record.isNotNull() & sentinel["end"].isNotNull(), tokens)


def _parse_integral_float(literal: Column) -> Column:
    """Parse an integral float literal from its digits, since a double would round large integers and tiny fractions."""
    integer, fraction, exponent = (
        F.regexp_extract(literal, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    digits = F.rtrim(F.concat(integer, fraction), F.lit("0"))
    decimal_shift = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    n_trailing_zeros = F.length(integer) + decimal_shift - F.length(digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), n_trailing_zeros.cast("int")))
    return F.when(digits.isin("", "-"), 0).when(
        n_trailing_zeros.between(0, 18), padded.try_cast("bigint")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
