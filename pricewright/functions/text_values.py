"""Strict parsing of CSV fields into typed values.

Spark's casts are too lenient for schema validation: they accept ``1d`` as a number and ``y`` as true.
Each field is therefore validated against a regex for its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# The NA values that pandas recognises in CSV files. Matching is exact, including case and whitespace.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_BOOLEAN = r"(?i:true|false)"


def missing_token_to_null(text: Column) -> Column:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_text(
    text: Column, data_type: DataType, allow_infinity: bool = False
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is not a valid literal of that type.

    Literals such as ``inf`` are accepted as numbers only when ``allow_infinity`` is set.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern = _INTEGER
    elif isinstance(data_type, FractionalType):
        pattern = f"{_DECIMAL}|{_INFINITY}" if allow_infinity else _DECIMAL
    elif isinstance(data_type, BooleanType):
        pattern = _BOOLEAN
    else:
        return text.try_cast(data_type)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_long_exact(text: Column) -> Column:
    """Parse a string such as ``2`` or `` +2.0 `` as a 64-bit integer, returning null for anything else."""
    pattern = rf"\A *+({_INTEGER})(?:\.0++)? *+\z"
    return F.when(
        text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("bigint")
    )
