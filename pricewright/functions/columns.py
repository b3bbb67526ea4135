"""Helpers for referencing columns by exact name, including names with special characters from CSV headers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unquote_identifier(identifier: str) -> str:
    """Reverse :func:`quote_identifier`. Unquoted identifiers are returned unchanged."""
    return (
        identifier[1:-1].replace("``", "`")
        if identifier.startswith("`")
        else identifier
    )


def col(name: str) -> Column:
    """Return the top-level column named exactly ``name``."""
    return F.col(quote_identifier(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [col(name) for name in names]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def as_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
