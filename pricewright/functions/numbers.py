"""Lossless conversion of typed columns to 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from pricewright.functions.columns import col
from pricewright.functions.text_values import parse_long_exact


def cast_to_long_exact(field: StructField) -> Column:
    """Cast the column for ``field`` to bigint, returning null where the cast would be lossy.

    A plain cast would truncate 2.5 to 2 and reject the string ``2.0``.
    """
    value = col(field.name)
    match field.dataType:
        case IntegralType() | BooleanType():
            return value.cast("bigint")
        case DecimalType():
            return F.when(value % 1 == 0, value.try_cast("bigint"))
        case FractionalType():
            in_range = (value >= -(2.0**63)) & (value < 2.0**63)
            return F.when(in_range & (value == F.rint(value)), value.try_cast("bigint"))
        case StringType():
            return parse_long_exact(value)
        case _:
            return F.lit(None).cast("bigint")
