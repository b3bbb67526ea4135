"""Column expressions for handling missing values.

A value is missing if it is null or NaN. Spark orders NaN above every other number, so it must be converted to null
before any aggregation or comparison. Infinity is not missing, but it is not *finite* either.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from pricewright.functions.columns import col


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column, F.lit(None))


def null_if_missing(field: StructField) -> Column:
    """Return the column for ``field`` with missing values normalised to null."""
    column = col(field.name)
    return (
        nan_to_null(column)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else column
    )


def is_missing(field: StructField) -> Column:
    """Return true where the column for ``field`` is null or NaN. The result is never null."""
    return null_if_missing(field).isNull()


def is_finite(column: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column.cast("double")) < math.inf


def finite_or_null(column: Column) -> Column:
    """Cast ``column`` to double, replacing non-finite values with null."""
    value = column.cast("double")
    # Infinity times zero is NaN. Spark generates far less code for this than for a conditional expression.
    return nan_to_null(value + value * 0.0)
