"""Mean and standard deviation aggregates that are exact on constant input.

Floating-point error means that averaging a million copies of 0.2 does not return exactly 0.2, and dividing by the
resulting near-zero standard deviation would amplify that error. Constant input is therefore detected by comparing the
minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_constant(value: Column) -> Column:
    """Aggregate: true if the non-null values are all equal, null if there are none."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Aggregate: the mean of the non-null values."""
    return F.when(is_constant(value), F.min(value)).otherwise(F.avg(value))


def sample_deviation(value: Column) -> Column:
    """Aggregate: the sample standard deviation (divisor n - 1), null for fewer than two values."""
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


def population_stddev(value: Column) -> Column:
    """Aggregate: the population standard deviation (divisor n)."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))
