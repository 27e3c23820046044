"""Column expressions for rounding, size bucketing and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    floor,
    length,
    lit,
    signum,
    size,
    sqrt,
    when,
    zip_with,
)

BILLION = 1e9

# Doubles at or above this magnitude have no fractional part to round.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def nine_decimals(value: Column) -> Column:
    """Round to nine decimal places, with ties rounded away from zero.

    Scores are compared at this precision so that floating-point error cannot break a tie. The
    built-in rounding converts to a decimal string, which is too slow to run for every business pair.
    """
    scaled = F.abs(value) * BILLION
    rounded = signum(value) * floor(scaled + 0.5) / BILLION + 0.0
    return when(scaled < _INTEGRAL_DOUBLE_THRESHOLD, rounded).otherwise(value)


def power_of_two_floor(count: Column) -> Column:
    """Round a count down to the nearest power of two. A count of 0 returns 0."""
    exponent = length(F.bin(count)) - 1
    return when(count > 0, F.pow(lit(2.0), exponent)).otherwise(0).cast("bigint")


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error, or null for empty input."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Aggregate function: return the mean absolute error, or null for empty input."""
    return avg(F.abs(error))


def total(count: Column) -> Column:
    """Aggregate function: return the sum of counts, or 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def array_mean(values: Column) -> Column:
    """Compute the mean of a non-empty array of doubles."""
    return array_sum(values) / size(values)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
