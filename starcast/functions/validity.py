"""Validation expressions for predictor inputs. The boolean predicates never return null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from starcast.schemas import BUSINESS, USER


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def has_ids() -> Column:
    """Return true if the user id and business id are both non-null."""
    return col(USER).isNotNull() & col(BUSINESS).isNotNull()


def is_valid_rating() -> Column:
    """Return true if the row has both ids and finite ``stars``. Ratings outside the usual scale are still valid."""
    return has_ids() & is_finite(col("stars"))


def rating_rejection_reason() -> Column:
    """Return the rejection reason (``null_id`` or ``no_stars``), or null for a valid rating."""
    return when(~has_ids(), "null_id").when(~is_finite(col("stars")), "no_stars")
