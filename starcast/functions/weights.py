"""Similarity weights for pairs of businesses. No weight exceeds ``MAX_WEIGHT``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, try_divide, when

MAX_WEIGHT = 1.0

# Relative tolerance within which a rating's deviation from the mean is treated as floating-point summation error.
_MEAN_TOLERANCE = 1e-13


def deviation(stars: Column, mean: Column) -> Column:
    """Mean-center a rating, returning exactly 0 if the difference is within floating-point tolerance.

    The mean of three ratings of 3.3 is not exactly 3.3 in floating point, and cosine similarity would
    amplify that error into a weight of 1 or -1.
    """
    diff = stars - mean
    return when(F.abs(diff) > F.abs(mean) * _MEAN_TOLERANCE, diff).otherwise(0.0)


def has_zero_norm(norm: Column, neighbor_norm: Column) -> Column:
    """Return true if either norm is zero, meaning every co-rater gave that business exactly its mean rating."""
    return (norm == 0) | (neighbor_norm == 0)


def pearson_weight(dot: Column, norm: Column, neighbor_norm: Column) -> Column:
    """Return the cosine similarity of two mean-centered rating vectors, or 1 if either is a zero vector.

    Ratings are centered on each business's overall mean, so the result differs from the correlation
    that ``corr`` would compute over the co-raters.
    """
    cosine = try_divide(dot, norm * neighbor_norm)
    return when(has_zero_norm(norm, neighbor_norm), MAX_WEIGHT).otherwise(cosine)


def mean_ratio_weight(mean: Column, neighbor_mean: Column) -> Column:
    """Return the smaller ratio of the two means, or 0 if either is 0. Used for businesses with no co-raters."""
    min_ratio = least(try_divide(mean, neighbor_mean), try_divide(neighbor_mean, mean))
    return when((mean == 0) | (neighbor_mean == 0), 0.0).otherwise(min_ratio)
