"""Column expressions for clamping, blending and averaging predicted ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from starcast.functions.numbers import BILLION

# Rating scale bounds, the cold-start default, and the blend weight of the collaborative filtering (CF) score.
MIN_STARS = 1.0
MAX_STARS = 5.0
NEUTRAL_STARS = 3.0
BLEND_ALPHA = 0.01


def clamp_rating(
    score: Column, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a score to the rating scale, preserving nulls."""
    return when(score < low, low).when(score > high, high).otherwise(score)


def blend(
    cf_score: Column, model_score: Column, alpha: float | Column = BLEND_ALPHA
) -> Column:
    """Blend the CF and model scores with weights ``alpha`` and ``1 - alpha``. The result is not clamped."""
    return alpha * cf_score + (1 - alpha) * model_score


def weighted_rating(weight: Column, stars: Column) -> Column:
    """Aggregate function: return the clamped weighted mean rating, or null if the total weight is zero or null.

    Weights have nine decimal places. Scaling them to integers makes their sum exact, so the result
    does not depend on row order.
    """
    scaled_weight = rint(weight * BILLION)
    return clamp_rating(try_divide(F.sum(scaled_weight * stars), F.sum(scaled_weight)))
