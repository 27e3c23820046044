"""Statistical significance of accuracy differences. Both tests take the output of ``prediction_errors``."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numbers import nine_decimals, rmse
from starcast.schemas import USER

# Beyond this count, the Poisson(1) CDF is indistinguishable from 1 in double precision.
_MAX_DRAW = 18


def paired_predictor_test(errors: DataFrame) -> DataFrame:
    """Run a paired t-test on squared errors for each pair of predictors, over the requests both scored."""
    sides = [
        errors.select("seq", "predictor", "error").toDF(
            "seq", f"predictor_{side}", side
        )
        for side in "ab"
    ]
    paired_errors = (
        sides[0].join(sides[1], "seq").filter(col("predictor_a") < col("predictor_b"))
    )
    error_a, error_b = col("a"), col("b")
    abs_error_a = nine_decimals(F.abs(error_a))
    abs_error_b = nine_decimals(F.abs(error_b))
    difference = error_a * error_a - error_b * error_b
    t_value = try_divide(avg(difference) * sqrt(F.count("*")), stddev_samp(difference))
    return paired_errors.groupBy("predictor_a", "predictor_b").agg(
        F.count("*").alias("n_matched"),
        rmse(error_a).alias("rmse_a"),
        rmse(error_b).alias("rmse_b"),
        count_if(abs_error_a < abs_error_b).alias("n_a_better"),
        count_if(abs_error_b < abs_error_a).alias("n_b_better"),
        when(F.min(difference) < F.max(difference), t_value).alias("t_value"),
    )


def rmse_bootstrap_interval(
    errors: DataFrame, resamples: int = 400, level: float = 0.95, n_buckets: int = 2048
) -> DataFrame:
    """Estimate a confidence interval for each predictor's RMSE by resampling at the user level.

    Uses the bucketed Poisson bootstrap (Chamandy et al., 2012). Hashing users into buckets preserves
    user-level variance and makes the resampling cost independent of the user count. Each resample gives
    each bucket a Poisson(1) weight derived from a hash, so results are deterministic. The default
    ``n_buckets`` estimates the interval width to within about 2%.
    """
    buckets = errors.groupBy(
        "predictor", pmod(xxhash64(USER), n_buckets).alias("bucket")
    ).agg(
        F.count("*").alias("n"),
        count_distinct(USER).alias("users"),
        F.sum(col("error") * col("error")).alias("squares"),
    )
    # Resample 0 gives every bucket weight 1, so it yields the exact statistics of the original sample.
    is_original = col("resample") == 0
    resample_ids = explode(sequence(lit(0), lit(resamples))).alias("resample")
    draws = (
        buckets.select("*", resample_ids)
        .withColumn(
            "uniform",
            shiftrightunsigned(xxhash64("bucket", "resample"), 11) / float(2**53),
        )
        .withColumn(
            "times", when(is_original, 1).otherwise(_poisson_draw(col("uniform")))
        )
    )
    weight = col("times")
    per_resample = draws.groupBy("predictor", "resample").agg(
        F.sum("n").alias("n_matched"),
        F.sum("users").alias("n_users"),
        sqrt(
            try_divide(F.sum(weight * col("squares")), F.sum(weight * col("n")))
        ).alias("rmse"),
    )
    original_stats = [
        F.max(when(is_original, col(name))).alias(name)
        for name in ("n_matched", "n_users", "rmse")
    ]
    resampled_rmse = when(~is_original, col("rmse"))
    tail_probability = (1 - level) / 2
    return per_resample.groupBy("predictor").agg(
        *original_stats,
        percentile(resampled_rmse, tail_probability).alias("rmse_low"),
        percentile(resampled_rmse, 1 - tail_probability).alias("rmse_high"),
    )


def _poisson_draw(uniform: Column) -> Column:
    """Convert a uniform value to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(_MAX_DRAW))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)
