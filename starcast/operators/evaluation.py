"""Accuracy metrics for scores against true ratings.

Most reports start from ``prediction_errors``, which has one row for each labelled request and each predictor
that scored its pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    percentile_approx,
    sqrt,
    var_pop,
)

from starcast.functions.numbers import mae, rmse, total
from starcast.functions.scores import NEUTRAL_STARS, clamp_rating
from starcast.operators.ratings import (
    deduplicate_ratings,
    rating_stats,
    filter_valid_ratings,
)
from starcast.operators.reports import report
from starcast.operators.skew import lookup
from starcast.schemas import PAIR_KEYS, SIDES

# Errors of this many stars or more fall into the last band.
MAX_ERROR_BAND = 4

# A rating at or above this threshold means that the user liked the business.
MIN_LIKED_STARS = 4.0


def prediction_errors(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Join labelled requests to ``scores`` (one ``score`` per predictor and pair) and compute the errors."""
    error = col("score") - col("stars")
    matched = filter_valid_ratings(requests).join(scores, PAIR_KEYS)
    return matched.select(
        "predictor",
        "seq",
        *PAIR_KEYS,
        "stars",
        "score",
        error.alias("error"),
        F.abs(error).alias("abs_error"),
    )


def predictor_accuracy(errors: DataFrame) -> DataFrame:
    """Return ``n_matched, rmse, mae, bias`` per predictor."""
    error = col("error")
    return errors.groupBy("predictor").agg(
        count("*").alias("n_matched"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        avg(error).alias("bias"),
    )


def rmse_table(labelled: DataFrame, prediction_columns: Mapping[str, str]) -> DataFrame:
    """Return ``predictor, n_matched, rmse`` against ``stars``, given a mapping from predictor to column name."""
    report_rows = (
        {
            "predictor": name,
            "n_matched": count(column),
            "rmse": rmse(col(column) - col("stars")),
        }
        for name, column in prediction_columns.items()
    )
    return report(labelled, report_rows)


def all_matches_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each predictor's RMSE of every ``prediction`` against every label of the same pair.

    Both sides may contain duplicate pairs. ``rmse`` divides the sum of squared errors by the match count
    and ``rmse_all_rows`` by the prediction count. The many-to-many join is avoided by deriving the squared
    errors from the count, mean and variance on each side.
    """

    def build_aggregates(column: str) -> list[Column]:
        agg_funcs = {"n": count, "mean": avg, "variance": var_pop}
        return [
            agg_func(column).alias(f"{column}_{name}")
            for name, agg_func in agg_funcs.items()
        ]

    prediction_stats = predictions.groupBy("predictor", *PAIR_KEYS).agg(
        *build_aggregates("prediction")
    )
    joined = prediction_stats.join(
        labels.groupBy(PAIR_KEYS).agg(*build_aggregates("stars")), PAIR_KEYS, "left"
    )
    n_matches = col("prediction_n") * col("stars_n")
    bias = col("prediction_mean") - col("stars_mean")
    squared_error_sum = F.sum(
        n_matches * (bias * bias + col("prediction_variance") + col("stars_variance"))
    )
    return joined.groupBy("predictor").agg(
        F.sum("prediction_n").alias("n_predictions"),
        total(n_matches).alias("n_matched"),
        sqrt(squared_error_sum / F.sum(n_matches)).alias("rmse"),
        sqrt(squared_error_sum / F.sum("prediction_n")).alias("rmse_all_rows"),
    )


def error_bands(errors: DataFrame) -> DataFrame:
    """Return a histogram of each predictor's absolute errors in one-star bands, including empty bands."""
    band = floor(least("abs_error", lit(MAX_ERROR_BAND)))
    report_rows = (
        {
            "band": band_index,
            "n_matched": count_if(band == band_index),
            "n_over": count_if((band == band_index) & (col("error") > 0)),
            "share": count_if(band == band_index) / count("*"),
        }
        for band_index in range(MAX_ERROR_BAND + 1)
    )
    return report(errors.groupBy("predictor"), report_rows)


def error_quantiles(
    errors: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Return approximate quantiles of each predictor's absolute error, accurate to 0.01% in rank."""
    quantiles = percentile_approx(
        "abs_error", [percent / 100 for percent in percents], 10_000
    )
    report_rows = (
        {"percent": percent, "n_matched": count("*"), "abs_error": quantiles[index]}
        for index, percent in enumerate(percents)
    )
    return report(errors.groupBy("predictor"), report_rows)


def score_calibration(errors: DataFrame) -> DataFrame:
    """Summarise the true ratings for each predictor and half-star bucket of clamped scores."""
    score = clamp_rating(col("score"))
    return errors.groupBy("predictor", (floor(score * 2) / 2).alias("bucket")).agg(
        count("*").alias("n_matched"),
        avg(score).alias("mean_score"),
        avg("stars").alias("mean_stars"),
        avg((col("stars") >= MIN_LIKED_STARS).cast("double")).alias("liked_share"),
    )


def baseline_accuracy(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return error metrics for six baselines that any predictor should beat. Missing predictions default to 3."""
    deduplicated = deduplicate_ratings(ratings)
    labelled = filter_valid_ratings(requests).withColumns(
        {
            "neutral": lit(NEUTRAL_STARS),
            "global_mean": deduplicated.select(avg("stars")).scalar(),
        }
    )
    baselines = ["neutral", "global_mean"]
    for side, key in SIDES.items():
        mean_columns = [f"{side}_mean", f"{side}_distinct_mean"]
        means = rating_stats(ratings, key, deduplicated).select(
            key, "rater_mean", "distinct_mean"
        )
        labelled = lookup(labelled, means.toDF(key, *mean_columns), key)
        baselines += mean_columns

    def build_report_row(baseline: str) -> dict:
        error = coalesce(baseline, lit(NEUTRAL_STARS)) - col("stars")
        return {
            "baseline": baseline,
            "n_matched": count("*"),
            "n_default": count_if(col(baseline).isNull()),
            "rmse": rmse(error),
            "mae": mae(error),
        }

    return report(labelled, map(build_report_row, baselines))
