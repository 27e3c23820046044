"""Queries that fill, blend and evaluate the logged served scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators import (
    blending,
    coldstart,
    evaluation,
    ranking,
    served,
    significance,
    validation,
)
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.skew import lookup
from starcast.plans.inputs import SERVED_CF, SERVED_MODEL, load_latest_scores
from starcast.schemas import PAIR_KEYS
from starcast.sources.tables import read_table, read_tables


def unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested pairs that have no score from the external CF predictor."""
    requests, score_log = read_tables(spark, data_dir, "requests", "served_scores")
    return coldstart.find_unscored_pairs(
        requests, served.get_predictor_scores(score_log, SERVED_CF)
    )


def cold_start_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's served CF score, filling missing scores with a cold-start fallback."""
    requests, score_log, ratings = read_tables(
        spark, data_dir, "requests", "served_scores", "ratings"
    )
    return coldstart.cold_start_fill(
        requests, served.get_predictor_scores(score_log, SERVED_CF), ratings
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend stored CF and model scores into final predictions without running either predictor."""
    score_log = read_table(spark, data_dir, "served_scores")
    return served.blend_stored_scores(
        served.blend_inputs(score_log, SERVED_CF, SERVED_MODEL)
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation RMSE of the blended stored scores for each blend weight, in 1% steps."""
    requests, score_log = read_tables(spark, data_dir, "requests", "served_scores")
    paired_scores = served.blend_inputs(score_log, SERVED_CF, SERVED_MODEL).filter(
        col("cf_score").isNotNull()
    )
    labelled_scores = lookup(
        filter_valid_ratings(requests),
        served.blend_stored_scores(paired_scores),
        PAIR_KEYS,
        "inner",
    )
    return blending.blend_weight_sweep(labelled_scores)


def user_prediction_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest scores into one record per predictor and user, for lookup by user."""
    return served.user_prediction_maps(load_latest_scores(spark, data_dir))


def user_prediction_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores per predictor and user in blocks of 1,000."""
    return served.user_prediction_blocks(load_latest_scores(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-request error of each predictor's latest scores."""
    return evaluation.prediction_errors(
        read_table(spark, data_dir, "requests"), load_latest_scores(spark, data_dir)
    )


def predictor_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, MAE and bias of each predictor's latest scores."""
    return evaluation.predictor_accuracy(prediction_errors(spark, data_dir))


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each predictor's absolute errors into one-star bands."""
    return evaluation.error_bands(prediction_errors(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each predictor's absolute error."""
    return evaluation.error_quantiles(prediction_errors(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean observed rating for each half-star score bucket."""
    return evaluation.score_calibration(prediction_errors(spark, data_dir))


def paired_predictor_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of predictors with a paired t-test on the requests that both scored."""
    return significance.paired_predictor_test(prediction_errors(spark, data_dir))


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each predictor's RMSE."""
    return significance.rmse_bootstrap_interval(prediction_errors(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 and concordance for each predictor."""
    return ranking.ranking_quality(
        read_table(spark, data_dir, "requests"), load_latest_scores(spark, data_dir)
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baselines that any predictor must outperform."""
    return evaluation.baseline_accuracy(
        *read_tables(spark, data_dir, "ratings", "requests")
    )


def replay_fallback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the user-mean and business-mean fallbacks by number of prior ratings."""
    return validation.replay_fallbacks(read_table(spark, data_dir, "ratings"))
