"""Publish scores as prediction files and evaluate them against a validation file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starcast.functions.scores import clamp_rating
from starcast.jobs.predict import quarantine_path
from starcast.operators.evaluation import all_matches_accuracy
from starcast.session import run_concurrently
from starcast.sources.filesystem import write_table
from starcast.sources.predictions import (
    has_csv_safe_ids,
    read_labels,
    read_predictions,
    write_predictions,
)


def publish_scores(scores: DataFrame, output: str) -> DataFrame:
    """Write clamped scores to one directory per predictor, then read them back and return them.

    Rows with an empty predictor name or an id that is unsafe in unquoted CSV are quarantined.
    """
    reason = when(col("predictor") == "", "empty_predictor").when(
        ~has_csv_safe_ids(), "unwritable_id"
    )
    valid_df = scores.filter(reason.isNull()).withColumn(
        "prediction", clamp_rating(col("score"))
    )
    rejected_df = scores.filter(reason.isNotNull()).withColumn("reason", reason)
    run_concurrently(
        scores.sparkSession,
        lambda: write_predictions(valid_df, output),
        lambda: write_table(rejected_df, quarantine_path(output)),
    )
    return read_predictions(scores.sparkSession, output)


def evaluate_files(
    spark: SparkSession, predictions: str, validation_file: str, escaped: bool = False
) -> DataFrame:
    """Compute each predictor's RMSE. ``predictions`` is one predictor's output, or a folder of several."""
    labels = read_labels(spark, validation_file, escaped)
    return all_matches_accuracy(read_predictions(spark, predictions, escaped), labels)
