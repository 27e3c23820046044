"""Streaming jobs that monitor predictor accuracy and business rating trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, window

from starcast.functions.times import MICROS_PER_HOUR, utc_date
from starcast.operators.events import unique_events, usable_events
from starcast.operators.features import get_latest_profiles
from starcast.operators.live import ERROR_SUM_COLUMNS, incremental_error_sums
from starcast.operators.served import filter_valid_scores
from starcast.schemas import BUSINESS, PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.stored_table import StoredTable
from starcast.streaming.runner import (
    StreamJob,
    foreach_batch_writer,
    union_with_new_flag,
)

_DAILY_SUMS_SCHEMA = (
    "predictor string, event_day date, n_matched bigint, squares double, misses double"
)
_TRENDS_SCHEMA = (
    "business_id string, window_start date, n_events bigint, mean_stars double, "
    "profile_stars double, drifting boolean"
)


def track_live_accuracy(
    served: DataFrame, events: DataFrame, folder: str, within_hours: int = 168
) -> StreamJob:
    """Track each predictor's daily RMSE and MAE against ratings given up to ``within_hours`` after serving.

    Both inputs are streams, and either side of the join may arrive first. A log table stores the
    processed records, so that late arrivals can be joined and duplicates are counted only once.
    """
    spark = events.sparkSession
    keys = ["predictor", "event_day"]
    scores = filter_valid_scores(served).selectExpr(
        *PAIR_KEYS, "served_at AS time", "predictor", "score"
    )
    ratings = (
        usable_events(events)
        .dropna(subset="rated_at")
        .selectExpr(*PAIR_KEYS, "rated_at AS time", "event_id", "stars")
    )
    combined_stream = scores.unionByName(ratings, allowMissingColumns=True)
    log_table = StoredTable(spark, f"{folder}/log")
    table = StoredTable(spark, f"{folder}/table")
    log_table.create_if_absent(
        combined_stream.schema, combined_stream.columns, bucket_by=PAIR_KEYS
    )
    table.create_if_absent(_DAILY_SUMS_SCHEMA, keys)

    def process_batch(batch: DataFrame, version: int) -> None:
        history_df = log_table.matching(
            batch.select(PAIR_KEYS).distinct(), version
        ).filter(_time_range_filter(batch, within_hours))
        flagged_df = union_with_new_flag(history_df, batch)

        def upsert_error_sums() -> None:
            score_rows = flagged_df.dropna(subset="score").drop("stars")
            rating_rows = flagged_df.dropna(subset="stars")
            daily_groups = (
                table.read(version)
                .unionByName(
                    incremental_error_sums(score_rows, rating_rows, within_hours)
                )
                .groupBy(keys)
            )
            table.upsert(
                daily_groups.agg(
                    *(F.sum(name).alias(name) for name in ERROR_SUM_COLUMNS)
                ),
                version=version,
            )

        run_concurrently(
            spark,
            upsert_error_sums,
            lambda: log_table.append(
                flagged_df.filter("is_new").drop("is_new"), version
            ),
        )

    def read_metrics() -> DataFrame:
        return table.read().selectExpr(
            *keys,
            "n_matched",
            "sqrt(squares / n_matched) AS rmse",
            "misses / n_matched AS mae",
        )

    return StreamJob(
        spark,
        [foreach_batch_writer(combined_stream, folder, process_batch)],
        read_metrics,
    )


def _time_range_filter(batch: DataFrame, hours: int) -> Column:
    """Return a predicate for ``time`` within ``hours`` of the batch's time range, so scans can skip older files."""
    min_micros, max_micros = (
        batch.selectExpr("min(unix_micros(time))", "max(unix_micros(time))")
        .fillna(0)
        .first()
    )
    margin = hours * MICROS_PER_HOUR
    return expr(
        f"time BETWEEN timestamp_micros({min_micros - margin}) AND timestamp_micros({max_micros + margin})"
    )


def track_business_trends(
    events: DataFrame,
    business_profiles: DataFrame,
    folder: str,
    min_events: int = 5,
    max_drift: float = 1.0,
) -> StreamJob:
    """Track each business's mean stars over 7-day sliding windows with at least ``min_events`` events.

    A window starts at every UTC midnight. It is ``drifting`` if its mean differs from the profile's
    stars by more than ``max_drift``.
    """
    window_stats = (
        unique_events(events)
        .groupBy(BUSINESS, window("event_time", "7 days", "1 day"))
        .agg(count("*").alias("n_events"), avg("stars").alias("mean_stars"))
        .filter(col("n_events") >= min_events)
        .withColumn("window_start", utc_date(col("window.start")))
        .drop("window")
    )
    profiles = get_latest_profiles(business_profiles, BUSINESS).select(
        BUSINESS, col("stars").alias("profile_stars")
    )
    profiles = materialize(profiles, "profile-stars")
    table = StoredTable(events.sparkSession, f"{folder}/table")
    table.create_if_absent(_TRENDS_SCHEMA, [BUSINESS, "window_start"])

    def process_batch(batch: DataFrame, version: int) -> None:
        is_drifting = coalesce(
            F.abs(col("mean_stars") - col("profile_stars")) > max_drift, lit(False)
        )
        batch_profiles = profiles.join(
            batch.select(BUSINESS).distinct(), BUSINESS, "left_semi"
        )
        table.upsert(
            batch.join(batch_profiles, BUSINESS, "left").withColumn(
                "drifting", is_drifting
            ),
            version=version,
        )

    return StreamJob(
        table.spark,
        [foreach_batch_writer(window_stats, folder, process_batch, "update")],
        table.read,
    )
