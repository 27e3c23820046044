"""Data quality checks and profiling for the inputs, to run before relying on predictions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, shiftright, when

from starcast.functions.numbers import power_of_two_floor, total
from starcast.functions.scores import MAX_STARS, MIN_STARS
from starcast.functions.validity import has_ids, is_finite
from starcast.operators.features import PROFILE_FEATURES, get_latest_profiles
from starcast.operators.ratings import explode_by_side, deduplicate_ratings
from starcast.operators.reports import report
from starcast.operators.skew import lookup, union_all
from starcast.schemas import BUSINESS, PAIR_KEYS, SIDES, USER


def audit_inputs(
    ratings: DataFrame, requests: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count the rows that would break or distort the predictors, as ``table_name, check_name, n_rows``."""
    profiles = {USER: users, BUSINESS: businesses}
    profile_checks = [
        _audit_profiles(profiles[key], key, f"{side}_profiles")
        for side, key in SIDES.items()
    ]
    return union_all([_audit_pairs(ratings, requests, profiles), *profile_checks])


def _lines(table: str, checks: Mapping[str, Column]) -> list[dict]:
    return [
        {"table_name": table, "check_name": name, "n_rows": total(count)}
        for name, count in checks.items()
    ]


def _audit_pairs(
    ratings: DataFrame, requests: DataFrame, profiles: Mapping[str, DataFrame]
) -> DataFrame:
    """Audit ratings and requests. One shuffle aggregates both by pair and matches requests to the training data."""
    tables = {"ratings": ratings, "requests": requests}
    stars = col("stars")
    conditions = {
        "rows": lit(True),
        "no_stars": ~is_finite(stars),
        "off_scale": is_finite(stars) & ~stars.between(MIN_STARS, MAX_STARS),
    }
    count_exprs = [
        count_if((col("table") == table) & condition).alias(f"{table}_{check_name}")
        for table in tables
        for check_name, condition in conditions.items()
    ]
    combined = union_all(
        df.select(*PAIR_KEYS, stars, lit(name).alias("table"))
        for name, df in tables.items()
    )
    pair_counts = combined.groupBy(PAIR_KEYS).agg(*count_exprs)
    for side, key in SIDES.items():
        pair_counts = lookup(
            pair_counts,
            profiles[key].groupBy(key).agg(lit(True).alias(f"{side}_profile")),
            key,
        )

    report_rows = []
    for table in tables:
        n_rows = col(f"{table}_rows")
        checks = {check_name: col(f"{table}_{check_name}") for check_name in conditions}
        checks["null_id"] = when(~has_ids(), n_rows)
        checks["repeat"] = when(has_ids() & (n_rows > 0), n_rows - 1)
        for side in SIDES:
            checks[f"no_{side}_profile"] = when(
                has_ids() & col(f"{side}_profile").isNull(), n_rows
            )
        report_rows += _lines(table, checks)
    in_training = has_ids() & (col("ratings_rows") > col("ratings_no_stars"))
    report_rows += _lines(
        "requests", {"in_training": when(in_training, col("requests_rows"))}
    )
    return report(pair_counts, report_rows)


def _audit_profiles(profiles: DataFrame, key: str, table: str) -> DataFrame:
    is_complete = reduce(
        and_, (is_finite(col(name).cast("double")) for name in PROFILE_FEATURES[key])
    )
    id_counts = profiles.groupBy(key).agg(
        F.count("*").alias("n"), count_if(~is_complete).alias("incomplete")
    )
    checks = {
        "rows": col("n"),
        "null_id": when(col(key).isNull(), col("n")),
        "repeat": when(col(key).isNotNull(), col("n") - 1),
        "no_feature": col("incomplete"),
    }
    return report(id_counts, _lines(table, checks))


def rating_matrix_profile(ratings: DataFrame) -> DataFrame:
    """Bucket users and businesses by rating count, and report each bucket's rating statistics and co-rating count."""
    grouped = explode_by_side(deduplicate_ratings(ratings), "stars").groupBy(
        "side", "id"
    )
    id_stats = grouped.agg(F.count("*").alias("size"), F.sum("stars").alias("star_sum"))
    size = col("size")
    # Halve the even factor first so that the product cannot overflow 64 bits unless the result does.
    co_ratings = shiftright(size, 1) * (size - 1 + size % 2)
    return id_stats.groupBy("side", power_of_two_floor(size).alias("min_size")).agg(
        F.count("*").alias("n_ids"),
        F.sum(size).alias("n_ratings"),
        F.max(size).alias("max_size"),
        (F.sum("star_sum") / F.sum(size)).alias("mean_stars"),
        F.sum(co_ratings).alias("n_co_ratings"),
    )


def business_profile_gaps(
    ratings: DataFrame,
    businesses: DataFrame,
    min_raters: int = 10,
    max_star_gap: float = 0.5,
) -> DataFrame:
    """Return rated businesses whose profile is missing, incomplete or inconsistent with their ratings."""
    rating_stats = deduplicate_ratings(ratings).groupBy(BUSINESS)
    rating_stats = rating_stats.agg(
        F.count("*").alias("n_raters"), avg("stars").alias("rater_mean")
    )
    profiles = get_latest_profiles(businesses, BUSINESS).toDF(
        BUSINESS, "profile_stars", "profile_review_count"
    )
    stars = col("profile_stars")
    n_reviews = col("profile_review_count")
    n_raters = col("n_raters")
    issue = (
        when(col("has_profile").isNull(), "no_profile")
        .when(stars.isNull() | n_reviews.isNull(), "incomplete")
        .when(n_reviews < n_raters, "count_too_low")
        .when(
            (n_raters >= min_raters)
            & (F.abs(stars - col("rater_mean")) > max_star_gap),
            "stars_off",
        )
    )
    joined = rating_stats.join(
        profiles.withColumn("has_profile", lit(True)), BUSINESS, "left"
    )
    return (
        joined.withColumn("issue", issue)
        .drop("has_profile")
        .filter(col("issue").isNotNull())
    )
