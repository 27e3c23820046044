"""Cold-start detection and fallback predictions for users or businesses with no ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starcast.functions.scores import NEUTRAL_STARS
from starcast.operators.ratings import (
    distinct_ids,
    distinct_means,
    distinct_pairs,
    project_pairs,
    filter_valid_ratings,
)
from starcast.operators.skew import lookup
from starcast.schemas import BUSINESS, PAIR_KEYS, USER


def coalesce_scores(scores: Mapping[str, Column]) -> list[Column]:
    """Return ``prediction`` and ``source`` columns for the first non-null entry in ``scores``.

    Falls back to the ``user_mean`` column, then ``item_mean``, and finally the neutral rating with
    source ``default``.
    """
    candidates = {
        **scores,
        "user_mean": col("user_mean"),
        "item_mean": col("item_mean"),
        "default": lit(NEUTRAL_STARS),
    }
    source = coalesce(
        *(when(score.isNotNull(), name) for name, score in candidates.items())
    )
    return [coalesce(*candidates.values()).alias("prediction"), source.alias("source")]


def with_fallback_means(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``user_mean`` and ``item_mean`` from ``distinct_means``. Each is null for an id with no ratings."""
    with_user_mean = lookup(
        pairs, distinct_means(ratings, USER).toDF(USER, "user_mean"), USER
    )
    return lookup(
        with_user_mean,
        distinct_means(ratings, BUSINESS).toDF(BUSINESS, "item_mean"),
        BUSINESS,
    )


def filter_known_item_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep only the pairs whose business has ratings."""
    return lookup(pairs, distinct_ids(ratings, BUSINESS), BUSINESS, "left_semi")


def join_scores(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join the requests that have both ids, including duplicates, to ``scores``, which must be unique by pair."""
    return lookup(project_pairs(requests), scores, PAIR_KEYS)


def find_unscored_pairs(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the requested pairs missing from ``scores``, with their request count and first ``seq``."""
    grouped = project_pairs(requests).groupBy(PAIR_KEYS)
    pairs = grouped.agg(count("*").alias("n_requests"), F.min("seq").alias("first_seq"))
    return pairs.join(distinct_pairs(scores), PAIR_KEYS, "left_anti")


def cold_start_fill(
    requests: DataFrame, scores: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Predict each request from its pair's ``score``, falling back to the user mean, the business mean, then 3."""
    scored = join_scores(requests, scores.select(*PAIR_KEYS, "score"))
    prediction_cols = coalesce_scores({"score": col("score")})
    return with_fallback_means(scored, ratings).select(
        "seq", *PAIR_KEYS, *prediction_cols
    )


def classify_cold_starts(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Classify each request as ``warm``, ``new_item``, ``new_user`` or ``new_both``.

    The result also includes the user and business rating counts and an ``already_rated`` flag.
    """
    rated_pairs = distinct_pairs(filter_valid_ratings(ratings))
    enriched = join_scores(requests, rated_pairs.withColumn("already_rated", lit(True)))
    enriched = lookup(
        enriched,
        rated_pairs.groupBy(USER).agg(count("*").alias("n_user_ratings")),
        USER,
    )
    enriched = lookup(
        enriched,
        rated_pairs.groupBy(BUSINESS).agg(count("*").alias("n_business_ratings")),
        BUSINESS,
    )
    defaults = {"n_user_ratings": 0, "n_business_ratings": 0, "already_rated": False}
    known_user = col("n_user_ratings") > 0
    known_item = col("n_business_ratings") > 0
    pair_class = (
        when(known_user & known_item, "warm")
        .when(known_user, "new_item")
        .when(known_item, "new_user")
        .otherwise("new_both")
    )
    return enriched.fillna(defaults).select(
        "seq", *PAIR_KEYS, pair_class.alias("pair_class"), *defaults
    )
