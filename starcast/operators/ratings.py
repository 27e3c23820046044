"""Clean, deduplicate and aggregate ratings and requests.

A *valid* rating has both ids and finite stars. Deduplication keeps the *latest* valid rating (highest
``seq``) per user and business; the others are *superseded*. Each user or business has two means. The
*rater mean* averages its deduplicated ratings. The *distinct mean* averages its distinct star values,
including superseded ones. Ratings of 5, 5 and 2 give a rater mean of 4 and a distinct mean of 3.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    max_by,
    row_number,
    struct,
)

from starcast.functions.numbers import nine_decimals
from starcast.functions.validity import has_ids, is_valid_rating
from starcast.functions.weights import deviation
from starcast.operators.skew import collect_blocks, lookup, concat_blocks
from starcast.schemas import BUSINESS, PAIR_KEYS, SIDES, USER
from starcast.sources.scratch import materialize

MEAN_KINDS = ("distinct", "rater")

# Maximum number of elements per record when an array is exported in blocks.
BLOCK_SIZE = 1000


def project_ratings(
    df: DataFrame, user_col: str, business_col: str, stars_col: str, order_col: str
) -> DataFrame:
    """Project a table onto the ratings schema, given its id, stars and ordering columns."""
    return df.select(
        col(order_col).alias("seq"),
        col(user_col).cast("string").alias(USER),
        col(business_col).cast("string").alias(BUSINESS),
        col(stars_col).try_cast("double").alias("stars"),
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and finite stars. Applied to requests, this returns the labeled ones."""
    return ratings.filter(is_valid_rating())


def project_pairs(requests: DataFrame) -> DataFrame:
    """Select ``seq`` and the ids from requests that have both ids, dropping the label to prevent leakage."""
    return requests.filter(has_ids()).select("seq", *PAIR_KEYS)


def distinct_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested user-business pairs."""
    return requests.filter(has_ids()).select(PAIR_KEYS).distinct()


def distinct_ids(ratings: DataFrame, key: str) -> DataFrame:
    """Return the distinct user or business ids, depending on ``key``, that have a valid rating."""
    return filter_valid_ratings(ratings).select(key).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each pair, with its ``seq`` and the pair's valid row count."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            max_by("stars", "seq").alias("stars"),
            F.max("seq").alias("seq"),
            count("*").alias("n_rows"),
        )
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, business_id, stars`` for the counted ratings."""
    return latest_ratings(ratings).select(*PAIR_KEYS, "stars")


def sort_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Sort valid ratings by user and business, flagging each pair's latest rating as ``is_counted``.

    With this ordering, a user id is stored, shuffled and aggregated roughly once rather than once per rating. A long
    history is still split across several tasks.
    """
    partitioned = (
        filter_valid_ratings(ratings)
        .select("seq", *PAIR_KEYS, "stars")
        .repartitionByRange(*PAIR_KEYS)
    )
    return partitioned.withColumn(
        "is_counted",
        row_number().over(Window.partitionBy(PAIR_KEYS).orderBy(desc("seq"))) == 1,
    )


def explode_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into two rows keyed by ``side`` and ``id``: one for the user and one for the business."""
    sides = [
        struct(lit(side).alias("side"), col(key).alias("id"))
        for side, key in SIDES.items()
    ]
    return df.select(inline(array(*sides)), *columns)


def distinct_means(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the ``distinct_mean`` of each user or business."""
    distinct_stars = filter_valid_ratings(ratings).select(key, "stars").distinct()
    return distinct_stars.groupBy(key).agg(avg("stars").alias("distinct_mean"))


def rating_stats(
    ratings: DataFrame,
    key: str,
    counted: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Compute ``star_values, distinct_mean, n_ratings, star_sum, rater_mean`` for each user or business.

    Pass ``counted`` to reuse already deduplicated ratings. All statistics come from a histogram of
    star values per id, which is small even for the most-rated business. If ``in_order`` is set, the
    result is sorted by id without an extra shuffle.
    """
    counted = deduplicate_ratings(ratings) if counted is None else counted
    observed_stars = filter_valid_ratings(ratings).selectExpr(key, "stars", "0 AS n")
    histogram = (
        observed_stars.union(counted.selectExpr(key, "stars", "1"))
        .groupBy(key, "stars")
        .agg(expr("sum(n) AS n"))
    )
    agg_exprs = [
        "sort_array(collect_list(stars)) AS star_values",
        "avg(stars) AS distinct_mean",
        "sum(n) AS n_ratings",
        "sum(stars * n) AS star_sum",
        "sum(stars * n) / sum(n) AS rater_mean",
    ]
    if in_order:
        return (
            histogram.repartitionByRange(key)
            .groupBy(key)
            .agg(*map(expr, agg_exprs))
            .sortWithinPartitions(key)
        )
    return histogram.groupBy(key).agg(*map(expr, agg_exprs))


def business_means(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``star_values``, ``n_raters`` and both means for each rated business."""
    columns = (
        BUSINESS,
        "star_values",
        "distinct_mean",
        "n_ratings AS n_raters",
        "rater_mean",
    )
    return rating_stats(ratings, BUSINESS).selectExpr(*columns)


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Return each deduplicated rating with its deviation from both business means."""
    deduplicated = deduplicate_ratings(ratings)
    deviations = [
        nine_decimals(deviation(col("stars"), col(f"{kind}_mean"))).alias(
            f"{kind}_deviation"
        )
        for kind in MEAN_KINDS
    ]
    with_means = lookup(
        deduplicated, rating_stats(ratings, BUSINESS, deduplicated), BUSINESS
    )
    return with_means.select(*PAIR_KEYS, "stars", *deviations)


def user_histories(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one record per user with the rated businesses, the distinct star values and their mean.

    This is an export format built from ``user_history_blocks``. Record size grows with history length.
    """
    star_stats = rating_stats(ratings, USER, counted=ratings.limit(0)).select(
        USER, "star_values", "distinct_mean"
    )
    return concat_blocks(user_history_blocks(ratings, block_size)).join(
        star_stats, USER, "left"
    )


def user_history_blocks(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the ``business_ids`` of ``user_histories``, split into blocks to limit record size."""
    rated_pairs = materialize(distinct_pairs(filter_valid_ratings(ratings)), "rated")
    return collect_blocks(
        rated_pairs, [USER], {BUSINESS: "business_ids"}, "n_businesses", block_size
    )


def business_rating_vectors(
    ratings: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each business's raters and their stars, sorted by user id and split into blocks to limit record size."""
    return collect_blocks(
        deduplicate_ratings(ratings),
        [BUSINESS],
        {USER: "user_ids", "stars": "stars"},
        "n_raters",
        block_size,
    )
