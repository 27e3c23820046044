"""Community detection to co-locate businesses rated by the same users on the same shard.

A user's rating history is shuffled once per business in it. Copies sent to the same shard are adjacent in the shuffle
output and compress to little more than one copy. With hash partitioning, fewer copies are co-located as the shard count
grows. Partitioning by *community* co-locates them at any shard count. Communities affect only placement, never results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, max_by, shiftleft

from starcast.operators.shards import COMMUNITY
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

# Shorter histories account for most ratings but generate few pairs, so they are excluded from voting.
_MIN_VOTER_HISTORY = 16


def business_communities(ratings: DataFrame) -> DataFrame:
    """Assign each ``item`` a ``community`` using one round of label propagation (Raghavan et al., 2007).

    Each business is seeded with the label of its most active rater, which already groups many businesses together.
    """
    seed_label = F.max(shiftleft("history", 32) + col("user") % 2**32)
    seeds = materialize(
        ratings.groupBy("item").agg(seed_label.alias(COMMUNITY)), "seeds"
    )
    voters = ratings.filter(col("history") >= _MIN_VOTER_HISTORY)
    votes = lookup(
        voters, assign_user_communities(voters, seeds), "user", "inner"
    ).selectExpr("item", COMMUNITY, "1 AS vote")
    vote_counts = (
        votes.union(seeds.withColumn("vote", lit(0)))
        .groupBy("item", COMMUNITY)
        .agg(F.sum("vote").alias("n"))
    )
    # Break ties in favour of the label from the longer history.
    top_label = max_by(COMMUNITY, col("n") - 1 / log2(COMMUNITY))
    return materialize(
        vote_counts.groupBy("item").agg(top_label.alias(COMMUNITY)), "communities"
    )


def assign_user_communities(ratings: DataFrame, communities: DataFrame) -> DataFrame:
    """Assign each ``user`` the ``community`` where they rated the most businesses. Ties favour less-rated businesses."""
    votes = lookup(ratings, communities, "item", "inner")
    vote_counts = votes.groupBy("user", COMMUNITY).agg(
        F.sum(1 + 0.001 / col("raters")).cast("float").alias("n")
    )
    return vote_counts.groupBy("user").agg(max_by(COMMUNITY, "n").alias(COMMUNITY))
