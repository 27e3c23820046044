"""Ranking metrics that measure how well scores order each user's businesses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    lit,
    log2,
    sequence,
    try_divide,
    when,
)

from starcast.functions.scores import clamp_rating
from starcast.operators.ratings import deduplicate_ratings
from starcast.operators.skew import numbered, running_totals, top_k
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.sources.scratch import materialize

_RANKING_KEYS = ["predictor", USER]


def ranking_quality(
    requests: DataFrame, scores: DataFrame, depth: int = 10
) -> DataFrame:
    """Compute mean NDCG at ``depth`` and concordance per predictor, over users with at least two labeled scores."""
    labels = deduplicate_ratings(requests).select(
        *PAIR_KEYS, clamp_rating(col("stars")).alias("label")
    )
    labeled_scores = materialize(scores.join(labels, PAIR_KEYS), "labelled")
    metrics = _mean_ndcg(labeled_scores, depth).join(
        _concordance(labeled_scores), "predictor", "left"
    )
    return metrics.fillna({"n_comparisons": 0})


def _mean_ndcg(labeled_scores: DataFrame, depth: int) -> DataFrame:
    """Compute mean NDCG per predictor, selecting the top ``depth`` rows by score and by label in one shuffle."""
    sort_cols = [col("score").alias("shown"), col("label").alias("ideal")]
    unpivoted = labeled_scores.unpivot(
        [*_RANKING_KEYS, BUSINESS, "label"], sort_cols, "ordering", "value"
    )
    top_ranked = top_k(
        unpivoted, [*_RANKING_KEYS, "ordering"], [desc("value"), BUSINESS], depth
    )

    def dcg(ordering: str) -> Column:
        return F.sum(
            when(col("ordering") == ordering, col("label") / log2(col("rank") + 1))
        )

    user_ndcg = top_ranked.groupBy(_RANKING_KEYS).agg(
        (dcg("shown") / dcg("ideal")).alias("ndcg"), F.max("rank").alias("size")
    )
    by_predictor = user_ndcg.filter(col("size") >= 2).groupBy("predictor")
    return by_predictor.agg(count("*").alias("n_users"), avg("ndcg").alias("ndcg"))


def _concordance(labeled_scores: DataFrame) -> DataFrame:
    """Compute the fraction of same-user business pairs with different labels that the scores order correctly.

    Pairs are counted without being enumerated. Once the distinct labels are indexed in order, any two
    indices have a unique highest differing bit. For each bit, rows that share the higher bits are split
    into low and high groups, and cumulative counts in score order give the concordant and discordant pairs.
    """
    levels, n_levels = numbered(
        labeled_scores.select("label").distinct(), "level", ["label"]
    )
    highest_bit = max(n_levels - 1, 1).bit_length() - 1
    label_bits = labeled_scores.join(levels, "label").withColumn(
        "bit", explode(sequence(lit(0), lit(highest_bit)))
    )
    is_high = getbit("level", "bit")
    bit_counts = label_bits.groupBy(
        *_RANKING_KEYS,
        "bit",
        expr("shiftright(level, bit + 1)").alias("above"),
        "score"
    ).agg(F.sum(1 - is_high).alias("lows"), F.sum(is_high).alias("highs"))
    n_low, n_high = col("lows"), col("highs")
    cumulative_cols = {"lows_below": n_low, "highs_below": n_high}
    cumulative_counts = running_totals(
        bit_counts, [USER, "predictor", "bit", "above"], ["score"], cumulative_cols
    )
    concordant = F.sum(n_high * col("lows_below"))
    discordant = F.sum(n_low * col("highs_below"))
    tied = F.sum(n_high * n_low)
    return cumulative_counts.groupBy("predictor").agg(
        (concordant + discordant + tied).alias("n_comparisons"),
        try_divide(concordant + tied / 2, concordant + discordant + tied).alias(
            "concordance"
        ),
    )
