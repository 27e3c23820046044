"""Transformations on the log of scores that predictors served to users.

A pair may be scored many times. A predictor's *latest* score for a pair is its most recent finite score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from starcast.functions.scores import BLEND_ALPHA, NEUTRAL_STARS, blend, clamp_rating
from starcast.functions.validity import has_ids, is_finite
from starcast.operators.ratings import BLOCK_SIZE
from starcast.operators.skew import collect_blocks, latest_per_key, concat_blocks
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.sources.scratch import materialize


def filter_valid_scores(served: DataFrame) -> DataFrame:
    """Keep rows with a predictor, both ids and a finite score."""
    return served.filter(
        col("predictor").isNotNull() & has_ids() & is_finite(col("score"))
    )


def get_latest_scores(served: DataFrame) -> DataFrame:
    """Return the latest score per predictor and pair as ``predictor, user_id, business_id, score``."""
    return latest_per_key(
        filter_valid_scores(served), ["predictor", *PAIR_KEYS], ["score"]
    )


def get_predictor_scores(served: DataFrame, predictor: str) -> DataFrame:
    """Return the given predictor's latest ``score`` for each pair."""
    return latest_per_key(
        filter_valid_scores(served).filter(col("predictor") == predictor),
        PAIR_KEYS,
        ["score"],
    )


def blend_inputs(
    served: DataFrame, cf_predictor: str, model_predictor: str
) -> DataFrame:
    """Return both predictors' latest scores per pair as ``cf_score`` and ``raw_score``, null where missing."""

    def latest_score(predictor: str):
        return max_by("score", when(col("predictor") == predictor, col("seq")))

    scores = filter_valid_scores(served).filter(
        col("predictor").isin(cf_predictor, model_predictor)
    )
    return scores.groupBy(PAIR_KEYS).agg(
        latest_score(cf_predictor).alias("cf_score"),
        latest_score(model_predictor).alias("raw_score"),
    )


def blend_stored_scores(inputs: DataFrame, alpha: float = BLEND_ALPHA) -> DataFrame:
    """Blend the ``blend_inputs`` rows that have a model score. A missing ``cf_score`` defaults to 3."""
    raw_score = col("raw_score")
    cf_score = coalesce("cf_score", lit(NEUTRAL_STARS))
    model_score = clamp_rating(raw_score)
    return inputs.filter(raw_score.isNotNull()).select(
        *PAIR_KEYS,
        cf_score.alias("cf_score"),
        model_score.alias("model_score"),
        (model_score != raw_score).alias("clamped"),
        blend(cf_score, model_score, alpha).alias("prediction"),
    )


def user_prediction_maps(scores: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one record per predictor and user, with the sorted business ids and their scores."""
    return concat_blocks(user_prediction_blocks(scores, block_size))


def user_prediction_blocks(
    scores: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the arrays of ``user_prediction_maps``, split into blocks to limit record size."""
    array_cols = {BUSINESS: "business_ids", "score": "scores"}
    return collect_blocks(
        materialize(scores, "scores"),
        ["predictor", USER],
        array_cols,
        "n_scores",
        block_size,
    )
