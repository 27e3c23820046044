"""Hybrid predictor that blends item-based collaborative filtering (CF) with the tree model.

The CF component centres businesses on their rater means. The model score is clamped before
blending, and the blended score is not clamped again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from starcast.functions.numbers import nine_decimals
from starcast.functions.scores import BLEND_ALPHA, blend
from starcast.functions.validity import has_ids
from starcast.models.boosting import RatingModel
from starcast.models.splitting import TreeSettings
from starcast.operators.evaluation import rmse_table
from starcast.operators.features import Profiles
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import (
    DEFAULT_NUM_NEIGHBORS,
    predict_item_cf,
    predict_variants,
)
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.recommend import LIST_SIZE, recommend_businesses
from starcast.operators.skew import lookup
from starcast.schemas import PAIR_KEYS, USER
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize


@dataclass(frozen=True)
class Blender:
    """Blends a CF score, weighted by ``alpha``, with a fitted model's score, weighted by ``1 - alpha``."""

    model: RatingModel
    profiles: Profiles
    alpha: float = BLEND_ALPHA

    def blend(self, scored: DataFrame) -> DataFrame:
        """Add ``model_score`` and ``prediction`` to pairs that have a ``cf_score``."""
        with_model_score = self.model.score(self.profiles.attach(scored)).drop(
            "raw_score"
        )
        return with_model_score.withColumn(
            "prediction", blend(col("cf_score"), col("model_score"), self.alpha)
        )

    def answer(self, requests: DataFrame, scored: DataFrame) -> DataFrame:
        """Blend the output of ``cf_scores`` and join the result back to each request with both ids."""
        return lookup(requests.filter(has_ids()), self.blend(scored), PAIR_KEYS)


def cf_scores(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Compute the item-based ``cf_score`` and its ``source`` for each distinct requested pair."""
    scored = predict_item_cf(matrix, requests, mean="rater")
    return scored.withColumnRenamed("prediction", "cf_score")


def predict_hybrid(
    ratings: DataFrame,
    requests: DataFrame,
    profiles: Profiles,
    settings: TreeSettings = TreeSettings(),
    alpha: float = BLEND_ALPHA,
) -> DataFrame:
    """Add ``cf_score``, its ``source``, ``model_score`` and ``prediction`` to each request with both ids."""
    model, scored = _fit_while_scoring(
        ratings, profiles, settings, lambda matrix: cf_scores(matrix, requests)
    )
    return Blender(model, profiles, alpha).answer(requests, scored)


def compare_predictors(
    ratings: DataFrame,
    requests: DataFrame,
    profiles: Profiles,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute the RMSE of ``item_cf``, ``model`` and ``hybrid`` on the labelled requests, fitting the model once."""
    labelled = filter_valid_ratings(requests)
    variants = {
        "item_cf": ("distinct", DEFAULT_NUM_NEIGHBORS),
        "cf_score": ("rater", DEFAULT_NUM_NEIGHBORS),
    }
    model, scored = _fit_while_scoring(
        ratings,
        profiles,
        settings,
        lambda matrix: predict_variants(matrix, labelled, variants),
    )
    prediction_cols = {
        "item_cf": "item_cf",
        "model": "model_score",
        "hybrid": "prediction",
    }
    return rmse_table(
        Blender(model, profiles).answer(labelled, scored), prediction_cols
    )


def rerank(
    ratings: DataFrame,
    profiles: Profiles,
    top_k: int = LIST_SIZE,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Rerank each user's recommended businesses by blended score, breaking ties by the original CF rank."""

    def generate_candidates(matrix: RatingMatrix) -> DataFrame:
        return recommend_businesses(matrix, top_k).selectExpr(
            *PAIR_KEYS, "rank AS cf_rank", "score AS cf_score"
        )

    model, scored = _fit_while_scoring(ratings, profiles, settings, generate_candidates)
    blended = (
        Blender(model, profiles)
        .blend(scored)
        .withColumn("prediction", nine_decimals(col("prediction")))
    )
    rank_window = Window.partitionBy(USER).orderBy(desc("prediction"), "cf_rank")
    return blended.withColumn("rank", row_number().over(rank_window))


def _fit_while_scoring(
    ratings: DataFrame,
    profiles: Profiles,
    settings: TreeSettings,
    score_fn: Callable[[RatingMatrix], DataFrame],
) -> tuple[RatingModel, DataFrame]:
    """Fit the model and compute CF scores concurrently, as boosting's many short jobs leave the cluster mostly idle."""
    model, scored = run_concurrently(
        ratings.sparkSession,
        lambda: RatingModel.fit(ratings, profiles, settings),
        lambda: materialize(score_fn(RatingMatrix.build(ratings)), "cf-scores"),
    )
    return model, scored
