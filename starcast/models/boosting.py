"""Gradient-boosted regression trees on the six profile features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, sqrt, var_pop

from starcast.functions.numbers import rmse, total
from starcast.functions.scores import NEUTRAL_STARS, clamp_rating
from starcast.models.binning import ValueTally, binned_points, compute_value_histograms
from starcast.models.splitting import TreeSettings
from starcast.models.tree_growth import GrowthLimits, boost
from starcast.models.trees import (
    EMPTY_LEAF,
    NODE_DTYPE,
    Tree,
    is_split,
    read_trees,
    merge_constant_trees,
    with_feature_vector,
    write_ensemble,
)
from starcast.operators.features import FEATURES, Profiles, labelled_features
from starcast.operators.ratings import project_pairs
from starcast.schemas import PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.filesystem import StoragePath
from starcast.sources.scratch import materialize, new_scratch_path, scratch_scope

_MISSING_VALUE_POLICY = "each split sends them to the side that it learned"


def distinct_points(labelled: DataFrame) -> DataFrame:
    """Aggregate rows with identical features into their mean ``label``, its ``variance`` and a row count ``weight``.

    Such rows are indistinguishable to any model. Under squared error loss, training on their weighted mean gives
    the same split gains and leaf values as training on the original rows.
    """
    agg_exprs = (
        avg("label").alias("label"),
        var_pop("label").alias("variance"),
        count("*").alias("weight"),
    )
    return labelled.groupBy(FEATURES).agg(*agg_exprs)


@dataclass(frozen=True)
class TrainingSet:
    """The ``distinct_points`` of labelled rows and a histogram of each feature, reusable across model fits."""

    points: DataFrame
    tallies: list[ValueTally]
    n_points: int
    n_rows: int
    mean_label: float
    stored_bins: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, labelled: DataFrame) -> TrainingSet:
        """Build a training set from rows with the six features and ``label``."""
        points = materialize(distinct_points(labelled), "points")
        mean_label = coalesce(
            expr("sum(weight * label) / sum(weight)"), lit(NEUTRAL_STARS)
        )
        summary = points.agg(count("*"), total(col("weight")), mean_label)
        histograms, stats = run_concurrently(
            points.sparkSession, lambda: compute_value_histograms(points), summary.first
        )
        return cls(points, histograms, *stats)

    def binned_for(self, candidates: Iterable[TreeSettings]) -> TrainingSet:
        """Return a copy with binned points materialized in scratch tables, shared by fits with equal ``max_bins``."""
        bin_limits = {settings.max_bins for settings in candidates}
        return replace(
            self,
            stored_bins={
                limit: materialize(self._binned(limit), "binned")
                for limit in bin_limits
            },
        )

    def _thresholds(self, max_bins: int) -> list[np.ndarray]:
        return [histogram.thresholds(max_bins) for histogram in self.tallies]

    def _binned(self, max_bins: int) -> DataFrame:
        if max_bins in self.stored_bins:
            return self.stored_bins[max_bins]
        centred = self.points.withColumn("label", col("label") - self.mean_label)
        return binned_points(centred, self._thresholds(max_bins))

    def fit(
        self,
        settings: TreeSettings = TreeSettings(),
        limits: GrowthLimits = GrowthLimits(),
    ) -> RatingModel:
        """Fit a boosted tree model. The base score is the mean label, which is added to the first tree's leaves.

        If the training set is empty, the model predicts the neutral rating.
        """
        if self.n_rows:
            binned = self._binned(settings.max_bins)
            thresholds = self._thresholds(settings.max_bins)
            trees = boost(binned, self.n_points, thresholds, settings, limits)
        else:
            trees = [
                np.array([EMPTY_LEAF], NODE_DTYPE) for _ in range(settings.n_trees)
            ]
        trees[0]["value"][~is_split(trees[0])] += self.mean_label
        return RatingModel(self.points.sparkSession, settings, trees, fitted_on=self)


@dataclass(frozen=True, eq=False)
class RatingModel:
    """A fitted tree ensemble that sums leaf values. Identical features, including missing ones, get the same score."""

    spark: SparkSession
    settings: TreeSettings
    trees: list[Tree] = field(repr=False)
    fitted_on: TrainingSet | None = field(default=None, repr=False)

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        profiles: Profiles,
        settings: TreeSettings = TreeSettings(),
    ) -> RatingModel:
        """Train on all valid ratings, including duplicates."""
        return TrainingSet.of(labelled_features(ratings, profiles)).fit(settings)

    @property
    def n_train(self) -> int:
        return int(self.trees[0]["n_rows"][0])

    @cached_property
    def ensemble(self) -> GBTRegressionModel:
        """The trees as an MLlib model that scores ``with_feature_vector`` output without a Python worker."""
        return self._as_ensemble(self.trees)

    @cached_property
    def scorer(self) -> GBTRegressionModel:
        """The ``ensemble`` with its single-leaf trees, often the majority, merged into one."""
        return self._as_ensemble(merge_constant_trees(self.trees))

    def _as_ensemble(self, trees: Sequence[Tree]) -> GBTRegressionModel:
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "ensemble")
            write_ensemble(self.spark, trees, path)
            ensemble = GBTRegressionModel.load(path)
        return ensemble.copy(
            {ensemble.predictionCol: "raw_score", ensemble.weightCol: "weight"}
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the nullable feature columns with ``raw_score`` and the clamped ``model_score``."""
        scored = self.scorer.transform(with_feature_vector(features_df)).drop(
            "features", *FEATURES
        )
        return scored.withColumn("model_score", clamp_rating(col("raw_score")))

    def predict(self, requests: DataFrame, profiles: Profiles) -> DataFrame:
        """Return ``seq, user_id, business_id, prediction`` for every request with both ids."""
        scored = self.score(profiles.attach(project_pairs(requests)))
        return scored.select("seq", *PAIR_KEYS, col("model_score").alias("prediction"))

    def evaluate(self, labelled: DataFrame) -> tuple[int, float | None]:
        """Return the number of labelled feature rows and the RMSE of their clamped scores."""
        return tuple(
            self.score(labelled)
            .agg(count("*"), rmse(col("model_score") - col("label")))
            .first()
        )

    def training_rmse(self, training: TrainingSet) -> float | None:
        """Return the RMSE of the clamped scores over the original rows that the training points represent."""
        _, (error,) = evaluate_models([self], training.points)
        return error

    def save(self, path: str) -> None:
        """Save the model to a new directory. ``model.json`` is written last, so a partial save cannot be loaded."""
        write_ensemble(self.spark, self.trees, f"{path}/trees")
        metadata = {
            "settings": asdict(self.settings),
            "features": FEATURES,
            "missing_values": _MISSING_VALUE_POLICY,
        }
        StoragePath(self.spark, f"{path}/model.json").create_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a model written by ``save``."""
        metadata = StoragePath(spark, f"{path}/model.json").read_json()
        if (metadata["features"], metadata["missing_values"]) != (
            FEATURES,
            _MISSING_VALUE_POLICY,
        ):
            raise ValueError(
                f"The model at {path} has other features, or treats missing ones otherwise: {metadata}"
            )
        return cls(
            spark,
            TreeSettings(**metadata["settings"]),
            read_trees(spark, f"{path}/trees"),
        )


def evaluate_models(
    models: Sequence[RatingModel], points: DataFrame
) -> tuple[int, list[float | None]]:
    """Compute the weighted points' original row count and each model's clamped RMSE on those rows in one pass."""
    scored = with_feature_vector(points)
    rmse_exprs = []
    for index, model in enumerate(models):
        scored = model.scorer.transform(scored).withColumnRenamed(
            "raw_score", f"score_{index}"
        )
        error = clamp_rating(col(f"score_{index}")) - col("label")
        rmse_exprs.append(
            sqrt(
                F.sum(col("weight") * (error * error + col("variance")))
                / F.sum("weight")
            )
        )
    n_rows, *rmse_values = scored.agg(total(col("weight")), *rmse_exprs).first()
    return n_rows, rmse_values
