"""Hyperparameter tuning, versioning and retraining for the production tree model."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.models.boosting import RatingModel, TrainingSet, evaluate_models
from starcast.models.inspection import node_table
from starcast.models.splitting import TreeSettings
from starcast.operators.events import unique_events
from starcast.operators.features import FEATURES, Profiles, labelled_features
from starcast.operators.ratings import distinct_pairs, filter_valid_ratings
from starcast.operators.skew import lookup
from starcast.schemas import PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.filesystem import StoragePath, write_table
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

CANDIDATE_SETTINGS = {
    "main": TreeSettings(),
    "short": TreeSettings(n_trees=50, learning_rate=0.3, max_depth=15),
    "shallow": TreeSettings(n_trees=20, learning_rate=0.2, max_depth=5),
}


class _Trial(NamedTuple):
    name: str
    model: RatingModel
    train_rmse: float | None
    valid_rmse: float | None


def tune(
    ratings: DataFrame,
    requests: DataFrame,
    profiles: Profiles,
    model_path: str,
    candidates: Mapping[str, TreeSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Fit each candidate, save the one with the lowest validation RMSE, and return metrics for all candidates."""
    spark = ratings.sparkSession
    training_set, validation_df = run_concurrently(
        spark,
        lambda: TrainingSet.of(labelled_features(ratings, profiles)).binned_for(
            candidates.values()
        ),
        lambda: materialize(
            labelled_features(requests, profiles).select(*FEATURES, "label"),
            "validation",
        ),
    )
    names = sorted(candidates)
    models = run_concurrently(
        spark, *(partial(training_set.fit, candidates[name]) for name in names)
    )
    _, train_errors = evaluate_models(models, training_set.points)
    unit_weight_df = validation_df.withColumns({"weight": lit(1), "variance": lit(0.0)})
    n_valid, valid_errors = evaluate_models(models, unit_weight_df)
    trials = list(map(_Trial, names, models, train_errors, valid_errors))
    best = min(trials, key=lambda trial: _error_or_inf(trial.valid_rmse))
    best.model.save(model_path)
    rows = [
        (t.name, training_set.n_rows, n_valid, t.train_rmse, t.valid_rmse, t is best)
        for t in trials
    ]
    schema = "setting string, n_train long, n_valid long, train_rmse double, valid_rmse double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def export_trees(spark: SparkSession, model: RatingModel, path: str) -> DataFrame:
    """Write the model's tree nodes as a table, overwriting any existing one, and return it."""
    return write_table(node_table(spark, model), path)


class ModelRegistry:
    """Stores versioned models under ``versions/`` and their promotion history under ``service/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def model_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:06d}"

    def load(self, version: int) -> RatingModel:
        return RatingModel.load(self.spark, self.model_path(version))

    def register(self, model: RatingModel, metrics: dict) -> int:
        """Save a model and its metrics as a new version without promoting it."""
        version = (
            max(
                map(int, StoragePath(self.spark, f"{self.path}/versions").names()),
                default=0,
            )
            + 1
        )
        model.save(self.model_path(version))
        StoragePath(self.spark, f"{self.model_path(version)}/metrics.json").create_json(
            metrics
        )
        return version

    def promote(self, version: int) -> None:
        """Atomically promote a version to production."""
        record_path = f"{self.path}/service/{len(self._service_records()):06d}.json"
        StoragePath(self.spark, record_path).create_json({"version": version})

    def in_service(self) -> int | None:
        """Return the most recently promoted version, if any."""
        records = self._service_records()
        return (
            StoragePath(self.spark, f"{self.path}/service/{records[-1]}").read_json()[
                "version"
            ]
            if records
            else None
        )

    def _service_records(self) -> list[str]:
        return [
            name
            for name in StoragePath(self.spark, f"{self.path}/service").names()
            if name.endswith(".json")
        ]


def retrain(
    registry: ModelRegistry,
    ratings: DataFrame,
    events: DataFrame,
    requests: DataFrame,
    profiles: Profiles,
) -> DataFrame:
    """Train a ``candidate`` on ratings and events, and promote it if its RMSE is strictly lower than ``current``'s.

    An empty registry is first bootstrapped with a model trained on the ratings alone. Both models are
    evaluated on the labelled requests whose pairs are not in the candidate's training data.
    """
    spark = registry.spark
    columns = [*PAIR_KEYS, "stars"]
    combined_ratings = (
        filter_valid_ratings(ratings)
        .select(columns)
        .unionByName(unique_events(events).select(columns))
    )
    holdout_df = lookup(
        requests, distinct_pairs(combined_ratings), PAIR_KEYS, "left_anti"
    )
    current_version = registry.in_service()
    current, candidate, validation_df = run_concurrently(
        spark,
        lambda: (
            registry.load(current_version)
            if current_version
            else RatingModel.fit(ratings, profiles)
        ),
        lambda: RatingModel.fit(combined_ratings, profiles),
        lambda: materialize(labelled_features(holdout_df, profiles), "validation"),
    )
    (n_eval, current_rmse), (_, candidate_rmse) = current.evaluate(
        validation_df
    ), candidate.evaluate(validation_df)
    if not current_version:
        registry.promote(
            registry.register(current, {"n_eval": n_eval, "rmse": current_rmse})
        )
    version = registry.register(candidate, {"n_eval": n_eval, "rmse": candidate_rmse})
    should_promote = _error_or_inf(candidate_rmse) < _error_or_inf(current_rmse)
    if should_promote:
        registry.promote(version)

    rows = [
        ("current", current.n_train, n_eval, current_rmse, not should_promote),
        ("candidate", candidate.n_train, n_eval, candidate_rmse, should_promote),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "version string, n_train long, n_eval long, rmse double, promoted boolean",
    )


def _error_or_inf(error: float | None) -> float:
    return math.inf if error is None else error
