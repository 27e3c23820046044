"""End-to-end jobs for the three predictors, from input files to a predictions file.

Each job overwrites existing output and returns the data it wrote. Rejected input lines are written to a
quarantine table at ``<output>.rejected``, or fail the job in ``strict`` mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.scores import BLEND_ALPHA
from starcast.jobs.ingest import Delivery, FileNames
from starcast.models.boosting import RatingModel
from starcast.models.hybrid import predict_hybrid
from starcast.models.splitting import TreeSettings
from starcast.operators.features import Profiles
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import DEFAULT_NUM_NEIGHBORS, predict_item_cf
from starcast.operators.ratings import project_pairs
from starcast.schemas import PAIR_KEYS
from starcast.sources.filesystem import StoragePath, write_table
from starcast.sources.predictions import read_predictions, write_predictions
from starcast.sources.scratch import materialize


def quarantine_path(output: str) -> str:
    """Return the path of the rejected-rows table for a job that writes to ``output``."""
    return f"{output.rstrip('/')}.rejected"


def run_item_cf(
    spark: SparkSession,
    ratings_file: str,
    pairs_file: str,
    output: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    strict: bool = False,
) -> DataFrame:
    """Write an item-based collaborative filtering prediction for each distinct pair, in no particular order."""
    inputs = _ingest_inputs(
        spark, {"ratings": ratings_file, "pairs": pairs_file}, output, strict
    )
    matrix = RatingMatrix.build(inputs.accepted("ratings"))
    return _publish(predict_item_cf(matrix, inputs.accepted("pairs"), k), output)


def run_model(
    spark: SparkSession,
    folder: str,
    pairs_file: str,
    output: str,
    names: FileNames = FileNames(),
    settings: TreeSettings = TreeSettings(),
    strict: bool = False,
) -> DataFrame:
    """Fit the tree model on a data folder and write a prediction for each row of the pairs file, in input order."""
    inputs = _ingest_inputs(
        spark, {**names.paths(folder), "pairs": pairs_file}, output, strict
    )
    profiles = _get_current_profiles(inputs).stored()
    model = RatingModel.fit(inputs.accepted("ratings"), profiles, settings)
    predictions = model.predict(inputs.accepted("pairs"), profiles)
    return _publish(materialize(predictions, "predictions"), output)


def run_hybrid(
    spark: SparkSession,
    folder: str,
    pairs_file: str,
    output: str,
    names: FileNames = FileNames(),
    settings: TreeSettings = TreeSettings(),
    alpha: float = BLEND_ALPHA,
    strict: bool = False,
) -> DataFrame:
    """Write a blended prediction for each row of the pairs file, in input order. Also return both component scores."""
    inputs = _ingest_inputs(
        spark, {**names.paths(folder), "pairs": pairs_file}, output, strict
    )
    ratings = inputs.accepted("ratings")
    requests = project_pairs(inputs.accepted("pairs"))
    profiles = _get_current_profiles(inputs).stored()
    predictions = materialize(
        predict_hybrid(ratings, requests, profiles, settings, alpha), "predictions"
    )
    write_predictions(predictions, output)
    return predictions.select(*PAIR_KEYS, "cf_score", "model_score", "prediction")


def train_model(
    spark: SparkSession,
    folder: str,
    model_path: str,
    names: FileNames = FileNames(),
    settings: TreeSettings = TreeSettings(),
    strict: bool = False,
) -> RatingModel:
    """Fit the tree model on a data folder, and save it in a new folder."""
    inputs = _ingest_inputs(spark, names.paths(folder), model_path, strict)
    model = RatingModel.fit(
        inputs.accepted("ratings"), _get_current_profiles(inputs), settings
    )
    model.save(model_path)
    return model


def run_saved_model(
    spark: SparkSession,
    model_path: str,
    folder: str,
    pairs_file: str,
    output: str,
    names: FileNames = FileNames(),
    strict: bool = False,
) -> DataFrame:
    """Write a saved model's prediction for each row of the pairs file. The folder only needs the profile files."""
    paths = {
        dataset: path
        for dataset, path in names.paths(folder).items()
        if dataset != "ratings"
    }
    inputs = _ingest_inputs(spark, {**paths, "pairs": pairs_file}, output, strict)
    predictions = score_with_saved_model(
        model_path, inputs.accepted("pairs"), _get_current_profiles(inputs)
    )
    return _publish(materialize(predictions, "predictions"), output)


def score_with_saved_model(
    model_path: str, requests: DataFrame, profiles: Profiles
) -> DataFrame:
    """Return ``seq``, the ids, ``raw_score`` and the clamped ``prediction`` from a saved model. Needs no ratings."""
    model = RatingModel.load(requests.sparkSession, model_path)
    return model.score(profiles.attach(project_pairs(requests))).withColumnRenamed(
        "model_score", "prediction"
    )


def _ingest_inputs(
    spark: SparkSession, paths: Mapping[str, str], output: str, strict: bool
) -> Delivery:
    for path in paths.values():
        if StoragePath(spark, output).contains(StoragePath(spark, path)):
            raise ValueError(f"Writing to {output} would replace the input {path}")
    inputs = Delivery.read(spark, paths, strict)
    write_table(inputs.rejected(), quarantine_path(output))
    return inputs


def _get_current_profiles(inputs: Delivery) -> Profiles:
    return Profiles.current(inputs.accepted("users"), inputs.accepted("businesses"))


def _publish(predictions: DataFrame, output: str) -> DataFrame:
    write_predictions(predictions, output)
    return read_predictions(predictions.sparkSession, output).drop("predictor")
