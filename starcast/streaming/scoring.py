"""Streaming jobs that score requests against static ratings and profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.functions.validity import has_ids
from starcast.models.boosting import RatingModel
from starcast.models.hybrid import Blender, cf_scores
from starcast.operators.coldstart import join_scores
from starcast.operators.features import Profiles
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import predict_item_cf
from starcast.operators.ratings import project_pairs
from starcast.session import run_concurrently
from starcast.sources.stored_table import StoredTable
from starcast.streaming.runner import StreamJob, foreach_batch_writer

_REQUEST_SCHEMA = "seq bigint, user_id string, business_id string"


def score_item_cf(requests: DataFrame, matrix: RatingMatrix, folder: str) -> StreamJob:
    """Append each request's item-based CF ``prediction`` and ``source`` to ``table``."""

    def score_batch(batch: DataFrame) -> DataFrame:
        return join_scores(batch, predict_item_cf(matrix, batch))

    return _create_scoring_job(
        requests,
        folder,
        score_batch,
        f"{_REQUEST_SCHEMA}, prediction double, source string",
    )


def score_hybrid(
    requests: DataFrame,
    matrix: RatingMatrix,
    model_path: str,
    profiles: Profiles,
    folder: str,
) -> StreamJob:
    """Append each request's blended ``prediction`` and its CF and model scores to ``table``, using a saved model."""
    blender = Blender(RatingModel.load(requests.sparkSession, model_path), profiles)

    def score_batch(batch: DataFrame) -> DataFrame:
        return blender.answer(project_pairs(batch), cf_scores(matrix, batch)).drop(
            "source"
        )

    schema = (
        f"{_REQUEST_SCHEMA}, cf_score double, model_score double, prediction double"
    )
    return _create_scoring_job(requests, folder, score_batch, schema)


def _create_scoring_job(
    requests: DataFrame,
    folder: str,
    score_batch: Callable[[DataFrame], DataFrame],
    schema: str,
) -> StreamJob:
    """Create a job that appends scored requests to ``table`` and requests with a null ID to ``quarantine``."""
    spark = requests.sparkSession
    table = StoredTable(spark, f"{folder}/table")
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def get_invalid_requests(df: DataFrame) -> DataFrame:
        return df.filter(~has_ids()).withColumn("reason", lit("null_id"))

    table.create_if_absent(schema, ["seq"])
    quarantine.create_if_absent(get_invalid_requests(requests).schema, ["seq"])

    def process_batch(batch: DataFrame, version: int) -> None:
        run_concurrently(
            spark,
            lambda: table.append(score_batch(batch), version),
            lambda: quarantine.append(get_invalid_requests(batch), version),
        )

    return StreamJob(
        spark, [foreach_batch_writer(requests, folder, process_batch)], table.read
    )
