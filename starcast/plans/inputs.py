"""Loaders for the inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.features import Profiles
from starcast.operators.matrix import RatingMatrix
from starcast.operators.served import get_latest_scores
from starcast.sources.tables import read_table, read_tables

# Predictor names in ``served_scores`` for the external neighbourhood predictor and the external model.
SERVED_CF = "old_cf"
SERVED_MODEL = "old_model"


def load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the ``ratings`` table as a rating matrix for computations on business pairs."""
    return RatingMatrix.build(read_table(spark, data_dir, "ratings"))


def load_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    """Load the latest features from the user and business profile tables."""
    return Profiles.current(
        *read_tables(spark, data_dir, "user_profiles", "business_profiles")
    )


def load_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each predictor's latest scores from the ``served_scores`` log."""
    return get_latest_scores(read_table(spark, data_dir, "served_scores"))
