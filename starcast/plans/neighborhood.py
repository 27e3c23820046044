"""Queries on business similarity and item-based collaborative filtering (CF)."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import (
    coldstart,
    comparisons,
    neighborhood,
    similarity,
    validation,
)
from starcast.operators.overlap import overlapping_businesses
from starcast.operators.ratings import distinct_pairs
from starcast.operators.sampled_similarity import PanelEvidence
from starcast.plans.inputs import load_rating_matrix
from starcast.sources.scratch import new_scratch_path
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table, read_tables


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested pair's rating from the user's ratings of similar businesses, with fallbacks."""
    requests = read_table(spark, data_dir, "requests")
    return neighborhood.predict_item_cf(load_rating_matrix(spark, data_dir), requests)


def predict_item_cf_rater_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with item-based CF, centring businesses on their rater means as the blend does."""
    requests = read_table(spark, data_dir, "requests")
    return neighborhood.predict_item_cf(
        load_rating_matrix(spark, data_dir), requests, mean="rater"
    )


def approx_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with item-based CF, estimating weights between very popular businesses from a user sample."""
    requests = read_table(spark, data_dir, "requests")
    return neighborhood.predict_item_cf(
        load_rating_matrix(spark, data_dir), requests, evidence=PanelEvidence()
    )


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings and weights used in each neighbourhood prediction."""
    requests = read_table(spark, data_dir, "requests")
    return neighborhood.top_neighbors(load_rating_matrix(spark, data_dir), requests)


def known_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct requested pairs whose business has ratings."""
    requests, ratings = read_tables(spark, data_dir, "requests", "ratings")
    return coldstart.filter_known_item_pairs(distinct_pairs(requests), ratings)


def candidate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's candidate neighbour ratings, before weighting and top-k selection."""
    requests = read_table(spark, data_dir, "requests")
    return neighborhood.named_candidates(load_rating_matrix(spark, data_dir), requests)


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-ratings for each required similarity weight, one row per common rater."""
    requests = read_table(spark, data_dir, "requests")
    return comparisons.requested_co_ratings(
        load_rating_matrix(spark, data_dir), requests
    )


def common_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common raters of each business pair needed to score the requests."""
    requests = read_table(spark, data_dir, "requests")
    return comparisons.common_raters(load_rating_matrix(spark, data_dir), requests)


def common_rater_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``common_raters`` lists in blocks of at most 1,000 users."""
    requests = read_table(spark, data_dir, "requests")
    return comparisons.common_rater_blocks(
        load_rating_matrix(spark, data_dir), requests
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity weights the requests need, for both kinds of mean, and the rule that produced each."""
    requests = read_table(spark, data_dir, "requests")
    return comparisons.item_similarity(load_rating_matrix(spark, data_dir), requests)


def co_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap, dot product and norms for all business pairs with a common rater."""
    return similarity.co_rating_moments(load_rating_matrix(spark, data_dir))


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the index of each business's 50 most similar businesses."""
    index = StoredTable(spark, new_scratch_path(spark, "index"))
    index.overwrite(
        similarity.similar_businesses(load_rating_matrix(spark, data_dir)),
        similarity.INDEX_KEYS,
    )
    return index.read()


def approx_overlapping_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rater sets have a Jaccard similarity of at least 0.3."""
    return overlapping_businesses(load_rating_matrix(spark, data_dir))


def cold_start_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's cold-start status by how much rating history its user and business have."""
    return coldstart.classify_cold_starts(
        *read_tables(spark, data_dir, "requests", "ratings")
    )


def cf_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the neighbourhood predictor's error by prediction source and amount of rating history."""
    requests = read_table(spark, data_dir, "requests")
    return validation.accuracy_by_segment(load_rating_matrix(spark, data_dir), requests)


def neighborhood_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE for six neighbourhood sizes and both kinds of mean."""
    requests = read_table(spark, data_dir, "requests")
    return validation.neighborhood_size_sweep(
        load_rating_matrix(spark, data_dir), requests
    )


def cross_validate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the neighbourhood predictor, for use when there is no validation set."""
    return validation.cross_validate(read_table(spark, data_dir, "ratings"))


def backtest_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly refreshes of the neighbourhood predictor against a static baseline."""
    return validation.backtest_weekly_refresh(
        *read_tables(spark, data_dir, "ratings", "rating_events")
    )
