"""Queries that clean, index and audit the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audit, core, graph, ratings, sketches
from starcast.session import run_concurrently
from starcast.sources.filesystem import write_table
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table, read_tables


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and business, keeping the latest row."""
    return ratings.latest_ratings(read_table(spark, data_dir, "ratings"))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses, distinct star values and fallback mean for cold-start businesses."""
    return ratings.user_histories(read_table(spark, data_dir, "ratings"))


def user_history_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses in blocks of 1,000."""
    return ratings.user_history_blocks(read_table(spark, data_dir, "ratings"))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated business's distinct star values, their mean and the mean over raters."""
    return ratings.business_means(read_table(spark, data_dir, "ratings"))


def business_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's sparse vector of raters and stars in blocks of 1,000."""
    return ratings.business_rating_vectors(read_table(spark, data_dir, "ratings"))


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated rating's deviation from its business's distinct mean and rater mean."""
    return ratings.center_ratings(read_table(spark, data_dir, "ratings"))


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid stars, duplicates, missing profiles and validation pairs leaked into training."""
    tables = read_tables(
        spark, data_dir, "ratings", "requests", "user_profiles", "business_profiles"
    )
    return audit.audit_inputs(*tables)


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of ratings per user and business to estimate the cost of computing similarities."""
    return audit.rating_matrix_profile(read_table(spark, data_dir, "ratings"))


def business_profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated businesses whose profile is missing, incomplete or inconsistent with their ratings."""
    return audit.business_profile_gaps(
        *read_tables(spark, data_dir, "ratings", "business_profiles")
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Businesses in different components share no raters."""
    return graph.rating_graph_components(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core (k=5) of the rating graph, for comparing predictors without cold starts."""
    return core.compute_k_core(read_table(spark, data_dir, "ratings"))


def approx_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per business in the ratings, the events and their union, using stored sketches."""

    def write_sketches(table_name: str) -> DataFrame:
        sketches_df = sketches.rater_sketches(read_table(spark, data_dir, table_name))
        return write_table(sketches_df, new_scratch_path(spark, "sketches"))

    rating_sketches, event_sketches = run_concurrently(
        spark,
        lambda: write_sketches("ratings"),
        lambda: write_sketches("rating_events"),
    )
    return sketches.estimate_raters(
        {"stored": rating_sketches, "event": event_sketches}
    )
