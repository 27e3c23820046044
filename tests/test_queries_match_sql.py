"""Test that every query with a SQL equivalent matches DuckDB, including on edge-case rows."""

import pytest

from starcast.operators import matrix
from starcast.plans import (
    models,
    models_sql,
    neighborhood,
    neighborhood_sql,
    ratings,
    ratings_sql,
    scores,
    scores_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    neighborhood.predict_item_cf: neighborhood_sql.ITEM_CF_PREDICTIONS,
    neighborhood.predict_item_cf_rater_means: neighborhood_sql.RATER_MEAN_PREDICTIONS,
    neighborhood.top_neighbors: neighborhood_sql.TOP_NEIGHBORS,
    neighborhood.known_item_pairs: neighborhood_sql.KNOWN_ITEM_PAIRS,
    neighborhood.candidate_neighbors: neighborhood_sql.CANDIDATE_NEIGHBORS,
    neighborhood.co_ratings: neighborhood_sql.CO_RATINGS,
    neighborhood.common_raters: neighborhood_sql.COMMON_RATERS,
    neighborhood.common_rater_blocks: neighborhood_sql.COMMON_RATER_BLOCKS,
    neighborhood.item_similarity: neighborhood_sql.ITEM_SIMILARITY,
    neighborhood.co_rating_moments: neighborhood_sql.CO_RATING_MOMENTS,
    neighborhood.similar_businesses: neighborhood_sql.SIMILAR_BUSINESSES,
    neighborhood.approx_overlapping_businesses: neighborhood_sql.OVERLAPPING_BUSINESSES,
    neighborhood.cold_start_classes: neighborhood_sql.COLD_START_CLASSES,
    neighborhood.cf_accuracy_by_segment: neighborhood_sql.ACCURACY_BY_SEGMENT,
    neighborhood.neighborhood_size_sweep: neighborhood_sql.NEIGHBORHOOD_SIZE_SWEEP,
    neighborhood.cross_validate_item_cf: neighborhood_sql.CROSS_VALIDATION,
    neighborhood.backtest_weekly_refresh: neighborhood_sql.WEEKLY_REFRESH_BACKTEST,
    models.user_features: models_sql.USER_FEATURES,
    models.business_features: models_sql.BUSINESS_FEATURES,
    models.training_features: models_sql.TRAINING_FEATURES,
    models.scoring_features: models_sql.SCORING_FEATURES,
    models.feature_drift: models_sql.FEATURE_DRIFT,
    models.bias_baseline: models_sql.BIAS_BASELINE,
    ratings.latest_ratings: ratings_sql.LATEST_RATINGS,
    ratings.user_histories: ratings_sql.USER_HISTORIES,
    ratings.user_history_blocks: ratings_sql.USER_HISTORY_BLOCKS,
    ratings.business_means: ratings_sql.BUSINESS_MEANS,
    ratings.business_rating_vectors: ratings_sql.BUSINESS_RATING_VECTORS,
    ratings.centered_ratings: ratings_sql.CENTERED_RATINGS,
    ratings.audit_inputs: ratings_sql.INPUT_AUDIT,
    ratings.rating_matrix_profile: ratings_sql.RATING_MATRIX_PROFILE,
    ratings.business_profile_gaps: ratings_sql.BUSINESS_PROFILE_GAPS,
    scores.unscored_pairs: scores_sql.UNSCORED_PAIRS,
    scores.cold_start_fill: scores_sql.COLD_START_FILL,
    scores.blend_scores: scores_sql.BLENDED_SCORES,
    scores.blend_weight_sweep: scores_sql.BLEND_WEIGHT_SWEEP,
    scores.user_prediction_maps: scores_sql.USER_PREDICTION_MAPS,
    scores.user_prediction_blocks: scores_sql.USER_PREDICTION_BLOCKS,
    scores.prediction_errors: scores_sql.PREDICTION_ERRORS,
    scores.predictor_accuracy: scores_sql.PREDICTOR_ACCURACY,
    scores.error_bands: scores_sql.ERROR_BANDS,
    scores.score_calibration: scores_sql.SCORE_CALIBRATION,
    scores.paired_predictor_test: scores_sql.PAIRED_PREDICTOR_TEST,
    scores.ranking_quality: scores_sql.RANKING_QUALITY,
    scores.baseline_accuracy: scores_sql.BASELINE_ACCURACY,
    scores.replay_fallback_backtest: scores_sql.FALLBACK_BACKTEST,
}

# Reports that return rows even for empty input, and jobs that must read back empty tables.
EMPTY_INPUT_QUERIES = [
    neighborhood.neighborhood_size_sweep,
    neighborhood.cross_validate_item_cf,
    neighborhood.backtest_weekly_refresh,
    models.feature_drift,
    ratings.audit_inputs,
    scores.baseline_accuracy,
    scores.blend_weight_sweep,
    scores.ranking_quality,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(spark, odd_dir, query, without_slow_paths):
    with without_slow_paths():
        assert_same_rows(query(spark, odd_dir), run_sql(SQL_BY_QUERY[query], odd_dir))


def test_detects_cross_join_in_intermediate_table(
    spark, small_dir, without_slow_paths, monkeypatch
):
    def cross_join_history(_, df, cells):
        neighbors = matrix.as_neighbors(cells).withColumnRenamed("user", "other")
        return df.crossJoin(neighbors).filter("user - other = 0").drop("other")

    monkeypatch.setattr(matrix.RatingMatrix, "against_history", cross_join_history)
    with pytest.raises(
        AssertionError, match="NestedLoopJoin|CartesianProduct"
    ), without_slow_paths():
        neighborhood.similar_businesses(spark, small_dir)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=name_of)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(SQL_BY_QUERY[query], empty_dir))
