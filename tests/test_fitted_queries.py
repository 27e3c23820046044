"""End-to-end tests for named queries with no SQL equivalent. Their components are tested in depth elsewhere."""

import numpy as np
import pytest

from starcast.operators.features import FEATURES
from starcast.plans import (
    inputs_sql,
    models,
    models_sql,
)
from tests.compare import run_sql_as_pandas


def error_relative_to_mean_baseline(predictions_df, labelled_pdf, training_pdf):
    joined_pdf = predictions_df.toPandas().drop_duplicates().merge(labelled_pdf)
    assert len(joined_pdf) == len(labelled_pdf)
    return np.linalg.norm(joined_pdf.prediction - joined_pdf.stars) / np.linalg.norm(
        training_pdf.stars.mean() - joined_pdf.stars
    )


@pytest.mark.parametrize(
    ("query", "bar"),
    [(models.predict_model, 0.9), (models.predict_latent_factors, 0.95)],
)
def test_predictions_beat_mean_baseline_on_held_out_ratings(
    spark, medium_dir, query, bar
):
    labelled_pdf = run_sql_as_pandas(inputs_sql.LABELLED_REQUESTS, medium_dir)
    training_pdf = run_sql_as_pandas(inputs_sql.VALID_RATINGS, medium_dir)
    assert (
        error_relative_to_mean_baseline(
            query(spark, medium_dir), labelled_pdf, training_pdf
        )
        < bar
    )


def test_training_rmse_decreases_over_multiple_trees(spark, odd_dir):
    curve = models.fit_rating_model(spark, odd_dir).toPandas()
    assert (
        len(curve) == 150
        and curve.train_rmse.is_monotonic_decreasing
        and (curve.depth > 0).sum() > 1
    )


def test_residual_splits_account_for_every_training_row(spark, odd_dir, empty_dir):
    residual_splits = (
        models.model_residual_splits(spark, odd_dir)
        .toPandas()
        .set_index(["feature", "value_no"])
        .sort_index()
    )
    training_pdf = run_sql_as_pandas(models_sql.TRAINING_FEATURES, odd_dir)
    for name in FEATURES:
        expected = training_pdf.label.groupby(
            training_pdf[name].astype(float).fillna(-np.inf)
        ).agg(["size", "mean"])
        np.testing.assert_allclose(
            residual_splits.loc[name][["n_rows", "mean_stars"]], expected
        )
    tree_splits = (
        models.export_model_trees(spark, odd_dir).toPandas().dropna(subset="feature")
    )
    matched_splits = tree_splits[["feature", "threshold"]].merge(
        residual_splits.reset_index().rename(columns={"value": "threshold"})
    )
    assert len(matched_splits) == len(tree_splits) and matched_splits.gain.max() < 20
    assert models.model_residual_splits(spark, empty_dir).collect() == []


def test_tuning_selects_candidate_with_lowest_validation_rmse(spark, medium_dir):
    results = (
        models.tune_rating_model(spark, medium_dir)
        .toPandas()
        .sort_values(["valid_rmse", "setting"])
    )
    assert (
        set(results.setting) == {"main", "short", "shallow"}
        and results.valid_rmse.nunique() == 3
    )
    assert results.is_best.tolist() == [True, False, False]


def test_feature_importance_on_empty_input_has_zero_gain_and_null_rmse(
    spark, empty_dir
):
    assert [
        row[1:] for row in models.feature_importance(spark, empty_dir).collect()
    ] == [(0, 0.0, None, None)] * 6


def test_contributions_sum_to_raw_score_for_every_request(spark, odd_dir):
    explanations = models.explain_model_scores(spark, odd_dir).toPandas()
    assert sorted(explanations.seq) == sorted(
        run_sql_as_pandas(inputs_sql.REQUESTS_WITH_IDS, odd_dir).seq
    )
    np.testing.assert_allclose(
        explanations.base_value + explanations.filter(like="_contribution").sum(axis=1),
        explanations.raw_score,
    )
