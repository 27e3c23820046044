"""Tests for fitted predictors: holdout accuracy, invariants and brute-force reference checks."""

import itertools
import math
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from starcast.jobs.training import ModelRegistry, export_trees, retrain, tune
from starcast.models import inspection
from starcast.models.boosting import RatingModel, TrainingSet
from starcast.models.linear import LinearModel
from starcast.models.splitting import TreeSettings
from starcast.operators.blending import best_blend_weight
from starcast.operators.features import FEATURES, labelled_features
from starcast.operators.ratings import project_pairs, filter_valid_ratings
from starcast.plans import inputs_sql, models, models_sql, neighborhood_sql
from starcast.plans.inputs import load_profiles
from starcast.schemas import PAIR_KEYS
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_table, read_tables, create_local_dataframe
from tests.compare import assert_same_rows, run_sql_as_pandas, run_sql

LABELLED_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in [*FEATURES, "label"])


def rmse(errors):
    return math.sqrt((errors**2).mean())


@pytest.fixture(scope="module")
def profiles(spark, medium_dir):
    return load_profiles(spark, medium_dir).stored()


@pytest.fixture(scope="module")
def training(spark, medium_dir, profiles):
    return TrainingSet.of(
        labelled_features(read_table(spark, medium_dir, "ratings"), profiles)
    )


@pytest.fixture(scope="module")
def validation(spark, medium_dir, profiles):
    return labelled_features(read_table(spark, medium_dir, "requests"), profiles)


@pytest.fixture(scope="module")
def model(training):
    return training.fit()


class TestTrees:
    def test_holdout_rmse_beats_mean_baseline_by_ten_percent(
        self, model, validation, medium_dir
    ):
        labels = run_sql_as_pandas(inputs_sql.LABELLED_REQUESTS, medium_dir).stars
        n_valid, valid_rmse = model.evaluate(validation)
        assert n_valid == len(labels)
        assert valid_rmse < 0.9 * rmse(
            labels
            - run_sql_as_pandas(inputs_sql.VALID_RATINGS, medium_dir).stars.mean()
        )

    def test_beats_mean_baseline_with_five_thousand_ratings(
        self, spark, medium_dir, profiles, validation
    ):
        sample_df = (
            filter_valid_ratings(read_table(spark, medium_dir, "ratings"))
            .orderBy(xxhash64("seq"))
            .limit(5000)
        )
        labels = run_sql_as_pandas(inputs_sql.LABELLED_REQUESTS, medium_dir).stars
        _, valid_rmse = RatingModel.fit(sample_df, profiles).evaluate(validation)
        assert valid_rmse < 0.9 * rmse(labels - sample_df.toPandas().stars.mean())

    def test_trees_split_until_no_threshold_reaches_min_gain(self, model, training):
        assert (
            sum(len(tree) > 1 for tree in model.trees) > 10
            and len(model.trees[-1]) == 1
        )
        splits = inspection.residual_splits(model, training).toPandas()
        for name, histogram in zip(FEATURES, training.tallies):
            feature_splits = splits[splits.feature == name]
            assert (
                feature_splits.n_rows.sum() == training.n_rows
                and feature_splits[
                    feature_splits.value.isin(histogram.thresholds(256))
                ].gain.max()
                < 20
            )

    def test_fit_is_independent_of_partitioning(self, model, training, validation):
        refitted = TrainingSet.fit.__wrapped__(
            replace(training, points=training.points.repartition(7))
        )
        assert refitted.trees is not model.trees
        assert_same_rows(refitted.score(validation), model.score(validation))

    def test_learns_signal_in_top_six_percent_of_fan_counts(self, spark):
        rng = np.random.default_rng(4)
        features = np.floor(rng.pareto(1.2, (20_000, 6)) * 3)
        labels = (
            3
            + 2 * (features[:, 3] > np.quantile(features[:, 3], 0.94))
            + rng.normal(0, 0.5, 20_000)
        )
        rows = np.column_stack([features, labels]).tolist()
        train_df, holdout_df = (
            create_local_dataframe(spark, split, LABELLED_FEATURES_SCHEMA)
            for split in (rows[:15_000], rows[15_000:])
        )
        _, valid_rmse = TrainingSet.of(train_df).fit().evaluate(holdout_df)
        assert valid_rmse < 0.52 < 0.9 * rmse(labels[15_000:] - labels[:15_000].mean())

    def test_exported_nodes_match_recomputed_scores_counts_and_gains(
        self, spark, medium_dir, profiles, tmp_path
    ):
        ratings = filter_valid_ratings(read_table(spark, medium_dir, "ratings")).where(
            "seq % 3 = 0"
        )
        model = RatingModel.fit(ratings, profiles)
        for _ in range(2):
            nodes = {
                (node.tree_no, node.path): node
                for node in export_trees(spark, model, str(tmp_path)).collect()
            }
        features_df = labelled_features(ratings, profiles)
        rows = (
            features_df.join(model.score(features_df).select("seq", "raw_score"), "seq")
            .toPandas()
            .assign(score=0.0)
        )
        gains = dict.fromkeys(FEATURES, 0.0)

        def verify_subtree(tree_no, path, node_rows):
            node = nodes.pop((tree_no, path))
            residuals = node_rows.label - node_rows.score
            assert node.n_rows == len(node_rows) > 0
            node_sse = ((residuals - residuals.mean()) ** 2).sum()
            if node.feature is None:
                base_score = rows.label.mean() * (tree_no == 1)
                assert node.value == pytest.approx(
                    base_score + 0.2 * (residuals.mean() - base_score), abs=1e-9
                )
                rows.loc[node_rows.index, "score"] += node.value
                return node_sse
            left_mask = (node_rows[node.feature] <= node.threshold) | (
                node_rows[node.feature].isna() & node.missing_left
            )
            children_sse = sum(
                verify_subtree(tree_no, path + branch, node_rows[mask])
                for branch, mask in zip("LR", (left_mask, ~left_mask))
            )
            assert node.value is None and 20 <= node.gain == pytest.approx(
                node_sse - children_sse
            )
            gains[node.feature] += node_sse - children_sse
            return node_sse

        assert nodes[2, ""].feature is not None
        for tree_no in range(1, 151):
            verify_subtree(tree_no, "", rows.copy())
        assert not nodes
        np.testing.assert_allclose(rows.score, rows.raw_score)
        gain_shares = dict(
            inspection.feature_importance(model, features_df)
            .select("feature", "gain_share")
            .collect()
        )
        assert gain_shares == pytest.approx(
            {name: gain / sum(gains.values()) for name, gain in gains.items()}
        )

    def test_learning_curve_ends_at_full_model_rmse(
        self, spark, medium_dir, model, training, validation, profiles
    ):
        curve = inspection.learning_curve(model, training, validation).toPandas()
        assert curve.tree_no.tolist() == list(range(1, 151))
        assert curve.depth.tolist() == [tree.depth for tree in model.ensemble.trees]
        assert (curve.train_rmse.diff().dropna() <= 1e-9).all()
        assert (
            (curve.depth + 1 <= curve.n_leaves) & (curve.n_leaves <= 2**curve.depth)
        ).all()
        train_df = labelled_features(read_table(spark, medium_dir, "ratings"), profiles)
        for df, name in ((train_df, "train"), (validation, "valid")):
            scored = model.score(df).toPandas()
            assert curve[f"n_{name}"].iloc[-1] == len(scored)
            assert curve[f"{name}_rmse"].iloc[-1] == pytest.approx(
                rmse(scored.raw_score - scored.label)
            )
        assert model.training_rmse(training) == pytest.approx(
            model.evaluate(train_df)[1]
        )

    def test_average_star_features_have_highest_importance(self, model, validation):
        importance = (
            inspection.feature_importance(model, validation)
            .toPandas()
            .set_index("feature")
        )
        rmse_increase = importance.shuffled_rmse - importance.base_rmse
        assert importance.gain_share.sum() == pytest.approx(1)
        assert importance.base_rmse.tolist() == pytest.approx(
            [model.evaluate(validation)[1]] * 6
        )
        for metric in (rmse_increase, importance.gain_share):
            assert set(metric.nlargest(2).index) == {
                "user_average_stars",
                "business_stars",
            }
        assert (rmse_increase[importance.gain_share == 0] == 0).all()

    def test_contributions_match_brute_force_shapley_values(
        self, spark, medium_dir, model, profiles
    ):
        features_df = profiles.attach(
            project_pairs(read_table(spark, medium_dir, "requests"))
        )
        explanations = (
            inspection.explain_scores(model, features_df).toPandas().set_index("seq")
        )
        contributions = explanations[[f"{name}_contribution" for name in FEATURES]]
        assert len(explanations) == features_df.count()
        np.testing.assert_allclose(
            explanations.base_value + contributions.sum(axis=1), explanations.raw_score
        )

        row = features_df.where(
            col("seq") == int((contributions.abs() > 1e-9).sum(axis=1).idxmax())
        ).first()
        subsets = [
            (
                mask,
                *(
                    row[name] if mask >> n & 1 else None
                    for n, name in enumerate(FEATURES)
                ),
                0,
            )
            for mask in range(64)
        ]
        scored_df = model.score(
            create_local_dataframe(
                spark, subsets, f"bits int, {LABELLED_FEATURES_SCHEMA}"
            )
        )
        score_by_mask = dict(scored_df.select("bits", "raw_score").collect())
        marginal_sums = np.zeros(6)
        for permutation in itertools.permutations(range(6)):
            for position, feature in enumerate(permutation):
                prefix_mask = sum(
                    1 << preceding for preceding in permutation[:position]
                )
                marginal_sums[feature] += (
                    score_by_mask[prefix_mask | 1 << feature]
                    - score_by_mask[prefix_mask]
                )
        np.testing.assert_allclose(
            contributions.loc[row.seq], marginal_sums / 720, atol=1e-12
        )

    def test_loaded_model_scores_match_fitted_model(self, spark, odd_dir):
        rows = models.score_with_saved_model(spark, odd_dir).toPandas()
        assert len(rows) == len(
            run_sql_as_pandas(inputs_sql.REQUESTS_WITH_IDS, odd_dir)
        )
        assert (rows.fitted_score == rows.raw_score).all() and (
            rows.prediction == rows.raw_score.clip(1, 5)
        ).all()

    def test_empty_training_set_predicts_neutral_rating(
        self, spark, empty_dir, odd_dir, profiles
    ):
        empty_model = RatingModel.fit(read_table(spark, empty_dir, "ratings"), profiles)
        predictions = empty_model.predict(
            read_table(spark, odd_dir, "requests"), profiles
        )
        assert {row.prediction for row in predictions.collect()} == {3.0}
        assert inspection.node_table(spark, empty_model).isEmpty()

    def test_strict_mode_raises_only_on_missing_features(
        self, spark, medium_dir, profiles
    ):
        ratings = read_table(spark, medium_dir, "ratings")
        with pytest.raises(Exception, match="Missing profile feature"):
            labelled_features(ratings, profiles, strict=True).count()
        complete_df = materialize(
            labelled_features(ratings, profiles).dropna().select(PAIR_KEYS), "complete"
        )
        assert (
            profiles.attach(complete_df, strict=True).count() == complete_df.count() > 0
        )


class TestBlend:
    def test_blends_cf_and_model_scores_for_every_request(self, spark, odd_dir):
        rows = models.predict_hybrid(spark, odd_dir).toArrow()
        expected_sql = f"""
            SELECT seq, user_id, business_id, prediction AS cf_score, source FROM ({inputs_sql.REQUESTS_WITH_IDS})
            JOIN ({neighborhood_sql.RATER_MEAN_PREDICTIONS}) USING (user_id, business_id)"""
        assert_same_rows(
            rows.drop(["model_score", "prediction"]), run_sql(expected_sql, odd_dir)
        )
        rows = rows.to_pandas()
        assert rows.model_score.between(1, 5).all()
        np.testing.assert_allclose(
            rows.prediction, 0.01 * rows.cf_score + 0.99 * rows.model_score
        )

    def test_comparison_evaluates_all_predictors_on_same_requests(
        self, spark, medium_dir
    ):
        metrics = (
            models.compare_predictors(spark, medium_dir)
            .toPandas()
            .set_index("predictor")
        )
        labelled = run_sql_as_pandas(inputs_sql.LABELLED_REQUESTS, medium_dir)
        distinct_cf, rater_cf = (
            labelled.merge(
                run_sql_as_pandas(
                    neighborhood_sql.predictions_sql(mean=mean), medium_dir
                )
            )
            for mean in ("distinct", "rater")
        )
        assert metrics.n_matched.tolist() == [len(labelled)] * 3
        assert metrics.rmse["item_cf"] == pytest.approx(
            rmse(distinct_cf.prediction - distinct_cf.stars)
        )
        assert metrics.rmse["hybrid"] <= 0.99 * metrics.rmse["model"] + 0.01 * rmse(
            rater_cf.prediction - rater_cf.stars
        )
        assert metrics.rmse["model"] < metrics.rmse["item_cf"]

    def test_learned_weight_minimizes_training_rmse(self, spark, odd_dir):
        labels = run_sql_as_pandas("SELECT seq, stars FROM requests", odd_dir)
        rows = models.learn_blend_weight(spark, odd_dir).toPandas().merge(labels)
        assert (
            rows.used_for_fit == ((rows.seq % 2 == 0) & np.isfinite(rows.stars))
        ).all()
        (alpha,), train = rows.alpha.unique(), rows[rows.used_for_fit]
        np.testing.assert_allclose(
            rows.prediction, alpha * rows.cf_score + (1 - alpha) * rows.model_score
        )
        grid_rmses = [
            rmse(a * train.cf_score + (1 - a) * train.model_score - train.stars)
            for a in np.linspace(0, 1, 201)
        ]
        assert rmse(train.prediction - train.stars) <= min(grid_rmses) + 1e-12

    @pytest.mark.parametrize(
        ("rows", "alpha"),
        [
            ([], 0.01),
            ([(4, 4, 1)], 0.01),
            ([(2, 4, 3.5)], 0.25),
            ([(2, 4, 5)], 0),
            ([(2, 4, 1)], 1),
        ],
    )
    def test_learned_weight_stays_between_0_and_1(self, spark, rows, alpha):
        assert (
            best_blend_weight(
                create_local_dataframe(
                    spark, rows, "cf_score double, model_score double, stars double"
                )
            )
            == alpha
        )


class TestChoosingAModel:
    def test_tuning_saves_model_with_lowest_error(
        self, spark, medium_dir, profiles, tmp_path
    ):
        candidates = {
            "main": TreeSettings(),
            "blind": TreeSettings(n_trees=1, max_depth=0),
        }
        result_df = tune(
            *read_tables(spark, medium_dir, "ratings", "requests"),
            profiles,
            str(tmp_path),
            candidates,
        )
        assert dict(result_df.select("setting", "is_best").collect()) == {
            "main": True,
            "blind": False,
        }
        assert RatingModel.load(spark, str(tmp_path)).settings == candidates["main"]

    def test_better_candidate_is_served_only_after_promotion_commits(
        self, spark, medium_dir, profiles, training, tmp_path, monkeypatch
    ):
        registry = ModelRegistry(spark, str(tmp_path))
        registry.promote(
            registry.register(training.fit(TreeSettings(n_trees=1, max_depth=0)), {})
        )
        inputs = [
            *read_tables(spark, medium_dir, "ratings", "rating_events", "requests"),
            profiles,
        ]
        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(ModelRegistry, "promote", lambda *_: sys.exit())
            retrain(registry, *inputs)
        assert registry.in_service() == 1

        current, candidate = retrain(registry, *inputs).collect()
        assert (
            candidate.promoted and not current.promoted and registry.in_service() == 3
        )
        assert candidate.n_train == current.n_train + len(
            run_sql_as_pandas(inputs_sql.UNIQUE_EVENTS, medium_dir)
        )
        holdout_sql = f"FROM ({inputs_sql.LABELLED_REQUESTS}) ANTI JOIN ({inputs_sql.RATINGS_WITH_EVENTS})"
        assert candidate.n_eval == len(
            run_sql_as_pandas(f"{holdout_sql} USING (user_id, business_id)", medium_dir)
        )

    def test_keeps_current_model_without_evaluation_data(self, spark, empty_dir):
        rows = models.retrain_and_promote(spark, empty_dir).collect()
        assert [tuple(row) for row in rows] == [
            ("current", 0, 0, None, True),
            ("candidate", 0, 0, None, False),
        ]


class TestLinearModel:
    def test_matches_numpy_least_squares(self, spark, odd_dir):
        train = run_sql_as_pandas(models_sql.TRAINING_FEATURES, odd_dir).query(
            "complete"
        )
        coefficients = np.linalg.lstsq(
            train[FEATURES].assign(one=1).to_numpy(float), train.label
        )[0]
        requests = run_sql_as_pandas(models_sql.SCORING_FEATURES, odd_dir).sort_values(
            "seq"
        )
        expected = np.stack(requests.features) @ coefficients[:-1] + coefficients[-1]
        rows = models.linear_rating_model(spark, odd_dir).orderBy("seq").toPandas()
        assert rows.complete.tolist() == (requests.n_imputed == 0).tolist()
        np.testing.assert_allclose(
            rows.prediction,
            np.where(rows.complete, expected, train.label.mean()).clip(1, 5),
        )

    def test_handles_constant_and_collinear_features(self, spark):
        df = create_local_dataframe(
            spark,
            [(x, 2 * x, 0.1, 0, x % 2, 7, 1 + x / 4) for x in range(9)],
            LABELLED_FEATURES_SCHEMA,
        )
        scored = LinearModel.fit(df).score(df).toPandas()
        np.testing.assert_allclose(scored.prediction, scored.label)
