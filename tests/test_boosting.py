"""The distributed fit against plain boosting on rows in memory, and what the fitted trees must achieve."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel

from starcast.jobs.training import tune
from starcast.models import boosting, hybrid, inspection, tree_growth
from starcast.models.binning import ValueTally
from starcast.models.boosting import RatingModel, TrainingSet
from starcast.models.splitting import (
    Growth,
    Points,
    TreeSettings,
    find_leaves,
    build_histogram,
)
from starcast.models.tree_growth import GrowthLimits
from starcast.models.trees import is_split, with_feature_vector
from starcast.operators.features import FEATURES, Profiles, labelled_features
from starcast.schemas import BUSINESS_PROFILES_SCHEMA, USER_PROFILES_SCHEMA
from starcast.sources.tables import create_local_dataframe
from tests.helpers import rows_to_dict, create_numbered_df, get_physical_plan
from tests.test_executor_loss import losing_shuffle_output

FEW_TREES = TreeSettings(n_trees=3, learning_rate=0.5, max_depth=4, min_split_gain=8)


def create_labelled_df(spark, features, labels):
    rows = [
        [None if math.isnan(value) else value for value in row]
        for row in np.column_stack([features, labels])
    ]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    )


def sum_squared_deviations(residuals):
    return ((residuals - residuals.mean()) ** 2).sum() if len(residuals) else 0.0


def enumerate_splits(features, residuals):
    """The gain, the rule and the rows on the left of every split at a value that occurs."""
    for name, values in zip(FEATURES, features.T):
        is_missing = np.isnan(values)
        for threshold in np.unique(values[~is_missing]):
            for missing_left in (
                (False, True)
                if is_missing.any()
                else (np.mean(values <= threshold) >= 0.5,)
            ):
                left = (values <= threshold) | (is_missing & missing_left)
                gain = (
                    sum_squared_deviations(residuals)
                    - sum_squared_deviations(residuals[left])
                    - sum_squared_deviations(residuals[~left])
                )
                yield gain, (name, threshold, missing_left), left


def fit_reference_boosting(features, labels, settings):
    """The nodes by tree and path, and the rows' scores."""
    nodes = {}
    scores = np.full(len(labels), labels.mean())

    def grow(number, path, rows):
        residuals = labels[rows] - scores[rows]
        gain, rule, left = max(
            enumerate_splits(features[rows], residuals),
            key=lambda split: round(split[0], 7),
        )
        if gain >= settings.min_split_gain and len(path) < settings.max_depth:
            nodes[number, path] = (*rule, None, len(rows), gain)
            grow(number, f"{path}L", rows[left])
            grow(number, f"{path}R", rows[~left])
        else:
            step = settings.learning_rate * residuals.mean()
            nodes[number, path] = (
                None,
                None,
                None,
                step + labels.mean() * (number == 1),
                len(rows),
                None,
            )
            scores[rows] += step

    for number in range(1, settings.n_trees + 1):
        grow(number, "", np.arange(len(labels)))
    return nodes, scores


def assert_matches_reference_boosting(spark, model, features, labels):
    nodes, scores = fit_reference_boosting(features, labels, model.settings)
    assert {node[:2]: node[2:] for node in inspection.tree_nodes(model)} == {
        place: pytest.approx(node, abs=1e-9) for place, node in nodes.items()
    }
    scored = model.score(create_labelled_df(spark, features, labels))
    np.testing.assert_allclose(scored.toPandas().raw_score, scores, atol=1e-12)


@pytest.fixture(scope="module")
def sample():
    """Repeated rows, an interaction, a feature whose absence matters, a constant one and one that is never there."""
    draw = np.random.default_rng(3)
    features = draw.integers(0, [4, 30, 2, 1, 4, 1], (1500, 6)).astype(float)
    labels = (
        features[:, 1] / 20
        + features[:, 4] * features[:, 0] / 4
        + draw.normal(0, 0.6, 1500)
    )
    features[draw.random((1500, 6)) < [0.1, 0.05, 0.2, 1, 0, 0]] = np.nan
    return features, labels + np.isnan(features[:, 2])


@pytest.fixture(scope="module")
def training(spark, sample):
    return TrainingSet.of(create_labelled_df(spark, *sample))


@pytest.fixture(scope="module")
def model(training):
    return training.fit(FEW_TREES)


def test_every_split_and_leaf_is_that_of_plain_boosting(
    spark, sample, training, monkeypatch
):
    passes, extend = [], tree_growth._Residuals.extend
    monkeypatch.setattr(
        tree_growth._Residuals, "extend", lambda *given: passes.append(extend(*given))
    )
    fitted = training.fit(TreeSettings(n_trees=40, learning_rate=0.3))
    assert training.n_points < training.n_rows == 1500
    assert_matches_reference_boosting(spark, fitted, *sample)
    assert 4 < len(passes) == sum(len(tree) > 1 for tree in fitted.trees) < 40


@pytest.mark.parametrize(
    "gathered_points", [0, 250], ids=["only large nodes", "large and small nodes"]
)
def test_large_nodes_give_the_same_trees_while_shuffle_output_is_lost(
    spark, sample, training, gathered_points
):
    limits = GrowthLimits(
        most_task_points=500, gathered_points=gathered_points, replayed_points=0
    )
    with losing_shuffle_output(spark, every_seconds=0.9, times=8):
        fitted = training.fit(replace(FEW_TREES, max_bins=30), limits)
    assert_matches_reference_boosting(spark, fitted, *sample)


def test_lost_cached_points_are_read_again(spark, sample, training, monkeypatch):
    extend = tree_growth._Residuals.extend
    monkeypatch.setattr(
        tree_growth._Residuals,
        "extend",
        lambda *given: spark.catalog.clearCache() or extend(*given),
    )
    fitted = training.fit(
        replace(FEW_TREES, n_trees=2), GrowthLimits(replayed_points=0)
    )
    assert_matches_reference_boosting(spark, fitted, *sample)


def test_large_nodes_count_one_of_two_siblings_and_points_move_once_a_tree(
    spark, sample, training, monkeypatch
):
    calls = {"_histograms": [], "_subtrees": [], "_store": []}
    for name, seen in calls.items():
        step = getattr(tree_growth._Residuals, name)
        monkeypatch.setattr(
            tree_growth._Residuals,
            name,
            lambda *given, s=step, c=seen: c.append(given) or s(*given),
        )
    fitted = training.fit(
        FEW_TREES,
        GrowthLimits(most_task_points=500, gathered_points=150, replayed_points=0),
    )
    assert_matches_reference_boosting(spark, fitted, *sample)
    assert len(calls["_histograms"]) > 1 + FEW_TREES.n_trees
    assert all(
        len({path[:-1] for path in paths}) == len(paths)
        for *_, paths in calls["_histograms"]
    )
    assert (len(calls["_subtrees"]), len(calls["_store"])) == (FEW_TREES.n_trees, 1)


def test_rewritten_residuals_and_histograms_added_up_in_tasks_give_the_same_trees(
    spark, sample, training, monkeypatch
):
    monkeypatch.setattr(tree_growth, "_COLLECTED_HISTOGRAMS", 1)
    limits = GrowthLimits(
        most_task_points=500, gathered_points=250, replayed_points=0, unwritten_steps=1
    )
    assert_matches_reference_boosting(
        spark, training.fit(replace(FEW_TREES, n_trees=5), limits), *sample
    )


def test_many_points_reach_by_masks_the_leaves_that_they_were_grown_into():
    draw = np.random.default_rng(7)
    bins = draw.integers(0, 40, (len(FEATURES), 60_000)).astype(np.uint16)
    residuals = (
        bins[0] / 10
        + (bins[1] == 0) * 2
        + np.sin(bins[2] / 5)
        + draw.normal(0, 0.5, 60_000)
    )
    growth = Growth(TreeSettings())
    growth.finish("", Points(bins, np.ones(60_000, np.uint8), residuals))
    tree = growth.tree()
    places = find_leaves(growth.tree(), bins)
    leaves = ~is_split(tree)
    assert leaves.sum() > 50
    np.testing.assert_equal(np.bincount(places)[leaves], tree["n_rows"][leaves])
    np.testing.assert_allclose(
        0.2 * np.bincount(places, residuals)[leaves],
        (tree["value"] * tree["n_rows"])[leaves],
    )


@pytest.mark.parametrize(("n_each", "n_nodes"), [(2, 1), (3, 3)])
def test_only_the_summed_gain_decides_however_few_the_rows(spark, n_each, n_nodes):
    features = np.repeat([[0.0] * 6, [1.0] * 6], n_each, axis=0)
    labels = np.repeat([1.0, 5.0], n_each)
    fitted = TrainingSet.of(create_labelled_df(spark, features, labels)).fit()
    assert [len(tree) for tree in fitted.trees] == [n_nodes] + [1] * 149
    assert_matches_reference_boosting(spark, fitted, features, labels)


def test_rows_without_any_feature_get_their_mean(spark):
    rows = create_labelled_df(
        spark, np.full((40, 6), np.nan), np.repeat([1.0, 4.0], 20)
    )
    assert TrainingSet.of(rows).fit().evaluate(rows) == (40, pytest.approx(1.5))


def test_a_model_too_large_to_send_around_is_refused(training):
    with pytest.raises(ValueError, match="raise min_split_gain"):
        training.fit(FEW_TREES, GrowthLimits(max_nodes=4))


def test_thresholds_resolve_both_the_bulk_and_a_long_tail():
    values = np.arange(5000.0)
    thresholds = ValueTally(values, 1 + 10**9 // (1 + values) ** 3).thresholds(256)
    assert len(thresholds) <= 256 and thresholds[-1] == 4999
    assert thresholds[:4].tolist() == [0, 1, 2, 3] and np.diff(thresholds).max() <= 40


def test_scoring_needs_no_python_and_the_saved_trees_are_an_mllib_model(
    spark, sample, model, tmp_path
):
    rows = create_labelled_df(spark, *sample).repartition(2)
    assert not any(
        word in get_physical_plan(model.score(rows))
        for word in ("Python", "InArrow", "InPandas")
    )
    model.save(str(tmp_path))
    np.testing.assert_equal(RatingModel.load(spark, str(tmp_path)).trees, model.trees)
    plain = (
        GBTRegressionModel.load(str(tmp_path / "trees"))
        .transform(with_feature_vector(rows))
        .drop("features")
    )
    assert model.score(plain).where("prediction != raw_score").isEmpty()


def test_residual_splits_are_those_of_the_rows(sample, training, model):
    (features, labels), (_, scores) = sample, fit_reference_boosting(*sample, FEW_TREES)
    gains = pd.DataFrame(
        [
            (*rule[:2], gain)
            for gain, rule, _ in enumerate_splits(features, labels - scores)
        ]
    )
    gains = gains.groupby([0, 1])[2].max()
    expected = {}
    for name, values in zip(FEATURES, features.T):
        for number, value in enumerate([None, *np.unique(values[~np.isnan(values)])]):
            if (own := values == value if number else np.isnan(values)).any():
                line = (
                    value,
                    own.sum(),
                    labels[own].mean(),
                    scores[own].mean(),
                    gains[name, value] if number else None,
                )
                expected[name, number] = pytest.approx(line, abs=1e-8)
    table = inspection.residual_splits(model, training)
    assert [kind for _, kind in table.dtypes] == [
        "string",
        "bigint",
        "double",
        "bigint",
        *["double"] * 3,
    ]
    assert rows_to_dict(table) == expected


def test_a_signal_in_the_top_two_percent_of_fans_reaches_model_and_blend(spark):
    draw = np.random.default_rng(5)
    fans = np.floor(draw.pareto(1.2, 7000) * 30).astype(int)
    stars = np.where(fans > np.quantile(fans, 0.98), 1, 4.5) + draw.normal(0, 0.4, 7000)
    rows = [(f"u{n}", f"b{n % 40}", value) for n, value in enumerate(stars)]
    ratings = create_numbered_df(spark, rows[:5000])
    requests = create_numbered_df(spark, rows[5000:])
    users = create_numbered_df(
        spark,
        [(f"u{n}", n % 9, 3.0, n % 7, count) for n, count in enumerate(fans)],
        USER_PROFILES_SCHEMA,
    )
    profiles = Profiles.current(
        users, create_numbered_df(spark, [], BUSINESS_PROFILES_SCHEMA)
    )

    errors = dict(
        hybrid.compare_predictors(ratings, requests, profiles)
        .select("predictor", "rmse")
        .collect()
    )
    assert max(errors["model"], errors["hybrid"]) < 0.7 * np.sqrt(
        np.mean((stars[5000:] - stars[:5000].mean()) ** 2)
    )
    blended = hybrid.predict_hybrid(ratings, requests, profiles).toPandas()
    assert np.sqrt(
        np.mean((blended.model_score - blended.stars) ** 2)
    ) == pytest.approx(errors["model"])
    np.testing.assert_allclose(
        blended.prediction, 0.01 * blended.cf_score + 0.99 * blended.model_score
    )


def test_nodes_within_a_task_s_share_of_the_points_take_no_pass_of_their_own(
    spark, monkeypatch
):
    features = (
        f"double(pmod(xxhash64(id, {number}), 200)) AS {name}"
        for number, name in enumerate(FEATURES)
    )
    label = f"{FEATURES[0]} / 50 + sin({FEATURES[1]} / 30) AS label"
    training = TrainingSet.of(
        spark.range(600_000).selectExpr(*features).selectExpr("*", label)
    )
    by_histograms = training.fit(FEW_TREES, GrowthLimits(gathered_points=100_000))
    passes, extend = [], tree_growth._Residuals.extend
    monkeypatch.setattr(
        tree_growth._Residuals, "extend", lambda *given: passes.append(extend(*given))
    )
    fitted = training.fit(FEW_TREES, GrowthLimits(fewest_task_points=600_000))
    assert len(passes) == FEW_TREES.n_trees
    assert list(inspection.tree_nodes(fitted)) == list(
        map(pytest.approx, inspection.tree_nodes(by_histograms))
    )


def test_gathered_nodes_are_dealt_evenly():
    sizes = {"LL": 100, "LRL": 20, "LRR": 30, "RL": 25, "RR": 25}
    slots = tree_growth._assign_nodes_to_tasks(sizes, 2)
    assert [
        sum(size for path, size in sizes.items() if slots[path] == slot)
        for slot in range(2)
    ] == [100, 100]


def test_gathered_points_are_dropped_from_disk_after_each_tree(training, monkeypatch):
    dropped, drop = [], RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD, "cleanShuffleDependencies", lambda *given: dropped.append(drop(*given))
    )
    fitted = training.fit(replace(FEW_TREES, n_trees=4))
    assert len(dropped) == sum(len(tree) > 1 for tree in fitted.trees) > 1


@pytest.mark.parametrize("heaviest", [3, 2**18])
def test_a_large_node_is_counted_exactly_and_in_little_memory(heaviest):
    draw = np.random.default_rng(11)
    n_points = 500_000
    bins = draw.integers(
        0, [[1], [2], [9], [50], [257], [257]], (len(FEATURES), n_points)
    ).astype(np.uint16)
    points = Points(
        bins, draw.integers(1, heaviest, n_points), draw.normal(size=n_points)
    )
    tracemalloc.start()
    counts, weights, residuals = build_histogram(points, TreeSettings())
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(counts, [np.bincount(own, None, 257) for own in bins])
    np.testing.assert_array_equal(
        weights, [np.bincount(own, points.weight, 257) for own in bins]
    )
    np.testing.assert_allclose(
        residuals, [np.bincount(own, points.residual, 257) for own in bins], atol=1e-9
    )
    assert peak < 2_000_000


def test_points_are_counted_exactly_however_heavy():
    points = Points(
        np.ones((len(FEATURES), 20_001), np.uint16),
        np.full(20_001, 2**30),
        np.zeros(20_001),
    )
    assert build_histogram(points, TreeSettings())[:, 0, 1].tolist() == [
        20_001,
        20_001 * 2**30,
        0,
    ]


def test_tuning_bins_once_and_scores_all_candidates_together(
    spark, tmp_path, monkeypatch
):
    rows = [(f"u{n % 20}", f"b{n}", 1.0 + n % 20 // 6 + n % 3 / 2) for n in range(300)]
    ratings = create_numbered_df(spark, rows[:200])
    requests = create_numbered_df(spark, rows[200:])
    users = create_numbered_df(
        spark, [(f"u{n}", n, 3.0, 0, 0) for n in range(20)], USER_PROFILES_SCHEMA
    )
    profiles = Profiles.current(
        users, create_numbered_df(spark, [], BUSINESS_PROFILES_SCHEMA)
    )
    candidates = {"longer": FEW_TREES, "one": replace(FEW_TREES, n_trees=1)}
    calls = []
    for name in ("binned_points", "with_feature_vector"):
        step = getattr(boosting, name)
        monkeypatch.setattr(
            boosting, name, lambda *given, s=step: calls.append(s.__name__) or s(*given)
        )
    table = tune(
        ratings, requests, profiles, str(tmp_path / "model"), candidates
    ).collect()
    assert calls == ["binned_points", "with_feature_vector", "with_feature_vector"]
    assert [(line.setting, line.is_best) for line in table] == [
        ("longer", True),
        ("one", False),
    ]
    for line in table:
        alone = RatingModel.fit(ratings, profiles, candidates[line.setting])
        assert (line.n_train, line.train_rmse) == pytest.approx(
            alone.evaluate(labelled_features(ratings, profiles))
        )
        assert (line.n_valid, line.valid_rmse) == pytest.approx(
            alone.evaluate(labelled_features(requests, profiles))
        )


def test_lopsided_splits_do_not_copy_the_points_that_stay_together(monkeypatch):
    bins = np.ones((len(FEATURES), 10_000), np.uint16)
    for feature, own in enumerate(bins):
        own[100 * feature : 100 * (feature + 1)] = 2
    copied, take = [], Points.take
    monkeypatch.setattr(
        Points,
        "take",
        lambda points, rows: copied.append(len(rows)) or take(points, rows),
    )
    growth = Growth(TreeSettings())
    growth.finish("", Points(bins, np.ones(10_000, np.uint8), 2.0 * bins.max(axis=0)))
    tree = growth.tree()
    assert sorted(tree["n_rows"][~is_split(tree)]) == [100] * 6 + [9400]
    assert sum(copied) == 600


def test_importance_scores_a_row_again_only_where_its_score_can_change(
    spark, sample, model, monkeypatch
):
    rows = create_labelled_df(spark, *sample).selectExpr(
        "*", "monotonically_increasing_id() AS seq"
    )
    ring = (
        rows.selectExpr("*", "xxhash64(seq, 42) AS place").orderBy("place").toPandas()
    )
    scored, score = [], RatingModel.score
    monkeypatch.setattr(
        RatingModel,
        "score",
        lambda own, trials: scored.append(trials) or score(own, trials),
    )
    table = inspection.feature_importance(model, rows).collect()
    assert scored[0].count() < 5 * len(ring)
    for line in table:
        permuted = ring[FEATURES].assign(
            **{line.feature: np.roll(ring[line.feature], -1)}
        )
        expected = model.evaluate(create_labelled_df(spark, permuted, ring.label))
        assert (line.n_valid, line.shuffled_rmse) == pytest.approx(expected, abs=1e-12)


def test_cached_points_are_dealt_anew_by_leaf():
    bins = np.tile(np.array([1, 2], np.uint16), (len(FEATURES), 100))
    points = Points(bins, np.ones(200, np.uint8), 3.0 * bins[0])
    growth = Growth(TreeSettings())
    growth.finish("", points)
    arranged = tree_growth._regroup_by_leaf([points, points], growth.tree())
    assert [(own.bins[0].tolist(), own.residual.sum()) for own in arranged] == [
        ([1] * 200, 600),
        ([2] * 200, 1200),
    ]


def test_many_sets_of_points_in_a_task_give_the_same_trees(
    spark, sample, training, configured
):
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        fitted = training.fit(
            FEW_TREES, GrowthLimits(gathered_points=200, replayed_points=0)
        )
    assert_matches_reference_boosting(spark, fitted, *sample)


def test_the_training_curve_is_exact_without_scoring_the_training_points(
    spark, sample, training, monkeypatch
):
    fitted = training.fit(replace(FEW_TREES, learning_rate=0.4))
    rows = create_labelled_df(spark, *sample)
    scored, staged = [], inspection._staged_rmse
    monkeypatch.setattr(
        inspection,
        "_staged_rmse",
        lambda *given: scored.append(given) or staged(*given),
    )
    curve = inspection.learning_curve(fitted, training, rows).toPandas()
    assert len(scored) == 1 and curve.n_train.tolist() == [1500] * 3
    np.testing.assert_allclose(curve.train_rmse, curve.valid_rmse, rtol=1e-12)


def test_the_training_curve_keeps_its_digits_when_almost_no_error_is_left(spark):
    rows = create_labelled_df(
        spark, np.repeat([[0.0] * 6, [1.0] * 6], 2, axis=0), [1.0, 2.0, 1e9, 1e9 + 1]
    )
    training = TrainingSet.of(rows)
    curve = inspection.learning_curve(
        training.fit(TreeSettings(n_trees=1, learning_rate=1)), training, rows
    )
    assert curve.first().train_rmse == pytest.approx(0.5)


def test_scoring_walks_only_the_trees_that_split(spark, sample, model):
    leaf = model.trees[-1][-1:]
    padded = RatingModel(spark, model.settings, [leaf, *model.trees, *[leaf] * 20])
    rows = create_labelled_df(spark, *sample)
    assert (padded.scorer.getNumTrees, padded.ensemble.getNumTrees) == (4, 24)
    whole = padded.ensemble.transform(with_feature_vector(rows)).select("raw_score")
    np.testing.assert_allclose(
        padded.score(rows).toPandas().raw_score, whole.toPandas().raw_score, atol=1e-12
    )


def test_a_task_counts_a_node_without_holding_its_points():
    def packet():
        return "L", Points(
            np.ones((len(FEATURES), 20_000), np.uint16),
            np.ones(20_000, np.uint8),
            np.full(20_000, 0.5),
        )

    tracemalloc.start()
    sums = dict(
        tree_growth._sum_histograms((packet() for _ in range(50)), TreeSettings())
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sums["L"][:, 0, 1].tolist() == [1_000_000, 1_000_000, 500_000]
    assert peak < 3_000_000
