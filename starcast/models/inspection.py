"""Tree model diagnostics: node tables, learning curves, residuals, feature importances and Shapley values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    bit_count,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    getbit,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numbers import rmse, total
from starcast.models.boosting import RatingModel, TrainingSet, distinct_points
from starcast.models.trees import LEAF, is_split, paths, with_feature_vector
from starcast.operators.features import FEATURES, unpivot_features
from starcast.operators.reports import report
from starcast.operators.skew import lookup, numbered, running_totals, union_all
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

_NODES_SCHEMA = (
    "tree_no int, path string, feature string, threshold double, missing_left boolean, "
    "value double, n_rows bigint, gain double"
)
_LEARNING_CURVE_SCHEMA = (
    "tree_no int, n_train bigint, n_valid bigint, depth int, n_leaves bigint, "
    "train_rmse double, valid_rmse double"
)

# Below this fraction of the initial squared error, computing the error by subtraction loses too much precision.
_MIN_ERROR_FRACTION = 1e-4


class TreeNode(NamedTuple):
    """A split or leaf node, where ``path`` is the sequence of ``L`` and ``R`` branches from the root.

    A row goes left if its ``feature`` is at most ``threshold``, or is null and ``missing_left`` is true.
    Its unclamped score is the sum of ``value`` over the leaves it reaches. ``n_rows`` is the number of training
    rows at the node, and ``gain`` is the split's reduction in their sum of squared residuals.
    """

    tree_no: int
    path: str
    feature: str | None
    threshold: float | None
    missing_left: bool | None
    value: float | None
    n_rows: int
    gain: float | None


def tree_nodes(model: RatingModel) -> Iterator[TreeNode]:
    """Yield every node of the model, or nothing if its training set was empty."""
    for tree_no, tree in enumerate(model.trees if model.n_train else (), start=1):
        for path, (feature, threshold, missing_left, value, n_rows, gain) in zip(
            paths(tree), tree.tolist()
        ):
            if feature == LEAF:
                yield TreeNode(tree_no, path, None, None, None, value, n_rows, None)
            else:
                yield TreeNode(
                    tree_no,
                    path,
                    FEATURES[feature],
                    threshold,
                    missing_left,
                    None,
                    n_rows,
                    gain,
                )


def node_table(spark: SparkSession, model: RatingModel) -> DataFrame:
    """Return ``tree_nodes`` as a DataFrame, so the model can be audited and applied without MLlib."""
    return create_local_dataframe(spark, tree_nodes(model), _NODES_SCHEMA)


def gain_importances(model: RatingModel) -> dict[str, float]:
    """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
    splits = np.concatenate([tree[is_split(tree)] for tree in model.trees])
    gains = np.bincount(splits["feature"], splits["gain"], len(FEATURES))
    return dict(zip(FEATURES, (gains / (gains.sum() or 1.0)).tolist()))


def learning_curve(
    model: RatingModel, training: TrainingSet, validation: DataFrame
) -> DataFrame:
    """Return the tree depth, leaf count and unclamped training and validation RMSE for each boosting iteration."""
    spark = validation.sparkSession
    ensemble = model.ensemble
    (n_train, train_errors), (n_valid, valid_errors) = run_concurrently(
        spark,
        lambda: _training_curve(model, training),
        lambda: _staged_rmse(
            ensemble, materialize(distinct_points(validation), "points")
        ),
    )
    shapes = ((len(paths(tree)[-1]), (len(tree) + 1) // 2) for tree in model.trees)
    stages = enumerate(zip(shapes, train_errors, valid_errors, strict=True), start=1)
    rows = [
        (tree_no, n_train, n_valid, *shape, *errors)
        for tree_no, (shape, *errors) in stages
    ]
    return create_local_dataframe(spark, rows, _LEARNING_CURVE_SCHEMA)


def _training_curve(
    model: RatingModel, training: TrainingSet
) -> tuple[int, list[float | None]]:
    """Compute ``_staged_rmse`` for the training points, in closed form where possible if the model was fitted on them.

    A leaf shifts its rows' scores by ``step``, the learning rate times their mean residual. This reduces their sum
    of squared errors (SSE) by exactly ``n_rows * step ** 2 * (2 / rate - 1)``, so no scoring pass is needed.
    """
    rate = model.settings.learning_rate
    if model.fitted_on is training and training.n_rows and rate:
        squared_error = col("weight") * (
            (col("label") - training.mean_label) ** 2 + col("variance")
        )
        (initial_sse,) = training.points.agg(F.sum(squared_error)).first()
        leaves = [tree[~is_split(tree)] for tree in model.trees]
        leaves[0]["value"] -= training.mean_label
        sse = initial_sse - (2 / rate - 1) * np.cumsum(
            [nodes["n_rows"] @ nodes["value"] ** 2 for nodes in leaves]
        )
        if sse.min() > initial_sse * _MIN_ERROR_FRACTION:
            return training.n_rows, np.sqrt(sse / training.n_rows).tolist()
    return _staged_rmse(model.ensemble, training.points)


def _staged_rmse(
    ensemble: GBTRegressionModel, points: DataFrame
) -> tuple[int, list[float | None]]:
    """Return the points' original row count and the RMSE after each tree, including within-point label variance."""
    n_rows, within_sse = points.agg(
        total(col("weight")), F.sum(col("weight") * col("variance"))
    ).first()
    if not n_rows:
        return 0, [None] * ensemble.getNumTrees
    staged_mse = ensemble.evaluateEachIteration(with_feature_vector(points), "squared")
    return n_rows, [math.sqrt(mse + within_sse / n_rows) for mse in staged_mse]


def residual_splits(model: RatingModel, training: TrainingSet) -> DataFrame:
    """Summarize the training residuals with one row per feature value, including null.

    ``mean_stars`` and the unclamped ``mean_score`` average over the value's ``n_rows``. ``gain`` is the gain of one
    more split of all training rows at that value, with nulls on the better side. ``value_no`` is the value's 1-based
    rank within its feature, or 0 for null. Split sums use running totals, so no task processes an entire feature.
    """
    scored = model.score(training.points.withColumn("point", struct(FEATURES))).select(
        "*", "point.*"
    )
    sums = [
        "sum(weight) AS n_rows",
        "sum(weight * label) AS stars",
        "sum(weight * raw_score) AS scores",
    ]
    stats = (
        unpivot_features(scored, "weight", "label", "raw_score")
        .groupBy("feature", "value")
        .agg(*map(expr, sums))
    )
    stats = materialize(stats, "values")
    (mean_residual,) = stats.agg(
        F.sum(expr("stars - scores")) / F.sum("n_rows")
    ).first()
    stats = stats.withColumn(
        "excess", expr("stars - scores") - col("n_rows") * mean_residual
    )

    nulls = stats.filter("value IS NULL")
    non_nulls = stats.filter("value IS NOT NULL")
    prefix_sums = {
        "n_values_below": lit(1),
        "n_below": col("n_rows"),
        "excess_below": col("excess"),
    }
    # Safe to broadcast: there is at most one row per feature.
    null_stats = broadcast(
        nulls.selectExpr("feature", "n_rows AS n_null", "excess AS null_excess")
    )
    cumulative = running_totals(non_nulls, ["feature"], ["value"], prefix_sums).join(
        null_stats, "feature", "left"
    )

    def gain(n_left: Column, left_sum: Column) -> Column:
        return try_divide(left_sum * left_sum, n_left * (1 - n_left / training.n_rows))

    n_left = expr("n_below + n_rows")
    left_sum = expr("excess_below + excess")
    best_gain = greatest(
        lit(0.0),
        gain(n_left, left_sum),
        gain(n_left + col("n_null"), left_sum + col("null_excess")),
    )
    return union_all([cumulative.withColumn("gain", best_gain), nulls]).selectExpr(
        "feature",
        "zeroifnull(n_values_below + 1) AS value_no",
        "value.rough AS value",
        "n_rows",
        "stars / n_rows AS mean_stars",
        "scores / n_rows AS mean_score",
        "gain",
    )


def feature_importance(
    model: RatingModel, validation: DataFrame, seed: int = 42
) -> DataFrame:
    """Compute each feature's gain importance and permutation importance (the RMSE after permuting only that feature).

    Rows must have a unique ``seq``. They are ordered by hash, and each takes its value from the next row, wrapping
    around at the end. This circular shift gives a random permutation with a single join for all features. A row is
    rescored only for features that the trees split on and whose value the permutation changed.
    """
    gains = gain_importances(model)
    rows = validation.select("seq", *FEATURES, "label")
    indexed, n_rows = numbered(rows, "place", [xxhash64("seq", lit(seed))])
    donors = indexed.select(
        pmod(col("place") - 1, max(n_rows, 1)).alias("place"),
        struct(FEATURES).alias("donor"),
    )
    # Sort by the two most important features: scoring is faster when adjacent rows take the same branches.
    paired = indexed.join(donors, "place").sortWithinPartitions(
        *sorted(FEATURES, key=gains.get, reverse=True)[:2]
    )
    shuffled = col("shuffled")
    donor = col("donor")
    needs_rescore = {
        name: lit(gains[name] != 0) & ~donor[name].eqNullSafe(col(name))
        for name in FEATURES
    }
    changed = array_compact(
        array(*(when(needs_rescore[name], name) for name in FEATURES))
    )
    trials = paired.withColumn("changed", changed).withColumn(
        "shuffled", explode(array_prepend("changed", "none"))
    )
    permuted_cols = {
        name: when(shuffled == name, donor[name]).otherwise(col(name))
        for name in FEATURES
    }

    def trial_rmse(name: str) -> Column:
        trial = when(array_contains("changed", name), name).otherwise("none")
        return rmse(when(shuffled == trial, col("model_score") - col("label")))

    report_rows = (
        {
            "feature": name,
            "n_valid": count_if(shuffled == "none"),
            "gain_share": gain_share,
            "base_rmse": trial_rmse("none"),
            "shuffled_rmse": trial_rmse(name),
        }
        for name, gain_share in gains.items()
    )
    return report(model.score(trials.withColumns(permuted_cols)), report_rows)


def explain_scores(model: RatingModel, features_df: DataFrame) -> DataFrame:
    """Decompose each row's ``raw_score`` into a ``base_value`` and one ``<feature>_contribution`` per feature.

    The base value is the score of a pair with no profiles, i.e. with all features
    missing. The contributions are the exact Shapley values against that baseline (Sundararajan and
    Najmi, 2020): they sum to ``raw_score - base_value``, and missing features contribute zero.
    They are computed once per distinct combination of feature values by scoring every feature subset.
    """
    rows = materialize(
        features_df.withColumn("point", struct(FEATURES)).drop(*FEATURES), "featured"
    )
    subset = col("subset")
    raw_score = col("raw_score")
    full_mask = 2 ** len(FEATURES) - 1
    in_subset = {
        name: getbit(subset, lit(index)) == 1 for index, name in enumerate(FEATURES)
    }

    points = (
        rows.select("point")
        .distinct()
        .repartition(features_df.sparkSession.sparkContext.defaultParallelism)
    )
    masked = points.withColumn(
        "subset", explode(sequence(lit(0), lit(full_mask)))
    ).withColumns(
        {name: when(in_subset[name], col("point")[name]) for name in FEATURES}
    )
    contributions = (
        model.score(masked)
        .groupBy("point")
        .agg(
            F.max(when(subset == full_mask, raw_score)).alias("raw_score"),
            F.max(when(subset == 0, raw_score)).alias("base_value"),
            *(
                F.sum(raw_score * _shapley_factor(subset, in_subset[name])).alias(
                    f"{name}_contribution"
                )
                for name in FEATURES
            ),
        )
    )
    return lookup(rows, contributions, "point").drop("point")


def _shapley_factor(subset: Column, has_feature: Column) -> Column:
    """Return the signed weight of a subset's score in one feature's Shapley value. ``subset`` is a feature bitmask.

    The magnitude is the probability that exactly the subset's other members precede the feature in a random
    permutation. The sign is positive if the feature is in the subset and negative otherwise.
    """
    n_features = len(FEATURES)
    subset_size = bit_count(subset)
    weights = lit(
        [
            1 / (n_features * math.comb(n_features - 1, n_before))
            for n_before in range(n_features)
        ]
    )
    return when(has_feature, get(weights, subset_size - 1)).otherwise(
        -get(weights, subset_size)
    )
