"""Regression trees as arrays of nodes, and conversion to and from an MLlib model for scoring inside the JVM.

Nodes are stored in level order, so the children of the ``k``-th split (zero-based) are at ``2k + 1`` and ``2k + 2``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from starcast.functions.validity import finite_or_null
from starcast.operators.features import FEATURES
from starcast.session import run_concurrently

# A row goes left if its ``feature`` is at most ``threshold``, or is missing and ``missing_left`` is true.
# ``n_rows`` is the node's training row count. A split has a ``gain``; a leaf has a ``value`` to add to the score.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("value", "f8"),
        ("n_rows", "i8"),
        ("gain", "f8"),
    ]
)
LEAF = -1
EMPTY_LEAF = (LEAF, 0.0, False, 0.0, 0, 0.0)

Tree = np.ndarray


def is_split(nodes: Tree) -> np.ndarray:
    return nodes["feature"] != LEAF


def left_child_indices(tree: Tree) -> np.ndarray:
    """Return the index of each node's left child, or ``LEAF`` for a leaf. The right child is at the next index."""
    return np.where(is_split(tree), 2 * np.cumsum(is_split(tree)) - 1, LEAF)


def paths(tree: Tree) -> list[str]:
    """Return each node's path from the root as a string of ``L`` and ``R``."""
    node_paths = [""]
    for node_idx in np.flatnonzero(is_split(tree)):
        node_paths += [f"{node_paths[node_idx]}L", f"{node_paths[node_idx]}R"]
    return node_paths


def depth_first_ranks(tree: Tree) -> np.ndarray:
    """Return each node's rank in depth-first preorder, in which every subtree is contiguous."""
    return np.argsort(np.argsort(paths(tree))).astype(np.min_scalar_type(len(tree)))


def merge_constant_trees(trees: Sequence[Tree]) -> list[Tree]:
    """Merge all single-leaf trees into one and keep the rest. Scores are unchanged up to rounding."""
    leaf_values = [tree["value"][0] for tree in trees if len(tree) == 1]
    if len(leaf_values) < 2:
        return list(trees)
    constant_tree = np.array([EMPTY_LEAF], NODE_DTYPE)
    constant_tree["value"] = sum(leaf_values)
    return [*(tree for tree in trees if len(tree) > 1), constant_tree]


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector expected by a model saved with ``write_ensemble``.

    MLlib splits do not support missing values, so the vector holds every feature twice: imputed first with the largest
    double, then with the most negative. Each split reads the copy that routes missing values in its default direction.
    """
    imputed = (
        coalesce(finite_or_null(col(name).cast("double")), lit(fill_value))
        for fill_value in (sys.float_info.max, -sys.float_info.max)
        for name in FEATURES
    )
    return df.withColumn("features", array_to_vector(array(*imputed)))


def write_ensemble(spark: SparkSession, trees: Sequence[Tree], path: str) -> None:
    """Save the trees to a new directory that ``GBTRegressionModel.load`` can read in any Spark application."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        settings = {
            "uid": class_name,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps({**header, **settings, **extra_fields})

    nodes = np.concatenate(trees)
    indices = {
        "tree": np.repeat(np.arange(len(trees)), [len(tree) for tree in trees]),
        "place": np.concatenate([np.arange(len(tree)) for tree in trees]),
        "child": np.concatenate([left_child_indices(tree) for tree in trees]),
    }
    columns = {name: nodes[name] for name in NODE_DTYPE.names} | {
        name: values.astype(np.int32) for name, values in indices.items()
    }
    node_data = spark.createDataFrame(pa.table(columns)).selectExpr(
        "tree AS treeID",
        f"""struct(
            place AS id, value AS prediction, 0D AS impurity, array(double(n_rows), 0D, 0D) AS impurityStats,
            n_rows AS rawCount, gain, child AS leftChild, if(child = {LEAF}, child, child + 1) AS rightChild,
            struct(
                feature + if(missing_left, {len(FEATURES)}, 0) AS featureIndex,
                array(threshold) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    trees_metadata = spark.range(len(trees)).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTreeRegressionModel")).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    model_metadata = lit(
        build_metadata(
            "GBTRegressionModel", numFeatures=2 * len(FEATURES), numTrees=len(trees)
        )
    )
    run_concurrently(
        spark,
        lambda: node_data.coalesce(1).write.parquet(f"{path}/data"),
        lambda: trees_metadata.coalesce(1).write.parquet(f"{path}/treesMetadata"),
        lambda: spark.range(1)
        .select(model_metadata)
        .coalesce(1)
        .write.text(f"{path}/metadata"),
    )


def read_trees(spark: SparkSession, path: str) -> list[Tree]:
    """Load the trees from a directory written by ``write_ensemble``."""
    node_data = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            f"split.featureIndex % {len(FEATURES)} AS feature",
            "split.leftCategoriesOrThreshold[0] AS threshold",
            f"split.featureIndex >= {len(FEATURES)} AS missing_left",
            "prediction AS value",
            "rawCount AS n_rows",
            "gain",
        )
    )
    table = node_data.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = np.asarray(
        np.rec.fromarrays(
            [table[name].to_numpy() for name in NODE_DTYPE.names], NODE_DTYPE
        )
    )
    return np.split(nodes, np.flatnonzero(table["id"].to_numpy() == 0)[1:])
