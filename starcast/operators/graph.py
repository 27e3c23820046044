"""Connected components of the graph of businesses linked by common raters."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from starcast.functions.numbers import total
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.skew import lookup
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.session import ship_package
from starcast.sources.scratch import IterationCheckpoint, materialize
from starcast.sources.tables import create_local_dataframe


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each rated business with its component's smallest id, business count and user count.

    Each of a user's businesses gets an edge to the most rated one among them, the user's anchor. This
    gives the same components as connecting all pairs would, with at most one edge per rating.
    """
    rated_pairs = filter_valid_ratings(ratings).select(PAIR_KEYS)
    nodes = (
        rated_pairs.groupBy(BUSINESS)
        .count()
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(nodes, "nodes")
    user_nodes = rated_pairs.join(nodes, BUSINESS)
    anchors = materialize(
        user_nodes.groupBy(USER).agg(max_by("node", "count").alias("other")), "anchors"
    )
    labels = connected_components(
        user_nodes.join(anchors, USER).select("node", "other")
    )

    users_per_anchor = anchors.groupBy(col("other").alias("node")).agg(
        count("*").alias("users")
    )
    members = nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    members = materialize(
        members.join(users_per_anchor, "node", "left").select(
            BUSINESS, "label", "users"
        ),
        "members",
    )
    components = members.groupBy("label").agg(
        F.min(BUSINESS).alias("component_id"),
        count("*").alias("n_businesses"),
        total(col("users")).alias("n_users"),
    )
    return lookup(members, components, "label").select(
        BUSINESS, "component_id", "n_businesses", "n_users"
    )


class UnionFind:
    """Task-local disjoint sets of the integers below ``size``. ``leaders`` maps each to its set's smallest member."""

    def __init__(self, size: int):
        self.leaders = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each ``left[i]`` and ``right[i]``."""
        while (is_disjoint := self.leaders[left] != self.leaders[right]).any():
            left = self.leaders[left[is_disjoint]]
            right = self.leaders[right[is_disjoint]]
            # Attach each edge's larger root to its smaller root, then apply full path compression.
            np.minimum.at(
                self.leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while (self.leaders != (grandparents := self.leaders[self.leaders])).any():
                self.leaders = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node, label`` rows for integer ``node, other`` edges. An omitted node is its own label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration draws a new random order and
    merges every node into the first node it is known to be connected to. A constant fraction of the nodes is
    removed each time regardless of graph shape, so even a long chain takes logarithmically many iterations.
    """
    ship_package(edges.sparkSession.sparkContext)
    merges, rng = [], random.Random(0)
    with IterationCheckpoint(edges.sparkSession, "links") as checkpoint:
        while True:
            remaining = edges.filter("node != other").select(
                least("node", "other"), greatest("node", "other")
            )
            edges = checkpoint.advance(remaining.toDF("node", "other").distinct())
            if not (n_tasks := math.ceil(edges.count() / links_per_task)):
                break
            label_partition = _make_local_labeler(rng.getrandbits(62) * 2 + 1)
            candidates = edges.repartition(n_tasks).mapInArrow(
                label_partition, "node long, label long, place long"
            )
            merges.append(
                materialize(
                    candidates.groupBy("node").agg(
                        min_by("label", "place").alias("label")
                    ),
                    "merges",
                )
            )
            if n_tasks == 1:
                break
            edges = _relabel(_relabel(edges, "node", merges[-1]), "other", merges[-1])

    labels = (
        merges.pop()
        if merges
        else create_local_dataframe(edges.sparkSession, [], "node long, label long")
    )
    while merges:
        labels = _relabel(merges.pop(), "label", labels)
    return labels


def _make_local_labeler(
    multiplier: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that labels each node with the first node of its partition-local component.

    Nodes are ordered by their product with an odd ``multiplier``, which wraps on overflow and never collides.
    Using the whole local component instead of only direct neighbours saves most of the iterations.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            edges = pa.Table.from_batches(batches)
            endpoints = np.concatenate([edges["node"], edges["other"]])
            sort_keys, first_indices, inverse = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            forest = UnionFind(len(sort_keys))
            forest.link(*inverse.reshape(2, -1))
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "label": nodes[forest.leaders],
                    "place": sort_keys[forest.leaders],
                }
            )

    return label_partition


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(
        df, labels.select("node", "label").toDF(column, "new_label"), column
    )
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")
