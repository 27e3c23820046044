"""Gradient boosting on squared error (Friedman, 2001) as a series of shuffles by tree node (Panda et al., 2009).

In each *pass*, tasks route their cached points through the partially grown tree. While any node is large, tasks emit
only histograms, and only for the smaller sibling: the other is derived by subtraction from the parent's. A tree's
final pass shuffles the points of all small nodes, and the task that receives a node grows its entire subtree. This
bounds the number of points per task and shuffles each point at most once per tree.

The next root histogram is derived from the current tree's leaves. Roots therefore need no pass, and once no split
remains, neither do the remaining trees.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from starcast.models.binning import unpack_bins
from starcast.models.splitting import (
    Growth,
    Points,
    TreeSettings,
    find_leaves,
    partition_points,
    build_histogram,
)
from starcast.models.trees import Tree, depth_first_ranks
from starcast.session import ship_package
from starcast.sources.scratch import IterationCheckpoint

_BLOCKS_SCHEMA = "content binary"

# Maximum number of points per block (one row of the scratch table).
_BLOCK_POINTS = 10_000

# Number of blocks per cached batch, chosen so that a batch's arrays still fit in the CPU cache.
_BLOCKS_PER_BATCH = 16

# Maximum number of histograms (about 40 KB each) to collect without first reducing them on the executors.
_COLLECTED_HISTOGRAMS = 48

# One task can grow a subtree from this many points in about the time it takes to launch a pass.
_ALWAYS_COLLECT_THRESHOLD = 250_000


@dataclass(frozen=True)
class GrowthLimits:
    """Size thresholds that control how training is executed. They do not affect the fitted trees.

    Attributes:
        fewest_task_points: minimum points per task that justifies launching more tasks.
        most_task_points: approximate maximum number of points (about 24 bytes each) a task processes at a time.
        gathered_points: maximum points in a node whose subtree is grown by one task. Defaults to one task's share.
        replayed_points: maximum points a task replays through finished trees before residuals are re-cached.
        max_nodes: maximum model size. Larger models are rejected because trees are sent to every executor.
        unwritten_steps: number of times residuals are re-cached before being checkpointed to scratch space.
    """

    fewest_task_points: int = 50_000
    most_task_points: int = 2_000_000
    gathered_points: int | None = None
    replayed_points: int = 400_000
    max_nodes: int = 10_000_000
    unwritten_steps: int = 32


def boost(
    binned: DataFrame,
    n_points: int,
    thresholds: Sequence[np.ndarray],
    settings: TreeSettings,
    limits: GrowthLimits,
) -> list[Tree]:
    """Fit boosted trees, from initial scores of 0, to the ``n_points`` that ``binned_points`` gives for ``thresholds``."""
    ship_package(binned.sparkSession.sparkContext)
    trees = []
    with _Residuals(binned, n_points, settings, limits) as residuals:
        root_histogram = residuals.histogram()
        for _ in range(settings.n_trees):
            state = Growth(settings)
            state.decide("", root_histogram)
            while state.open:
                residuals.extend(state)
                if sum(map(len, trees)) + len(state.nodes) > limits.max_nodes:
                    raise ValueError(
                        "The model is growing too large to send to the executors; raise min_split_gain"
                    )
            trees.append(state.tree())
            residuals.subtract(trees[-1])
            root_histogram[-1] -= state.taken
    return [_restore_thresholds(tree, thresholds) for tree in trees]


class _Residuals:
    """Cached batches of training points, plus the finished trees not yet applied to their residuals.

    Partitions lost with an executor are recomputed from a scratch table, which is rewritten to keep the lineage short.
    """

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        settings: TreeSettings,
        limits: GrowthLimits,
    ):
        self._spark = points.sparkSession
        self._settings = settings
        self._limits = limits
        parallelism = min(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(n_points / limits.fewest_task_points),
        )
        self._n_tasks = parallelism * math.ceil(
            n_points / limits.most_task_points / parallelism
        )
        default_gather_limit = max(_ALWAYS_COLLECT_THRESHOLD, n_points // self._n_tasks)
        self._most_gathered = (
            default_gather_limit
            if limits.gathered_points is None
            else limits.gathered_points
        )
        self._most_replayed = limits.replayed_points * self._n_tasks // n_points
        self._passes = IterationCheckpoint(self._spark, "residuals")
        self._finished = []
        self._first_blocks = points.repartition(self._n_tasks, "bins").mapInArrow(
            _rows_to_blocks, _BLOCKS_SCHEMA
        )
        self._superseded: list[RDD] = []
        self._is_arranged = False

    def __enter__(self) -> _Residuals:
        self._store(self._first_blocks)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._superseded.append(self._points)
        self._release()
        self._passes.__exit__(*exc_info)

    def subtract(self, tree: Tree) -> None:
        self._finished = [*self._finished, tree]

    def histogram(self) -> np.ndarray:
        """Compute the root histogram over all points."""
        return self._histograms(Growth(self._settings), [""])[""]

    def extend(self, state: Growth) -> None:
        """Run one pass to evaluate the large open nodes and their siblings, or to finish the tree if there are none."""
        parents = {
            path[:-1]
            for path, n_points in state.open.items()
            if n_points > self._most_gathered
        }
        state.parents = {path: state.parents[path] for path in parents}
        if parents:
            for path, histogram in self._histograms(
                state, sorted(map(state.smaller_child, parents))
            ).items():
                state.decide_siblings(path, histogram)
        else:
            task_states, state.open = self._subtrees(state), {}
            for task_state in task_states:
                state.absorb(task_state)
        self._release()

    def _histograms(
        self, state: Growth, target_paths: Sequence[str]
    ) -> dict[str, np.ndarray]:
        settings = self._settings
        sums = dict.fromkeys(target_paths, 0.0)
        partials = self._by_node(state, target_paths).mapPartitions(
            lambda batches: _sum_histograms(batches, settings)
        )
        if (n_partials := len(target_paths) * self._n_tasks) > _COLLECTED_HISTOGRAMS:
            partials = partials.reduceByKey(
                add,
                min(
                    len(target_paths),
                    self._n_tasks,
                    n_partials // _COLLECTED_HISTOGRAMS,
                ),
            )
        for path, histogram in partials.collect():
            sums[path] += histogram
        return sums

    def _subtrees(self, state: Growth) -> list[Growth]:
        """Balance the open nodes across tasks by size, shuffle their points, and collect the resulting subtrees."""
        settings = self._settings
        n_tasks = min(len(state.open), self._n_tasks)
        task_by_path = _assign_nodes_to_tasks(state.open, n_tasks)

        def add_sort_keys(
            partition_id: int, node_batches: Iterable[tuple[str, Points]]
        ) -> Iterator[tuple]:
            return (
                (path, ((partition_id, batch_idx), points))
                for batch_idx, (path, points) in enumerate(node_batches)
            )

        def grow_subtrees(node_batches: Iterable[tuple]) -> Iterator[Growth]:
            task_state = Growth(settings)
            by_path = defaultdict(list)
            for path, keyed_batch in node_batches:
                by_path[path].append(keyed_batch)
            for path in sorted(by_path):
                task_state.finish(
                    path,
                    Points.joined(
                        batch
                        for _, batch in sorted(by_path.pop(path), key=itemgetter(0))
                    ),
                )
            yield task_state

        node_batches = self._by_node(state, list(task_by_path)).mapPartitionsWithIndex(
            add_sort_keys
        )
        shuffled = node_batches.partitionBy(n_tasks, task_by_path.get)
        task_states = shuffled.mapPartitions(grow_subtrees).collect()
        # Otherwise each tree's shuffle files keep a copy of the points on disk until the driver runs garbage collection.
        shuffled.cleanShuffleDependencies()
        return task_states

    def _by_node(self, state: Growth, target_paths: Sequence[str]) -> RDD:
        """Return an RDD of ``(path, points)``, one record per target node and cached batch with points in that node."""
        if len(self._finished) > self._most_replayed:
            self._catch_up()
        pending_trees, (routing_tree, paths), target_paths = (
            self._finished,
            state.routes(target_paths),
            set(target_paths),
        )

        def split_by_node(batches: Iterable[Points]) -> Iterator[tuple[str, Points]]:
            for points in (
                _update_residuals(batch, pending_trees) for batch in batches
            ):
                for node_idx, indices, mask in partition_points(
                    routing_tree, points.bins
                ):
                    if paths[node_idx] in target_paths and mask.any():
                        yield paths[node_idx], points.take(indices.compress(mask))

        return self._points.mapPartitions(split_by_node)

    def _catch_up(self) -> None:
        pending_trees, self._finished = self._finished, []
        self._superseded.append(self._points)
        points = self._points.map(lambda batch: _update_residuals(batch, pending_trees))
        if not self._is_arranged:
            points, self._is_arranged = (
                points.mapPartitions(
                    lambda batches: _regroup_by_leaf(batches, pending_trees[0])
                ),
                True,
            )
        if self._n_unwritten < self._limits.unwritten_steps:
            self._cache(points, self._n_unwritten + 1)
        else:
            self._store(
                self._spark.createDataFrame(
                    points.flatMap(_points_to_blocks), _BLOCKS_SCHEMA
                )
            )

    def _store(self, blocks: DataFrame) -> None:
        checkpointed = self._passes.advance(
            blocks.withColumn("task", spark_partition_id())
        )
        self._cache(
            checkpointed.repartitionById(self._n_tasks, "task").rdd.mapPartitions(
                _blocks_to_points
            ),
            0,
        )

    def _cache(self, points: RDD, n_unwritten: int) -> None:
        self._points, self._n_unwritten = (
            points.persist(StorageLevel.MEMORY_AND_DISK_DESER),
            n_unwritten,
        )

    def _release(self) -> None:
        """Unpersist superseded RDDs, once a pass has materialized the current cache from them."""
        while self._superseded:
            self._superseded.pop().unpersist()


def _sum_histograms(
    node_batches: Iterable[tuple[str, Points]], settings: TreeSettings
) -> Iterable[tuple]:
    """Sum histograms by node. Each batch is processed while still in the CPU cache, and is not retained."""
    sums = defaultdict(float)
    for path, points in node_batches:
        sums[path] += build_histogram(points, settings)
    return sums.items()


def _assign_nodes_to_tasks(sizes: Mapping[str, float], n_tasks: int) -> dict[str, int]:
    """Assign each node, largest first, to the least loaded task (LPT scheduling; Graham, 1969)."""
    loads = [(0.0, task_id) for task_id in range(n_tasks)]
    task_by_path = {}
    for path in sorted(sizes, key=sizes.get, reverse=True):
        load, task_by_path[path] = loads[0]
        heapq.heapreplace(loads, (load + sizes[path], task_by_path[path]))
    return task_by_path


def _rows_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins, weight, residual = (batch[name].to_numpy() for name in Points._fields)
        points = Points(
            unpack_bins(bins),
            weight.astype(np.min_scalar_type(int(weight.max(initial=0)))),
            residual,
        )
        yield pa.record_batch({"content": [pickle.dumps(points)]})


def _points_to_blocks(points: Points) -> Iterator[tuple[bytes]]:
    for start in range(0, len(points.weight), _BLOCK_POINTS):
        yield (
            pickle.dumps(
                Points(
                    *(column[..., start : start + _BLOCK_POINTS] for column in points)
                )
            ),
        )


def _blocks_to_points(rows: Iterable) -> Iterator[Points]:
    blocks = (pickle.loads(row.content) for row in rows)
    while batch_blocks := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield Points.joined(batch_blocks)


def _regroup_by_leaf(partition: Iterable[Points], tree: Tree) -> Iterable[Points]:
    """Regroup a partition's batches, if it has more than one, so that each covers a few adjacent leaves.

    Later trees split on mostly the same features, so each batch then reaches few nodes and is read in contiguous runs.
    """
    batches = list(partition)
    if len(batches) < 2:
        return batches
    points = Points.joined(batches)
    ranks = depth_first_ranks(tree).take(
        np.concatenate([find_leaves(tree, batch.bins) for batch in batches])
    )
    return map(
        points.take, np.array_split(np.argsort(ranks, kind="stable"), len(batches))
    )


def _update_residuals(points: Points, trees: Sequence[Tree]) -> Points:
    """Return the points with the trees' weighted predictions subtracted from their residuals."""
    if not trees:
        return points
    scores = sum(tree["value"].take(find_leaves(tree, points.bins)) for tree in trees)
    return points._replace(residual=points.residual - points.weight * scores)


def _restore_thresholds(tree: Tree, thresholds: Sequence[np.ndarray]) -> Tree:
    tree = tree.copy()
    for feature, values in enumerate(thresholds):
        uses_feature = tree["feature"] == feature
        tree["threshold"][uses_feature] = values[
            tree["threshold"][uses_feature].astype(int) - 1
        ]
    return tree
