"""Histogram-based split finding for regression trees.

A histogram holds three statistics, each indexed by feature and bin: point count, weight sum and residual sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from starcast.models.binning import MAX_BINS, MISSING
from starcast.models.trees import EMPTY_LEAF, LEAF, NODE_DTYPE, Tree, left_child_indices
from starcast.operators.features import FEATURES

# Relative tolerance for treating gains as tied, so that summation order cannot affect which split is chosen.
_TIE_TOLERANCE = 1e-9

# A node's points are tracked with a boolean mask, and compacted into a copy once its density falls below 1 / this.
_MAX_MASK_SPARSITY = 8

# Below this many points, per-node masking is not worth the overhead, so such nodes are traversed in one batch.
_MIN_MASKED_POINTS = 1024

# Large inputs are accumulated in chunks smaller than this, so that the arrays fit in the CPU cache.
_HISTOGRAM_CHUNK_SIZE = 2**15


class Points(NamedTuple):
    """Binned training points. Each aggregates ``weight`` rows with identical bins; ``residual`` is their residual sum.

    ``bins`` has one row per feature, so evaluating a split reads only two bytes per point.
    """

    bins: np.ndarray
    weight: np.ndarray
    residual: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[Points]) -> Points:
        return cls(*(np.concatenate(columns, axis=-1) for columns in zip(*batches)))

    def take(self, indices: np.ndarray) -> Points:
        return Points(*(column.take(indices, axis=-1) for column in self))


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting with squared error loss.

    Attributes:
        learning_rate: shrinkage factor applied to a leaf's mean residual to get its value.
        min_split_gain: minimum reduction in the sum of squared errors required to split a node.
        max_bins: maximum number of candidate thresholds per feature.
    """

    n_trees: int = 150
    learning_rate: float = 0.2
    max_depth: int = 25
    min_split_gain: float = 20.0
    max_bins: int = 256

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or self.min_split_gain <= 0
            or not 1 <= self.max_bins <= MAX_BINS
        ):
            raise ValueError(
                f"Need a tree, a positive least gain, and 1 to {MAX_BINS} bins; got {self}"
            )

    @property
    def histogram_shape(self) -> tuple[int, int, int]:
        return 3, len(FEATURES), 1 + self.max_bins


@dataclass
class Growth:
    """A partially grown tree, or the subtrees grown by one task. Nodes are keyed by path; thresholds are bin indices.

    Attributes:
        open: point count of each node that has yet to become a split or a leaf.
        parents: histograms of the split nodes whose children are open.
        taken: total that the leaves so far subtract from the residuals, by feature and bin.
    """

    settings: TreeSettings
    nodes: dict[str, tuple] = field(default_factory=dict)
    open: dict[str, float] = field(default_factory=dict)
    parents: dict[str, np.ndarray] = field(default_factory=dict)
    taken: np.ndarray | float = 0.0

    def decide(self, path: str, histogram: np.ndarray) -> None:
        """Apply a node's best split, or make it a leaf. Ties are broken by first feature, then lowest threshold.

        Missing values go to the side with the higher gain (Chen and Guestrin, 2016), or to the larger child if the
        node has none.
        """
        counts, weights, residuals = histogram
        n_points, n_rows, residual_sum = histogram[:, 0].sum(axis=1)
        n_left = _left_cumulative_sums(weights)
        centered_sums = _left_cumulative_sums(
            residuals - weights * (residual_sum / n_rows)
        )
        balance = n_left * (1 - n_left / n_rows)
        gains = np.divide(
            centered_sums**2,
            balance,
            out=np.zeros_like(centered_sums),
            where=balance > 0,
        )
        best = np.unravel_index(
            (gains >= gains.max() * (1 - _TIE_TOLERANCE)).argmax(), gains.shape
        )

        if (
            gains[best] >= self.settings.min_split_gain
            and len(path) < self.settings.max_depth
        ):
            (feature, threshold_idx, with_missing), n_points_left = (
                best,
                _left_cumulative_sums(counts)[best],
            )
            missing_left = (
                with_missing
                if weights[feature, MISSING]
                else 2 * n_left[best] >= n_rows
            )
            self.nodes[path] = (
                feature,
                threshold_idx + 1,
                missing_left,
                0.0,
                n_rows,
                gains[best],
            )
            self.open |= {
                f"{path}L": n_points_left,
                f"{path}R": n_points - n_points_left,
            }
            self.parents[path] = histogram
        else:
            leaf_value = self.settings.learning_rate * residual_sum / n_rows
            self.nodes[path] = LEAF, 0, False, leaf_value, n_rows, 0.0
            self.taken += weights * leaf_value

    def smaller_child(self, parent: str) -> str:
        """Return the path of the open child with fewer points. Only its histogram needs to be built."""
        return min(f"{parent}L", f"{parent}R", key=self.open.get)

    def decide_siblings(self, path: str, histogram: np.ndarray) -> None:
        """Evaluate an open node and its sibling, deriving the sibling's histogram by subtraction from the parent's."""
        sibling_histogram = self.parents.pop(path[:-1]) - histogram
        # Clear floating-point error from the residuals of empty bins.
        sibling_histogram[-1, sibling_histogram[0] == 0] = 0
        for child, child_histogram in (
            (path, histogram),
            (_sibling(path), sibling_histogram),
        ):
            del self.open[child]
            self.decide(child, child_histogram)

    def finish(self, path: str, points: Points) -> None:
        """Grow a node's entire subtree from all of its points. Only the smaller child's points are copied per split."""
        self.decide(path, build_histogram(points, self.settings))
        stack = (
            [(path, points, np.arange(len(points.weight)))]
            if path in self.parents
            else []
        )
        while stack:
            parent, points, indices = stack.pop()
            feature, threshold, missing_left, *_ = self.nodes[parent]
            smaller = self.smaller_child(parent)
            in_smaller = _goes_right(
                points.bins[feature].take(indices), threshold, missing_left
            ) == smaller.endswith("R")
            smaller_points = points.take(indices.compress(in_smaller))
            self.decide_siblings(
                smaller, build_histogram(smaller_points, self.settings)
            )
            for child in sorted(self.parents.keys() & {smaller, _sibling(smaller)}):
                if child == smaller:
                    stack.append(
                        (child, smaller_points, np.arange(len(smaller_points.weight)))
                    )
                else:
                    stack.append((child, points, indices.compress(~in_smaller)))

    def absorb(self, other: Growth) -> None:
        self.nodes |= other.nodes
        self.open |= other.open
        self.taken += other.taken

    def tree(self) -> Tree:
        """Return the finished tree as an array of nodes in level order."""
        return np.array(
            [self.nodes[path] for path in sorted(self.nodes, key=_level_order)],
            NODE_DTYPE,
        )

    def routes(self, target_paths: Iterable[str]) -> tuple[Tree, list[str]]:
        """Return the minimal tree that routes points to the given open nodes, and the paths of its nodes."""
        splits = {path[:depth] for path in target_paths for depth in range(len(path))}
        paths = sorted(
            {"", *(split + direction for split in splits for direction in "LR")},
            key=_level_order,
        )
        return (
            np.array(
                [self.nodes[path] if path in splits else EMPTY_LEAF for path in paths],
                NODE_DTYPE,
            ),
            paths,
        )


def build_histogram(points: Points, settings: TreeSettings) -> np.ndarray:
    """Build the histogram of ``points``. Both implementations give bitwise identical results."""
    use_single_pass = (
        4 * len(points.weight) > _HISTOGRAM_CHUNK_SIZE
        and points.weight.sum() < 2**52 // _HISTOGRAM_CHUNK_SIZE
    )
    return (_histogram_single_pass if use_single_pass else _histogram_per_statistic)(
        points, settings
    )


def _histogram_single_pass(points: Points, settings: TreeSettings) -> np.ndarray:
    """Accumulate all three statistics in one complex sum per bin.

    The real part packs a chunk's weight with its count as an exact binary fraction. The imaginary part is the residual.
    """
    histogram = np.zeros(settings.histogram_shape)
    sums = np.zeros(settings.histogram_shape[1:], complex)
    for start in range(0, len(points.weight), _HISTOGRAM_CHUNK_SIZE - 1):
        chunk = Points(
            *(
                column[..., start : start + _HISTOGRAM_CHUNK_SIZE - 1]
                for column in points
            )
        )
        packed = np.empty(len(chunk.weight), complex)
        packed.real, packed.imag = (
            chunk.weight.astype(np.float64) + 1 / _HISTOGRAM_CHUNK_SIZE,
            chunk.residual,
        )
        for feature_sums, bins in zip(sums, chunk.bins):
            np.add.at(feature_sums, bins.astype(np.intp), packed)
        fractions, weights = np.modf(sums.real)
        histogram[:2] += fractions * _HISTOGRAM_CHUNK_SIZE, weights
        sums.real = 0
    histogram[2] = sums.imag
    return histogram


def _histogram_per_statistic(points: Points, settings: TreeSettings) -> np.ndarray:
    histogram = np.empty(settings.histogram_shape)
    stat_weights = None, points.weight.astype(np.float64), points.residual
    for feature, bins in enumerate(points.bins):
        bin_indices = bins.astype(np.intp)
        histogram[:, feature] = [
            np.bincount(bin_indices, weights, histogram.shape[-1])
            for weights in stat_weights
        ]
    return histogram


def partition_points(
    tree: Tree, bins: np.ndarray, min_points: int = 1
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partition points by leaf, stopping early at nodes with fewer than ``min_points``. Thresholds must be bin indices.

    For each node where traversal stops, yields its index, candidate point indices, and a mask of those that reach it.
    """
    left = left_child_indices(tree)
    n_points = bins.shape[1]
    stack = [(0, bins, np.arange(n_points), np.ones(n_points, bool))]
    while stack:
        node_idx, bins, indices, mask = stack.pop()
        if left[node_idx] == LEAF or (node_size := np.count_nonzero(mask)) < min_points:
            yield node_idx, indices, mask
            continue
        if node_size * _MAX_MASK_SPARSITY < len(mask):
            selected = np.flatnonzero(mask)
            bins = bins.take(selected, axis=1)
            indices = indices.take(selected)
            mask = np.ones(node_size, bool)
        split = tree[node_idx]
        right_mask = mask & _goes_right(
            bins[split["feature"]], split["threshold"], split["missing_left"]
        )
        stack += [
            (left[node_idx], bins, indices, mask ^ right_mask),
            (left[node_idx] + 1, bins, indices, right_mask),
        ]


def find_leaves(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each point. The tree's thresholds must be bin indices."""
    left = left_child_indices(tree)
    node_indices = np.empty(bins.shape[1], np.intp)
    for node_idx, indices, mask in partition_points(tree, bins, _MIN_MASKED_POINTS):
        node_indices[indices.compress(mask)] = node_idx
    active = np.flatnonzero((left != LEAF).take(node_indices))
    nodes = node_indices.take(active)
    flat_bins = bins.ravel()
    offsets = tree["feature"] * np.intp(bins.shape[1])
    # For splits that send missing values right, subtract 1 so that the missing bin wraps around to the uint16 maximum.
    shifts = (~tree["missing_left"]).astype(np.uint16)
    thresholds = tree["threshold"].astype(np.uint16) - shifts
    while len(active):
        goes_right = flat_bins.take(offsets.take(nodes) + active) - shifts.take(
            nodes
        ) > thresholds.take(nodes)
        node_indices[active] = nodes = left.take(nodes) + goes_right
        remaining = np.flatnonzero(left.take(nodes) != LEAF)
        active = active.take(remaining)
        nodes = nodes.take(remaining)
    return node_indices


def _goes_right(bins: np.ndarray, threshold: float, missing_left: bool) -> np.ndarray:
    above_threshold = bins > int(threshold)
    return above_threshold if missing_left else above_threshold | (bins == MISSING)


def _left_cumulative_sums(statistic: np.ndarray) -> np.ndarray:
    """Return the left-child sums for every feature and threshold, first excluding and then including missing values."""
    non_missing = statistic[:, 1:].cumsum(axis=1)
    return np.stack([non_missing, non_missing + statistic[:, [MISSING]]], axis=-1)


def _sibling(path: str) -> str:
    return path[:-1] + ("R" if path.endswith("L") else "L")


def _level_order(path: str) -> tuple[int, str]:
    return len(path), path
