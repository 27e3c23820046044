"""Feature binning for tree training: compute candidate split thresholds and assign training points to bins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log1p, signum

from starcast.functions.validity import is_finite
from starcast.operators.features import FEATURES

# A point's six bin indices are packed into one 64-bit integer. Bin 0 is reserved for missing values.
BIN_BITS = 10
MAX_BINS = 2**BIN_BITS - 1
MISSING = 0

# Histograms use a logarithmic grid with this many steps per factor of e. This distinguishes all counts up to
# 2,000 and all star ratings to two decimals, and limits the histogram of a 64-bit count to 180,000 rows.
_GRID_STEPS = 2048


class ValueTally(NamedTuple):
    """A feature's histogram: the maximum value of each bucket in ascending order, and the bucket's row count."""

    values: np.ndarray
    n_rows: np.ndarray

    def thresholds(self, max_bins: int) -> np.ndarray:
        """Return the inclusive upper bound of each bin, or all values if there are at most ``max_bins``.

        With more values, bin widths give equal weight to row count and distinct value count. Pure quantile binning
        would allocate most bins to the few smallest counts and put the entire long tail in a single bin.
        """
        if len(self.values) <= max_bins:
            return self.values
        cumulative_weight = np.cumsum(
            self.n_rows / self.n_rows.sum() + 1 / len(self.values)
        )
        bins = np.ceil(cumulative_weight / cumulative_weight[-1] * max_bins)
        return self.values[np.diff(bins, append=np.inf) > 0]


def compute_value_histograms(points: DataFrame) -> list[ValueTally]:
    """Compute a weighted histogram for each feature. There is no sampling, so the thresholds are deterministic."""
    values = points.unpivot(
        "weight", [col(name).cast("double") for name in FEATURES], "feature", "value"
    )
    bucket = signum("value") * ceil(log1p(F.abs("value")) * _GRID_STEPS)
    grouped = values.filter(is_finite(col("value"))).groupBy("feature", bucket)
    table = (
        grouped.agg(F.max("value").alias("value"), F.sum("weight").alias("n_rows"))
        .toArrow()
        .sort_by("value")
    )
    histograms = (table.filter(pc.field("feature") == name) for name in FEATURES)
    return [
        ValueTally(hist["value"].to_numpy(), hist["n_rows"].to_numpy())
        for hist in histograms
    ]


def binned_points(points: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    """Group points by their packed ``bins``, returning total ``weight`` and the weighted label sum as ``residual``."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.zeros(len(batch), np.int64)
            for feature_idx, name in enumerate(FEATURES):
                values = batch[name].to_numpy(zero_copy_only=False)
                bin_ids = np.where(
                    np.isfinite(values),
                    1 + np.searchsorted(thresholds[feature_idx], values),
                    MISSING,
                )
                bins |= bin_ids << feature_idx * BIN_BITS
            yield pa.record_batch(
                {"bins": bins, "weight": batch["weight"], "label": batch["label"]}
            )

    rows = points.select(
        *(col(name).cast("double") for name in (*FEATURES, "weight", "label"))
    )
    agg_exprs = F.sum("weight").alias("weight"), F.sum(
        col("weight") * col("label")
    ).alias("residual")
    return (
        rows.mapInArrow(assign_bins, "bins long, weight double, label double")
        .groupBy("bins")
        .agg(*agg_exprs)
    )


def unpack_bins(bins: np.ndarray) -> np.ndarray:
    """Unpack the bin indices into an array of shape ``(n_features, n_points)``."""
    return np.array(
        [
            (bins >> feature_idx * BIN_BITS) & MAX_BINS
            for feature_idx in range(len(FEATURES))
        ],
        np.uint16,
    )
