"""Partition rows into size-balanced shards without splitting groups, using only built-in Spark functions.

Groups occupy consecutive byte ranges. A binary search finds the smallest shard capacity at which greedy
cuts on group boundaries stay within the shard count. Instead of collecting every boundary, the search starts
from a coarse summary and queries Spark to refine only the intervals that contain a candidate cut.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from starcast.llm.frames import isolate_columns, restore_columns, row_digest
from starcast.operators.skew import running_totals
from starcast.sources.scratch import materialize

_FIRST, _LAST = itemgetter(0), itemgetter(1)


def text_size(text: Column) -> Column:
    """Return a text's UTF-8 byte length plus one for a separator. Null is treated as empty."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    detail: int = 4096,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``group`` (default: ``text``) are adjacent in one shard, ordered by ``doc_id``. Groups
    are ordered by hash, and the cuts minimize the largest shard for that order, with ties resolved in favor
    of balanced shards. ``size`` defaults to ``text_size``; null sizes and sizes below 1 count as 1.
    Each search iteration collects about ``detail`` rows, or 16 per shard if that is more.

    Null group keys form one group, null ids sort first, and duplicate rows get adjacent slots. With fewer
    groups than shards, some shards are empty. Empty input gives empty output. Other columns pass through
    unless their names collide with an added column; drop unneeded ones first, as they go through the sort.
    A text is never split, even if it alone exceeds the average shard size.
    """
    if n_shards < 1:
        raise ValueError("There must be one shard at least")
    size = (
        text_size(col("text")) if size is None else greatest(size.cast("long"), lit(1))
    )
    sized_df = isolate_columns(
        docs,
        size=size,
        group=xxhash64(col("text") if group is None else group),
        id=col("doc_id"),
    )
    tiebreakers = {
        "digest": row_digest(sized_df),
        "place": monotonically_increasing_id(),
    }
    sized_df = materialize(
        sized_df.withColumns({"line": lit(0), **tiebreakers}), "sized"
    )
    totals = {"bytes_before": col("size"), "rows_before": lit(1)}
    offsets_df = materialize(
        running_totals(sized_df, ["line"], ["group", "id", *tiebreakers], totals),
        "laid-out",
    )

    end_byte = col("bytes_before") + col("size")
    end_row = col("rows_before") + 1
    boundaries_df = (
        offsets_df.groupBy("group")
        .agg(F.max(end_byte).alias("end"), F.max(end_row).alias("rows"))
        .drop("group")
    )
    boundaries_df = materialize(boundaries_df, "group-ends")
    cuts = minimax_cuts(boundaries_df.select("end"), n_shards, detail)
    row_offsets = dict(boundaries_df.filter(col("end").isin(cuts)).collect())

    shard = F.size(
        F.filter(_array_literal(cuts), lambda cut: cut <= col("bytes_before"))
    )
    slot = col("rows_before") - get(
        _array_literal([0, *(row_offsets.get(cut, 0) for cut in cuts)]), col("shard")
    )
    return restore_columns(
        offsets_df.withColumn("shard", shard).withColumn("slot", slot),
        docs,
        "size",
        "shard",
        "slot",
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as new ``shard=N`` Parquet partitions, whose file names sort in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def minimax_cuts(boundaries_df: DataFrame, n_shards: int, detail: int) -> list[int]:
    """Return the ``n_shards - 1`` cut points, each 0 or a value of ``end``, that minimize the largest shard.

    The summary allows a superset of the valid cuts, so its optimal capacity is a lower bound. Once all cuts
    that achieve this bound are confirmed group boundaries, they are optimal.
    """
    summary = _BoundarySummary(boundaries_df.agg(F.max("end")).first()[0] or 0)
    while True:
        capacity = bisect_left(
            range(summary.total + 1),
            True,
            key=lambda size: summary.fits(size, n_shards),
        )
        cuts = summary.even_cuts(capacity, n_shards)
        unresolved = sorted(
            {
                interval
                for cut in cuts
                if cut not in (interval := summary.stretch_at(cut))
            }
        )
        if not unresolved:
            return cuts
        summary.replace(
            unresolved,
            _refine_intervals(
                boundaries_df, unresolved, max(16, detail // len(unresolved))
            ),
        )


class _BoundarySummary:
    """Sorted ``(first, last)`` intervals that cover all group boundaries.

    Both endpoints of an interval are known boundaries, and its interior may contain more.
    """

    def __init__(self, total: int):
        self.total = total
        self._stretches = [(0, total)]

    def replace(
        self, unresolved: Sequence[tuple[int, int]], refined: Sequence[tuple[int, int]]
    ) -> None:
        endpoints = {(end, end) for interval in unresolved for end in interval}
        self._stretches = sorted(
            {*self._stretches, *refined, *endpoints} - set(unresolved)
        )

    def stretch_at(self, position: int) -> tuple[int, int]:
        return self._stretches[bisect_right(self._stretches, position, key=_FIRST) - 1]

    def at_most(self, position: int) -> int:
        """Return the last candidate boundary at or before ``position``."""
        return min(position, self.stretch_at(position)[1])

    def at_least(self, position: int) -> int:
        """Return the first candidate boundary at or after ``position``."""
        return max(
            position,
            self._stretches[bisect_left(self._stretches, position, key=_LAST)][0],
        )

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Return whether greedily filling ``n_shards`` shards up to ``capacity`` covers all the data."""
        position = 0
        for _ in range(n_shards):
            position = self.at_most(position + capacity)
        return position == self.total

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return cuts within ``capacity``, as evenly spaced as the forward and backward greedy bounds allow."""
        lower_bounds = [self.total]
        for _ in range(n_shards - 1):
            lower_bounds.append(self.at_least(lower_bounds[-1] - capacity))
        cuts = [0]
        for shards_left in range(n_shards, 1, -1):
            target = cuts[-1] + (self.total - cuts[-1]) // shards_left
            before = self.at_most(target)
            after = self.at_least(min(self.total, max(target, cuts[-1] + 1)))
            nearest = (
                before
                if before > cuts[-1] and target - before <= after - target
                else after
            )
            cuts.append(
                min(
                    max(nearest, lower_bounds[shards_left - 1]),
                    self.at_most(cuts[-1] + capacity),
                )
            )
        return cuts[1:]


def _refine_intervals(
    boundaries_df: DataFrame, intervals: Sequence[tuple[int, int]], n_buckets: int
) -> list[tuple[int, int]]:
    """Split each interval's interior into equal-width buckets and return the first and last boundary per bucket."""
    end = col("end")
    interval_index = (
        F.size(
            F.filter(
                _array_literal([first for first, _ in intervals]),
                lambda first: first < end,
            )
        )
        - 1
    )
    last = get(_array_literal([last for _, last in intervals]), col("stretch"))
    bucket_width = get(
        _array_literal([-(-(last - first) // n_buckets) for first, last in intervals]),
        col("stretch"),
    )
    interior_df = boundaries_df.withColumn("stretch", interval_index).filter(end < last)
    buckets_df = interior_df.groupBy("stretch", end - end % bucket_width).agg(
        F.min(end).alias("first"), F.max(end).alias("last")
    )
    return [tuple(bucket) for bucket in buckets_df.select("first", "last").collect()]


def _array_literal(numbers: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(numbers)), "array<bigint>")
