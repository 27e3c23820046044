"""The k-core of the rating matrix, in which every user and business has a minimum number of ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, greatest, least

from starcast.operators.ratings import latest_ratings
from starcast.operators.skew import lookup
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.session import ship_package
from starcast.sources.scratch import IterationCheckpoint

_COUNT_COLUMNS = {USER: "n_user_ratings", BUSINESS: "n_business_ratings"}
_RATING_COLUMNS = [*PAIR_KEYS, "stars", "seq"]


def compute_k_core(
    ratings: DataFrame, min_ratings: int = 5, ratings_per_task: int = 1_000_000
) -> DataFrame:
    """Return the largest subset of the latest ratings with at least ``min_ratings`` per id, plus both ids' counts.

    Each iteration computes global counts and drops the ids below the threshold. Dropping one id can push others
    below it, so each task cascades the removals within its partition. Ratings between low-degree ids are
    co-located for that purpose, so even a long cascade converges in a few iterations.
    """
    spark = ratings.sparkSession
    ship_package(spark.sparkContext)
    is_below_min = least(*_COUNT_COLUMNS.values()) < min_ratings
    counts_checkpoint = IterationCheckpoint(spark, "counted")
    with IterationCheckpoint(spark, "remaining") as remaining_checkpoint:
        remaining = latest_ratings(ratings)
        while True:
            with_counts = remaining = remaining_checkpoint.advance(
                remaining.select(_RATING_COLUMNS)
            )
            for key, name in _COUNT_COLUMNS.items():
                with_counts = lookup(
                    with_counts, remaining.groupBy(key).agg(count("*").alias(name)), key
                )
            with_counts = counts_checkpoint.advance(with_counts)
            n_rows, n_below_min = with_counts.agg(
                count("*"), count_if(is_below_min)
            ).first()
            if not n_below_min:
                return with_counts
            by_degree = with_counts.repartitionByRange(
                math.ceil(n_rows / ratings_per_task),
                greatest(*_COUNT_COLUMNS.values()),
                "seq",
            )
            remaining = by_degree.mapInArrow(
                partial(_prune_partition, min_ratings=min_ratings), with_counts.schema
            )


def _prune_partition(
    batches: Iterator[pa.RecordBatch], min_ratings: int
) -> Iterator[pa.RecordBatch]:
    """Iteratively drop the ratings of ids below ``min_ratings``, assuming other partitions keep all their ratings."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    users, businesses = (
        table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        for key in PAIR_KEYS
    )
    endpoints = np.stack([users, businesses + users.max() + 1])
    degrees = np.zeros(endpoints.max() + 1, np.int64)
    degrees[endpoints] = [table[name].to_numpy() for name in _COUNT_COLUMNS.values()]
    order = np.argsort(endpoints, axis=None)
    offsets = np.searchsorted(endpoints.ravel()[order], np.arange(len(degrees) + 1))

    keep_mask, is_pruned, frontier = (
        np.ones(len(table), bool),
        degrees < min_ratings,
        np.flatnonzero(degrees < min_ratings),
    )
    while len(frontier):
        dropped = np.unique(
            np.concatenate(
                [order[offsets[node] : offsets[node + 1]] for node in frontier]
            )
            % len(table)
        )
        dropped = dropped[keep_mask[dropped]]
        keep_mask[dropped] = False
        affected_nodes, decrements = np.unique(
            endpoints[:, dropped], return_counts=True
        )
        degrees[affected_nodes] -= decrements
        frontier = affected_nodes[
            (degrees[affected_nodes] < min_ratings) & ~is_pruned[affected_nodes]
        ]
        is_pruned[frontier] = True
    yield from table.filter(keep_mask).to_batches()
