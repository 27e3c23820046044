"""Similarity join helpers: size-bounded blocking of nearby points, and connected component labelling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from starcast.llm.frames import Columns, map_groups, choose_partition_count
from starcast.operators.graph import connected_components
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

# Broadcast the per-cell tile counts up to this many rows; use a shuffle join above that.
_MAX_BROADCAST_CELLS = 100_000


def self_join_within_cells(
    members: DataFrame,
    cell_cols: Sequence[str],
    tile_size: int,
    kernel: Callable[[pa.Table, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Pair each row where ``home`` is true with every row in its cell, covering each pair in exactly one kernel call.

    ``kernel(table, left_idx, right_idx)`` receives the row indices of the left (``host``) and right (``guest``)
    sides. Cells with more than ``tile_size`` rows are tiled on both sides by a hash of ``node``, which spreads
    a skewed cell across many tasks.
    """
    sizes = members.groupBy(*cell_cols).agg(
        count_if("home").alias("n_hosts"), count("*").alias("n_guests")
    )
    n_tiles = {
        f"{side}_tiles": ceil(col(f"n_{side}s") / tile_size).cast("int")
        for side in ("host", "guest")
    }
    sizes = materialize(
        sizes.filter("n_hosts > 0 AND n_guests > 1").withColumns(n_tiles), "cells"
    )
    n_cells, n_rows = sizes.agg(
        count("*"), F.sum(col("n_guests") * col("host_tiles"))
    ).first()
    sizes = sizes.select(*cell_cols, *n_tiles)
    tiled = lookup(
        members,
        broadcast(sizes) if n_cells <= _MAX_BROADCAST_CELLS else sizes,
        cell_cols,
        "inner",
    )

    left_tile, right_tile = (pmod(F.hash("node"), col(name)) for name in n_tiles)
    left_pairs = transform(
        sequence(lit(0), col("guest_tiles") - 1), lambda tile: array(left_tile, tile)
    )
    right_pairs = transform(
        sequence(lit(0), col("host_tiles") - 1), lambda tile: array(tile, right_tile)
    )
    tile_pairs = when(col("home"), array_union(left_pairs, right_pairs)).otherwise(
        right_pairs
    )
    side_flags = {
        "host": col("home") & (col("tiles")[0] == left_tile),
        "guest": col("tiles")[1] == right_tile,
    }
    replicated = (
        tiled.withColumn("tiles", explode(tile_pairs))
        .withColumns(side_flags)
        .drop(*n_tiles)
    )

    def apply_kernel(table: pa.Table) -> Columns:
        return kernel(
            table, np.flatnonzero(table["host"]), np.flatnonzero(table["guest"])
        )

    return map_groups(
        replicated,
        [*cell_cols, "tiles"],
        apply_kernel,
        schema,
        2 * choose_partition_count(members, n_rows or 0, tile_size),
    )


def nearby_blocks(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, reach: int, max_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate blocks ``(left indices, right indices)`` of at most ``max_pairs`` pairs each.

    ``points[axis, index]`` holds integer coordinates. Every pair that differs by at most ``reach`` on each axis
    appears in exactly one block. The larger side is repeatedly split at its median, cycling through the axes,
    and each half is paired with the points on the other side that lie within ``reach`` of its range.
    """
    stack = [((left, right), 0)]
    while stack:
        sides, depth = stack.pop()
        n_pairs = len(sides[0]) * len(sides[1])
        if n_pairs > max_pairs:
            step = 1 if len(sides[0]) >= len(sides[1]) else -1
            larger, smaller = sides[::step]
            coords = points[depth % len(points)]
            larger = larger[np.argsort(coords[larger], kind="stable")]
            smaller_coords = coords[smaller]
            for half in (larger[: len(larger) // 2], larger[len(larger) // 2 :]):
                low = int(coords[half[0]]) - reach
                high = int(coords[half[-1]]) + reach
                stack.append(
                    (
                        (
                            half,
                            smaller[(smaller_coords >= low) & (smaller_coords <= high)],
                        )[::step],
                        depth + 1,
                    )
                )
        elif n_pairs:
            yield sides


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each node's connected component.

    ``nodes`` must be unique on ``node``, and ``edges`` has the columns ``node, other``.
    """
    labelled = nodes.join(
        connected_components(edges).withColumnRenamed("label", "root"), "node", "left"
    )
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    return lookup(
        labelled,
        labelled.groupBy("root").agg(F.min("id").alias("component_id")),
        "root",
    ).drop("root")
