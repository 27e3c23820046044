"""Near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If the dimensions
are split into blocks, at least one block must be within its proportional share of that distance budget. Each
block is therefore range-joined separately in low dimensions, and the union of the candidate pairs is verified
against the full vectors. A random rotation is applied first to spread differences evenly across dimensions
and make all blocks equally selective.

Each vector is shuffled to a single *tile*, a hash partition of its label. The tiles of a large label are
persisted and each task reads the two that it joins, so the shuffle cost per vector is independent of label size.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.validity import is_finite
from starcast.llm.arrays import to_padded_matrix
from starcast.llm.frames import (
    Batches,
    Columns,
    isolate_columns,
    map_batches,
    map_groups,
    choose_partition_count,
    restore_columns,
)
from starcast.llm.neighbors import nearby_blocks, smallest_reachable
from starcast.llm.shelf import ArrowStore
from starcast.operators.graph import UnionFind
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

# Rotated coordinates are quantized to multiples of 1 / _SCALE, so every task computes the same block distances.
_SCALE = 1 << 14

_BLOCK_PAIRS = 1 << 18
_MAX_TASKS = 100_000

# Above this fraction of candidate pairs, as in a dense cluster, a single matrix product verifies them fastest.
_DENSE_FRACTION = 1 / 16

_LINKS_SCHEMA = "node long, other long, n_links long"


def near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    block_width: int = 8,
    tile_size: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicate embeddings and add ``n_links``, ``component_id`` and ``kept`` columns.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. There are no false negatives. ``n_links`` counts the other rows
    directly linked to a row, ``component_id`` is the smallest ``vec_id`` in its connected component, and
    ``kept`` marks the row with that id. ``block_width`` and ``tile_size`` (the number of vectors on each side
    of a task's join) affect only speed and memory.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each other and
    get the same result. A row with a null id is kept only if its component has no non-null id. Empty input
    gives empty output. Other columns pass through unless an added column has the same name.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    embedding = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & forall(embedding, is_finite)
        & exists(embedding, lambda x: x != 0)
    )
    # Use two hashes so that collisions between distinct vectors are negligible at any realistic table size.
    digest = when(
        is_valid, array(*(xxhash64(lit(seed), "label", embedding) for seed in (1, 2)))
    )
    isolated_df = isolate_columns(
        vectors_df, "vec_id", "label", "embedding", digest=digest
    )

    duplicate_groups = isolated_df.dropna(subset="digest").groupBy(
        "digest", "label", "embedding"
    )
    nodes_df = duplicate_groups.agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    node_columns = {"node": monotonically_increasing_id(), "length": size("embedding")}
    nodes_df = materialize(nodes_df.withColumns(node_columns), "distinct-vectors")
    groups_df = nodes_df.groupBy("label", "length").agg(
        F.min("node").alias("group"), count("*").alias("group_size")
    )
    grouped_df = lookup(nodes_df, groups_df, ["label", "length"]).select(
        "group", "group_size", "node", "copies", "embedding"
    )

    similarity_join = _PigeonholeJoin(threshold, block_width)
    n_tasks = 2 * choose_partition_count(nodes_df, nodes_df.count(), tile_size)
    links_df = materialize(
        _join_tiles(
            grouped_df.filter("group_size > 1"), similarity_join, tile_size, n_tasks
        ),
        "links",
    )
    components_df = smallest_reachable(
        nodes_df.select("node", "id", "digest", "copies"),
        links_df.select("node", "other"),
    )
    link_counts_df = components_df.join(
        links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )

    valid_df = lookup(
        isolated_df.dropna(subset="digest"), link_counts_df.drop("node", "id"), "digest"
    )
    result_df = valid_df.unionByName(
        isolated_df.filter("digest IS NULL"), allowMissingColumns=True
    ).withColumns(
        {
            "n_links": zeroifnull("n_links") + zeroifnull(col("copies") - 1),
            "component_id": coalesce("component_id", "vec_id"),
        }
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return restore_columns(
        result_df.withColumn("kept", is_representative),
        vectors_df,
        "n_links",
        "component_id",
        "kept",
    )


def _join_tiles(
    grouped_df: DataFrame,
    similarity_join: _PigeonholeJoin,
    tile_size: int,
    n_tasks: int,
) -> DataFrame:
    """Find links within each tile and between every pair of tiles in the same group."""
    tile_store = ArrowStore.new(grouped_df.sparkSession, "tiles")
    tiled_df = grouped_df.withColumn(
        "tile", pmod(F.hash("node"), ceil(col("group_size") / tile_size))
    )

    def store_and_self_join(tile: pa.Table) -> Columns:
        tile_name = (
            uuid.uuid4().hex if tile["group_size"][0].as_py() > tile_size else None
        )
        if tile_name:
            tile_store.put(tile_name, tile.select(["node", "copies", "embedding"]))
        links = pa.table(similarity_join.meet(tile)).to_struct_array().combine_chunks()
        return {
            "group": tile["group"][:1],
            "name": [tile_name],
            "found": pa.ListArray.from_arrays([0, len(links)], links),
        }

    def join_tile_pairs(batches: Batches) -> Iterable[Columns]:
        for tile_pair in (
            tile_pair for batch in batches for tile_pair in batch.to_pylist()
        ):
            yield similarity_join.meet(
                tile_store.get(tile_pair["name"]), tile_store.get(tile_pair["partner"])
            )

    schema = f"group long, name string, found array<struct<{_LINKS_SCHEMA}>>"
    tiles_df = materialize(
        map_groups(tiled_df, ["group", "tile"], store_and_self_join, schema, n_tasks),
        "tiles",
    )
    stored_df = tiles_df.select("group", "name").dropna()
    tile_pairs_df = (
        stored_df.repartition(n_tasks)
        .join(stored_df.toDF("group", "partner"), "group")
        .filter("name < partner")
    )
    links_df = tiles_df.select(inline("found"))
    if n_tile_pairs := tile_pairs_df.count():
        links_df = links_df.union(
            map_batches(
                tile_pairs_df.repartition(min(n_tile_pairs, _MAX_TASKS)),
                join_tile_pairs,
                _LINKS_SCHEMA,
            )
        )
    return links_df


@dataclass(frozen=True)
class _PigeonholeJoin:
    threshold: float
    block_width: int

    def blocks(self, length: int) -> list[tuple[slice, int]]:
        """Return each block's dimension slice and squared-distance budget, allowing for rounding error."""
        radius = math.sqrt(2 - 2 * self.threshold) * _SCALE + math.sqrt(length) + 1
        spans = (
            slice(start, min(start + self.block_width, length))
            for start in range(0, length, self.block_width)
        )
        return [
            (span, math.ceil(radius**2 * (span.stop - span.start) / length))
            for span in spans
        ]

    def meet(self, tile: pa.Table, other_tile: pa.Table | None = None) -> Columns:
        """Join ``tile`` with ``other_tile``, or self-join it if no other tile is given.

        Returns each linked node's link count and component representative instead of the individual pairs.
        A pair is counted only in the first block that matches it, which deduplicates pairs across blocks.
        """
        table = tile if other_tile is None else pa.concat_tables([tile, other_tile])
        left_indices = np.arange(len(tile))
        right_indices = np.arange(0 if other_tile is None else len(tile), len(table))
        nodes = table["node"].to_numpy()
        copy_counts = table["copies"].to_numpy()
        vectors, norms = _scale_vectors(to_padded_matrix(table["embedding"]))
        rotated = np.rint(
            vectors
            / norms[:, None]
            @ _random_rotation_matrix(vectors.shape[1])
            * _SCALE
        ).astype(np.int16)
        blocks = self.blocks(vectors.shape[1])
        n_links = np.zeros(len(table), np.int64)
        union_find = UnionFind(len(table))

        for block_index, (span, budget) in enumerate(blocks):
            points = np.ascontiguousarray(rotated[:, span].T)
            for left, right in nearby_blocks(
                points, left_indices, right_indices, math.isqrt(budget), _BLOCK_PAIRS
            ):
                candidate_mask = _within_distance_budget(
                    rotated, left, right, span, budget
                ) & (left[:, None] < right)
                left, right, candidate_mask = _trim_block(left, right, candidate_mask)
                match_mask = np.zeros_like(candidate_mask)
                match_mask[candidate_mask] = (
                    _cosine_similarities(vectors, norms, left, right, candidate_mask)
                    >= self.threshold
                )
                for previous_block in blocks[:block_index]:
                    if match_mask.any():
                        left, right, match_mask = _trim_block(left, right, match_mask)
                        match_mask &= ~_within_distance_budget(
                            rotated, left, right, *previous_block
                        )
                if match_mask.any():
                    n_links[left] += match_mask @ copy_counts[right]
                    n_links[right] += copy_counts[left] @ match_mask
                    left_matches, right_matches = np.nonzero(match_mask)
                    union_find.link(left[left_matches], right[right_matches])

        linked_indices = np.flatnonzero(n_links)
        return {
            "node": nodes[linked_indices],
            "other": nodes[union_find.leaders[linked_indices]],
            "n_links": n_links[linked_indices],
        }


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled losslessly by powers of two to prevent overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled, np.linalg.norm(scaled, axis=1)


@lru_cache(maxsize=4)
def _random_rotation_matrix(length: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.RandomState(length).standard_normal((length, length))
    )[0]


def _cosine_similarities(
    vectors: np.ndarray,
    norms: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of each candidate pair, in row-major order."""
    left_indices, right_indices = (
        side[positions]
        for side, positions in zip((left, right), np.nonzero(candidate_mask))
    )
    if len(left_indices) > _DENSE_FRACTION * candidate_mask.size:
        inner_products = (vectors[left] @ vectors[right].T)[candidate_mask]
    else:
        inner_products = np.einsum(
            "ij,ij->i", vectors[left_indices], vectors[right_indices]
        )
    return inner_products / (norms[left_indices] * norms[right_indices])


def _within_distance_budget(
    rotated: np.ndarray, left: np.ndarray, right: np.ndarray, span: slice, budget: int
) -> np.ndarray:
    """Return a mask of pairs within a block's squared-distance budget. These integer sums are exact in float64."""
    left_coords = rotated[left, span].astype(np.float64)
    right_coords = rotated[right, span].astype(np.float64)
    left_terms = np.column_stack(
        [-2 * left_coords, (left_coords**2).sum(axis=1), np.ones(len(left_coords))]
    )
    right_terms = np.column_stack(
        [right_coords, np.ones(len(right_coords)), (right_coords**2).sum(axis=1)]
    )
    return left_terms @ right_terms.T <= budget


def _trim_block(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns of a block that contain no pairs."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    return left[rows], right[columns], pair_mask[rows][:, columns]
