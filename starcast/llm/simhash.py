"""Near-duplicate text detection using SimHash fingerprints and a pivot distance table.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to any pivot
differ by at most r. A pair can therefore be pruned once that difference exceeds r for some pivot.
The first pivots prune pairs in bulk by partitioning fingerprints into overlapping cells across the
cluster. The rest prune within each cell, and only the remaining candidates get an exact distance check.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from starcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    segment_sums,
)
from starcast.llm.frames import (
    Batches,
    Columns,
    isolate_columns,
    map_batches,
    restore_columns,
    row_digest,
    extend_schema,
    text_chunks,
)
from starcast.llm.neighbors import (
    self_join_within_cells,
    nearby_blocks,
    smallest_reachable,
)
from starcast.llm.text import Words, xxh64
from starcast.operators.graph import UnionFind
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

_BITS = 64
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101

# Each block of pairs is filtered on _N_BLOCKING_PIVOTS pivots first, then the remaining pairs on all pivots.
_BLOCK_PAIRS = 1 << 17
_N_BLOCKING_PIVOTS = 8

# Broadcast up to this many duplicate ids (about 100 MB). Above that, the texts go through a shuffle join.
_BROADCAST_IDS = 500_000


def fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces, and is weighted by its
    frequency. A shorter text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    words = Words.of(texts, lower=True).single_spaced()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )
    hashes = xxh64(words.data, words.starts[first_words], words.ends[last_words])

    # Each byte of a sum is the counter for one hash bit. Segments are capped at 255 shingles to avoid overflow.
    offsets = lengths_to_offsets(n_shingles)
    segment_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    packed_counts = [
        segment_sums(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, segment_offsets, np.uint64)
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [counts.view(np.uint8).reshape(-1, 8) for counts in packed_counts], axis=2
    ).reshape(-1, _BITS)
    majority = (
        2 * segment_sums(bit_counts, np.searchsorted(segment_offsets, offsets))
        > n_shingles[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    n_pivots: int = 48,
    cell_size: int = 30_000,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row. The fingerprint is a signed 64-bit integer.

    Rows match if their ``fingerprints`` differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. The search is exact; ``n_pivots`` and ``cell_size`` affect
    only performance.

    Null texts and texts without words match each other, and long texts are not truncated.
    Duplicate rows are preserved. A row with a null id is matched like any other, and ``component_id`` is
    null only if every id in its component is null. Empty input gives empty output, and other columns
    are ignored.
    """
    fingerprints_df = _compute_fingerprints(
        docs.select("doc_id", "text").toDF("id", "text"), shingle_words
    )
    components_df = lookup(
        fingerprints_df,
        _find_components(fingerprints_df, max_distance, n_pivots, cell_size).drop("id"),
        "node",
    )
    return components_df.select(
        col("id").alias("doc_id"), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    n_pivots: int = 48,
    cell_size: int = 30_000,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the whole row,
    and exact duplicates are reduced to one row. Only the ids of dropped or repeated rows are joined
    back to the texts.
    """
    keyed_df = isolate_columns(docs, "doc_id", "text")
    row_key = array(
        col("doc_id").isNull().cast("long"), zeroifnull("doc_id"), row_digest(keyed_df)
    )
    keyed_df = keyed_df.withColumn("id", row_key)
    fingerprints_df = _compute_fingerprints(
        keyed_df.select("id", "text"), shingle_words
    )
    canonical_df = _find_components(
        fingerprints_df, max_distance, n_pivots, cell_size
    ).filter("id = component_id")
    flagged_df = (
        fingerprints_df.groupBy("id")
        .count()
        .join(canonical_df.selectExpr("id", "true AS stays"), "id", "left")
    )
    duplicates_df = materialize(
        flagged_df.filter("stays IS NULL OR count > 1").select("id", "stays"),
        "duplicates",
    )
    n_duplicate_ids, n_repeated_canonical = duplicates_df.agg(
        count("*"), count("stays")
    ).first()
    duplicates_df = (
        broadcast(duplicates_df) if n_duplicate_ids <= _BROADCAST_IDS else duplicates_df
    )
    deduped_df = keyed_df.join(duplicates_df, "id", "left_anti")
    if n_repeated_canonical:
        deduped_df = deduped_df.unionByName(
            keyed_df.join(
                duplicates_df.filter("stays"), "id", "left_semi"
            ).dropDuplicates(["id"])
        )
    return restore_columns(deduped_df, docs)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def kernel(batches: Batches) -> Iterable[Columns]:
        for chunk in text_chunks(batches):
            yield {
                "id": chunk["id"],
                "node": fingerprints(chunk["text"], shingle_words).view(np.int64),
            }

    return materialize(
        map_batches(docs, kernel, extend_schema(docs.select("id"), "node long")),
        "fingerprints",
    )


def _find_components(
    fingerprints_df: DataFrame, max_distance: int, n_pivots: int, cell_size: int
) -> DataFrame:
    """Find connected components, deduplicating to one node per fingerprint before comparing pairs."""
    nodes = materialize(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("id")),
        "distinct-fingerprints",
    )
    return smallest_reachable(
        nodes, spanning_links(nodes.select("node"), max_distance, n_pivots, cell_size)
    )


def spanning_links(
    nodes: DataFrame, max_distance: int, n_pivots: int, cell_size: int
) -> DataFrame:
    """Return ``node, other`` edges that form the same components as all matching pairs of distinct fingerprints.

    Each pivot assigns a fingerprint to a near cell, a far cell, or both if its distance falls in a band of
    ``max_distance`` values around 32. A matching pair cannot straddle the band, so it shares at least one cell.
    """
    band = range(
        _BITS // 2 - max_distance // 2, _BITS // 2 - max_distance // 2 + max_distance
    )
    cell_fraction = (
        1 + sum(math.comb(_BITS, distance) for distance in band) / 2**_BITS
    ) / 2
    # Split only if the two child cells together contain fewer pairs than their parent.
    n_splits = (
        max(0, math.ceil(math.log(cell_size / max(nodes.count(), 1), cell_fraction)))
        if 2 * cell_fraction**2 < 1
        else 0
    )
    pivots = row_hashes([np.arange(n_splits + n_pivots)])

    cells_df = nodes.withColumns({"cell": lit(0).cast("long"), "home": lit(True)})
    for pivot in pivots[:n_splits].view(np.int64).tolist():
        distance, near_cell = bit_count(col("node").bitwiseXOR(pivot)), col("cell") * 2
        child_cells = array(
            when(distance < band.stop, near_cell),
            when(distance >= band.start, near_cell + 1),
        )
        cells_df = cells_df.withColumn("cell", explode(child_cells)).dropna()

    def find_edges(
        rows: pa.Table, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> Columns:
        node_ids = rows["node"].to_numpy()
        simhashes = node_ids.view(np.uint64)
        union_find = UnionFind(len(rows))
        pivot_distances = np.stack(
            [np.bitwise_count(simhashes ^ pivot) for pivot in pivots[n_splits:]]
        ).view(np.int8)
        for block in nearby_blocks(
            pivot_distances, left_indices, right_indices, max_distance, _BLOCK_PAIRS
        ):
            left, right = _filter_candidate_pairs(
                pivot_distances, *block, union_find.leaders, max_distance
            )
            is_match = (
                np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
        non_roots = np.flatnonzero(union_find.leaders != np.arange(len(rows)))
        return {
            "node": node_ids[non_roots],
            "other": node_ids[union_find.leaders[non_roots]],
        }

    return self_join_within_cells(
        cells_df, ["cell"], 2 * cell_size, find_edges, "node long, other long"
    )


def _filter_candidate_pairs(
    pivot_distances: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    roots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's not-yet-connected pairs whose pivot distances all differ by at most ``max_distance``.

    Blocks are built from the first pivots, so the last pivots are the most selective.
    """
    max_diff = np.zeros((len(left), len(right)), np.int8)
    for distances in pivot_distances[-_N_BLOCKING_PIVOTS:]:
        np.maximum(
            max_diff, np.abs(distances[left][:, None] - distances[right]), out=max_diff
        )
    rows, columns = np.divmod(np.flatnonzero(max_diff <= max_distance), len(right))
    is_disconnected = roots[left[rows]] != roots[right[columns]]
    left = left[rows[is_disconnected]]
    right = right[columns[is_disconnected]]
    is_candidate = (
        np.abs(pivot_distances[:, left] - pivot_distances[:, right]).max(axis=0)
        <= max_distance
    )
    return left[is_candidate], right[is_candidate]
