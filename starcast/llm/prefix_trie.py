"""Prefix trie over conversation turns, for finding shared prefixes and the savings from reusing them.

Implemented as a burst trie (Heinz, Zobel and Williams, 2002). Each conversation is encoded as a *path* of
fixed-size cells, one per turn, and identical paths are deduplicated into one *entry*. All entries start in one
container. An oversized container bursts: its root becomes a *head*, and its entries are partitioned into child
containers by their next turn id. The remaining containers are hash-partitioned into shards, which sort and scan
their suffixes to build nodes. Each head then becomes a single entry summarising its subtree, and the process
recurses on this much smaller set of entries.

Texts are hashed map-side, so only their ids are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starcast.functions.numbers import total
from starcast.llm.arrays import from_binary, offsets_to_segment_ids, segment_sums
from starcast.llm.frames import (
    Batches,
    Columns,
    isolate_columns,
    map_batches,
    map_groups,
    choose_partition_count,
)
from starcast.operators.skew import collect_blocks, lookup, running_totals, union_all
from starcast.sources.scratch import materialize

# Cell layout: the turn id followed by its big-endian size.
_ID_BYTES = 16
_CELL_DTYPE = np.dtype([("id", f"V{_ID_BYTES}"), ("size", ">u4")])

# Subtree aggregates. For an entry they cover everything past the end of its path; for a node, its whole subtree.
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "size",
    "n_convs",
    *_SUBTREE_COLUMNS,
)
_SWEEP_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _NODE_COLUMNS),
        "base long",
        "key binary",
        "stem binary",
    ]
)

# Lookahead, in cells, for the first burst iteration. Each subsequent iteration doubles the depth reached.
_INITIAL_LOOKAHEAD = 4

_DIGESTS_PER_BATCH = 10_000


def encode_turns(conversations_df: DataFrame) -> DataFrame:
    """Encode ``conv_id, turn, role, text`` rows as ``conv_id, depth, turn_id, size``, ignoring other columns.

    ``depth`` is the 1-based row number within a conversation, ordered by ``turn`` (nulls first), role and text.
    Duplicate rows count as separate turns. ``turn_id`` is a 128-bit digest of the role and the untruncated text, and
    ``size`` is the text length in code points. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped.
    """
    input_df = isolate_columns(
        conversations_df, "conv_id", "turn", "role", "text"
    ).filter("conv_id IS NOT NULL")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    cleaned_df = input_df.select(
        col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    turn_id = _digest(
        concat(octet_length("role").cast("string"), lit(":"), "role", "text")
    )
    encoded_cols = [
        "conv_id",
        "turn",
        turn_id.alias("turn_id"),
        F.length("text").alias("size"),
    ]
    turns_df = materialize(cleaned_df.select(encoded_cols), "turns").withColumn(
        "tie", lit(0)
    )

    # The text is only needed as a tie-breaker when different turns share a (conv_id, turn) key.
    turn_key = {"place": struct("conv_id", "turn")}
    conflict_flags_df = (
        turns_df.withColumns(turn_key)
        .groupBy("place")
        .agg(F.min(xxhash64("turn_id")) < F.max(xxhash64("turn_id")))
    )
    conflict_keys_df = materialize(
        conflict_flags_df.toDF("place", "differ").filter("differ").select("place"),
        "disputed",
    )
    if not conflict_keys_df.isEmpty():
        tied_df = lookup(
            cleaned_df.withColumns(turn_key), conflict_keys_df, "place", "left_semi"
        )
        ranked_df = running_totals(
            tied_df, ["conv_id"], ["turn", "role", "text"], {"tie": lit(1)}
        )
        conflict_free_df = lookup(
            turns_df.withColumns(turn_key), conflict_keys_df, "place", "left_anti"
        ).drop("place")
        turns_df = conflict_free_df.unionByName(ranked_df.select(*encoded_cols, "tie"))
    numbered_df = running_totals(
        turns_df, ["conv_id"], ["turn", "tie"], {"n_before": lit(1)}
    )
    return numbered_df.select(
        "conv_id", (col("n_before") + 1).alias("depth"), "turn_id", "size"
    )


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct turn prefix. A node's *members* are the conversations with that prefix.

    Attributes:
        nodes: one row per node, keyed by its minimum member ``conv_id`` and its ``depth``, which also identify
            its last turn. The root has depth 0 and a null ``parent_conv_id``. ``size`` is the size of the last
            turn, ``n_convs`` is the member count and ``n_children`` is the child count. Over the subtree, including
            the node itself, ``n_leaves`` counts leaves and ``saved_tokens`` sums ``(n_convs - 1) * size``.
        ends: one row per conversation (``member``), with the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        conversations_df: DataFrame,
        capacity: int = 1 << 17,
        segment_turns: int = 512,
    ) -> PrefixTrie:
        """Build a trie from ``conv_id, turn, role, text`` rows. See ``encode_turns`` for nulls, ties and duplicates."""
        return cls.from_turns(encode_turns(conversations_df), capacity, segment_turns)

    @classmethod
    def from_turns(
        cls, turns_df: DataFrame, capacity: int = 1 << 17, segment_turns: int = 512
    ) -> PrefixTrie:
        """Build a trie from rows with the ``encode_turns`` output schema.

        A row with depth 0 declares a conversation that may have no turns. Empty input yields no nodes, not even a
        root. A container bursts when it exceeds ``capacity`` turns, and each row holds at most ``segment_turns``
        turns of a conversation. Neither limit affects the result.
        """
        segments_df = _split_into_segments(turns_df, segment_turns)
        if not segments_df.filter("base > 0").isEmpty():
            segments_df = _link_segments(segments_df, capacity, segment_turns)
        nodes_df = _build_forest(segments_df, capacity)
        # A conversation's last segment is the one that is not full.
        last_segments_df = segments_df.filter(_n_cells() <= segment_turns).select(
            col("conv_id").alias("member"), _path_key()
        )
        ends_df = lookup(
            last_segments_df,
            nodes_df.filter("key IS NOT NULL").select("key", "conv_id", "depth"),
            "key",
        )
        return cls(
            nodes_df.filter("depth > base OR base = 0").select(*_NODE_COLUMNS),
            ends_df.drop("key"),
        )

    def end_digests(self, block_size: int = 256) -> DataFrame:
        """Return ``conv_id, depth, ends_sha256`` for each terminal node, for comparing tries.

        The digest covers the decimal ids of the conversations ending at the node, sorted ascending and joined by
        commas. For skewed nodes, the ids are sorted and serialised in blocks across many tasks. SHA-256 cannot be
        parallelised, so a single task then hashes the node's blocks incrementally.
        """
        node_key = ["conv_id", "depth"]
        blocks_df = collect_blocks(
            materialize(self.ends, "ends"),
            node_key,
            {"member": "members"},
            "n_members",
            block_size,
        )
        serialized_df = blocks_df.select(
            *node_key,
            "block_no",
            array_join(col("members").cast("array<string>"), ",").alias("ids"),
        )
        sorted_df = (
            serialized_df.repartition(*node_key)
            .sortWithinPartitions(*node_key, "block_no")
            .drop("block_no")
        )
        return map_batches(
            sorted_df, _digest_blocks, "conv_id long, depth long, ends_sha256 string"
        )


def _digest(value: Column) -> Column:
    return substring(unhex(sha2(value, 256)), 1, _ID_BYTES)


def _path_key() -> Column:
    return _digest(col("path")).alias("key")


def _n_cells() -> Column:
    return expr(f"int(octet_length(path) div {_CELL_DTYPE.itemsize})")


def _encode_cell(turn_id: Column, size: Column) -> Column:
    return concat(
        turn_id, unhex(lpad(F.hex(size), 2 * _CELL_DTYPE["size"].itemsize, "0"))
    )


def _first_cells(count: Column) -> Column:
    return substring("path", 1, count * _CELL_DTYPE.itemsize)


def _cells_after(count: Column) -> Column:
    return substr("path", count * _CELL_DTYPE.itemsize + 1)


def _split_into_segments(turns_df: DataFrame, length: int) -> DataFrame:
    """Split conversations into entries, each a root cell at depth ``base`` followed by up to ``length`` turns.

    A full segment is always followed by another, which may have no turns.
    """
    depth = col("depth")
    current_base = greatest(depth - 1 - (depth - 1) % length, lit(0))
    next_base = depth - depth % length
    exploded_df = turns_df.withColumn(
        "base", explode(sequence(current_base, next_base, lit(length)))
    )
    cell = when(
        depth > col("base"),
        struct("depth", _encode_cell(col("turn_id"), col("size")).alias("cell")),
    )
    grouped_df = exploded_df.groupBy("conv_id", "base").agg(
        sort_array(collect_list(cell))["cell"].alias("cells")
    )
    path = concat(
        lit(bytes(_CELL_DTYPE.itemsize)),
        unhex(array_join(transform("cells", lambda c: F.hex(c)), "")),
    )
    segments_df = materialize(
        grouped_df.select("conv_id", col("base").cast("long"), path.alias("path")),
        "segments",
    )
    return segments_df.withColumns(
        {"n_convs": lit(1), **dict.fromkeys(_SUBTREE_COLUMNS, lit(0))}
    )


def _link_segments(segments_df: DataFrame, capacity: int, length: int) -> DataFrame:
    """Link the segments of long conversations so that each can be inserted independently.

    Each continuation segment's root cell gets an id derived from all preceding turns. The continuation segments
    are then built into tries once. Each node's aggregates are attributed to its minimum member and propagated to
    that member's earlier segments.
    """
    hash_cols = {
        f"mark_{seed}": xxhash64(lit(seed), "base", "path").cast("decimal(20)")
        for seed in range(2)
    }
    is_long = (col("base") > 0) | (_n_cells() > length)
    root_cell = _encode_cell(_digest(concat_ws(" ", "base", *hash_cols)), lit(0))
    path = when(col("base") > 0, concat(root_cell, _cells_after(lit(1)))).otherwise(
        col("path")
    )
    linked_df = running_totals(
        segments_df.filter(is_long), ["conv_id"], ["base"], hash_cols
    )
    linked_df = materialize(
        linked_df.select("conv_id", "base", "n_convs", path.alias("path")), "segments"
    )

    stats_df = _build_forest(
        linked_df.filter("base > 0").withColumns(
            dict.fromkeys(_SUBTREE_COLUMNS, lit(0))
        ),
        capacity,
    )
    stats_df = stats_df.groupBy("conv_id", (col("base") - length).alias("base")).agg(
        F.sum(expr("if(depth = base, n_children, 0)")).alias("n_children"),
        count_if(expr(f"n_children = 0 AND depth < base + {length}")).alias("leaves"),
        F.sum(expr("(n_convs - 1) * size")).alias("saved"),
    )
    joined_df = (
        linked_df.join(stats_df, ["conv_id", "base"], "left")
        .fillna(0)
        .withColumn("backwards", -col("base"))
    )
    totals_df = running_totals(
        joined_df,
        ["conv_id"],
        ["backwards"],
        {"n_leaves": "leaves", "saved_tokens": "saved"},
    )
    subtree_totals = {
        "n_leaves": expr("n_leaves + leaves"),
        "saved_tokens": expr("saved_tokens + saved"),
    }
    return segments_df.filter(~is_long).union(
        materialize(
            totals_df.withColumns(subtree_totals).select(segments_df.columns),
            "segments",
        )
    )


def _build_forest(paths_df: DataFrame, capacity: int) -> DataFrame:
    """Build one trie per root cell and return the nodes. Terminal nodes carry their path's ``key``."""
    sum_exprs = (F.sum(name).alias(name) for name in ("n_convs", *_SUBTREE_COLUMNS))
    entries_df = _burst_containers(
        paths_df.groupBy("base", "path").agg(
            F.min("conv_id").alias("conv_id"), *sum_exprs
        ),
        capacity,
    )
    in_container = col("top") < _n_cells()
    n_cells, n_burst_entries = entries_df.agg(
        total(_n_cells()), count_if(col("top") > 0)
    ).first()
    nodes_df = _swept(
        entries_df.filter(in_container),
        choose_partition_count(entries_df, n_cells, capacity),
    )
    if not n_burst_entries:
        return nodes_df

    is_container_root = octet_length("stem") > 0
    summaries_df = nodes_df.filter(is_container_root).withColumns(
        {"path": col("stem"), "n_children": lit(1)}
    )
    heads_df = _build_forest(
        union_all([summaries_df, entries_df.filter(~in_container)]), capacity
    )
    parents_df = heads_df.filter("key IS NOT NULL").selectExpr(
        "key AS parent", "conv_id AS parent_conv_id"
    )
    roots_df = (
        nodes_df.filter(is_container_root)
        .drop("parent_conv_id")
        .withColumn("parent", _digest(col("stem")))
    )
    return union_all(
        [
            heads_df,
            nodes_df.filter(~is_container_root),
            lookup(roots_df, parents_df, "parent").drop("parent"),
        ]
    )


def _burst_containers(entries_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``top``, the number of heads on each entry's path. The entry's container starts at the next cell.

    Each iteration computes the size of an entry's current container and of those it would move to over several
    bursts, then assigns it to the first that is not oversized. Long shared prefixes therefore need few iterations.
    """
    assigned_dfs = []
    start_depth = 0
    end_depth = _INITIAL_LOOKAHEAD
    top = col("top")
    while True:
        max_depth = least(_n_cells(), lit(end_depth))
        candidates_df = entries_df.withColumn(
            "top", explode(sequence(lit(start_depth), max_depth))
        )
        candidates_df = candidates_df.withColumn("head", _digest(_first_cells(top + 1)))
        sizes_df = (
            candidates_df.filter(top < max_depth)
            .groupBy("head")
            .agg(F.sum(_n_cells()).alias("load"), F.count("*").alias("n"))
        )
        oversized_df = materialize(
            sizes_df.filter(f"load > {capacity} AND n > 1").select("head"), "heads"
        )
        candidates_df = lookup(
            candidates_df, oversized_df.withColumn("bursts", lit(True)), "head"
        )
        candidates_df = candidates_df.filter(
            isnull("bursts") | (top == max_depth)
        ).withColumn("head", _digest(_first_cells(top)))
        candidates_df = lookup(
            candidates_df, oversized_df.withColumn("is_reached", lit(True)), "head"
        )
        reassigned_df = materialize(
            candidates_df.filter(f"is_reached OR top = {start_depth}").drop(
                "head", "bursts", "is_reached"
            ),
            "moved",
        )

        is_pending = (top == end_depth) & (top < _n_cells())
        assigned_dfs.append(reassigned_df.filter(~is_pending))
        entries_df = reassigned_df.filter(is_pending).drop("top")
        start_depth = end_depth
        end_depth = 2 * end_depth
        if entries_df.isEmpty():
            return union_all(assigned_dfs)


def _swept(entries: DataFrame, n_shards: int) -> DataFrame:
    top = col("top")
    suffixes_df = entries.select(
        pmod(xxhash64(_first_cells(top + 1)), n_shards).alias("shard"),
        _first_cells(top).alias("stem"),
        _cells_after(top).alias("suffix"),
        _path_key(),
        *(name for name in entries.columns if name != "path"),
    )
    return materialize(
        map_groups(suffixes_df, ["shard"], _sweep_shard, _SWEEP_SCHEMA), "nodes"
    )


def _sweep_shard(shard: pa.Table) -> Columns:
    """Build the nodes for a shard's containers. Each container root carries its prefix in ``stem`` and no parent yet.

    After sorting the suffixes, a cell starts a new node unless it lies within the prefix shared with the previous
    suffix. In level order, each node's cells (one per entry passing through it) are then contiguous.
    """
    shard = shard.sort_by(
        [("stem", "ascending"), ("suffix", "ascending")]
    ).combine_chunks()
    columns = {
        name: shard[name].to_numpy()
        for name in ("conv_id", "base", "top", "n_convs", *_SUBTREE_COLUMNS)
    }
    cells, offsets = from_binary(shard["suffix"], _CELL_DTYPE)
    entry_idx = offsets_to_segment_ids(offsets)
    positions = np.arange(len(cells))
    level = positions - offsets[entry_idx]
    last_cells = offsets[1:] - 1

    is_node_start = (
        level >= _common_prefix_lengths(cells, offsets, shard["stem"])[entry_idx]
    )
    level_order = np.argsort(level, kind="stable")
    node_offsets = np.append(np.flatnonzero(is_node_start[level_order]), len(cells))
    node_starts = level_order[node_offsets[:-1]]
    node_idx = np.empty(len(cells), np.int64)
    node_idx[level_order] = offsets_to_segment_ids(node_offsets)
    is_container_root = level[node_starts] == 0
    parent_idx = node_idx[node_starts - 1]
    end_nodes = node_idx[last_cells]

    def sum_subtrees(
        node_values: np.ndarray, descendant_totals: np.ndarray
    ) -> np.ndarray:
        cell_values = np.zeros(len(cells), np.int64)
        cell_values[node_starts] = node_values
        cell_values[last_cells] += descendant_totals
        prefix_sums = np.cumsum(cell_values)
        return segment_sums(
            (prefix_sums[last_cells][entry_idx] - prefix_sums + cell_values)[
                level_order
            ],
            node_offsets,
        )

    min_conv_ids = np.minimum.reduceat(
        columns["conv_id"][entry_idx[level_order]], node_offsets[:-1]
    )
    n_convs = segment_sums(columns["n_convs"][entry_idx[level_order]], node_offsets)
    sizes = cells["size"][node_starts].astype(np.int64)
    n_children = np.bincount(parent_idx[~is_container_root], minlength=len(node_starts))
    n_children[end_nodes] += columns["n_children"]
    end_entry_idx = np.full(len(node_starts), -1)
    end_entry_idx[end_nodes] = np.arange(len(shard))
    return {
        "conv_id": min_conv_ids,
        "depth": (columns["base"] + columns["top"])[entry_idx[node_starts]]
        + level[node_starts],
        "parent_conv_id": pa.array(min_conv_ids[parent_idx], mask=is_container_root),
        "size": sizes,
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": sum_subtrees(
            n_children == 0, columns["n_leaves"] * (n_children[end_nodes] > 0)
        ),
        "saved_tokens": sum_subtrees((n_convs - 1) * sizes, columns["saved_tokens"]),
        "base": columns["base"][entry_idx[node_starts]],
        "key": shard["key"].take(pa.array(end_entry_idx, mask=end_entry_idx < 0)),
        "stem": shard["stem"]
        .take(pa.array(entry_idx[node_starts], mask=~is_container_root))
        .fill_null(b""),
    }


def _common_prefix_lengths(
    cells: np.ndarray, offsets: np.ndarray, stems: pa.ChunkedArray
) -> np.ndarray:
    """Return each sorted suffix's common prefix length, in cells, with the previous one, or 0 if their stems differ."""
    lengths = np.diff(offsets)
    entry_idx = offsets_to_segment_ids(offsets)
    level = np.arange(len(cells)) - offsets[entry_idx]
    max_lengths = np.append(
        0,
        np.minimum(lengths[1:], lengths[:-1])
        * pc.equal(stems[1:], stems[:-1]).to_numpy(),
    )
    prev_idx = np.arange(len(cells)) - np.append(0, lengths[:-1])[entry_idx]
    first_mismatch = np.minimum.reduceat(
        np.where(cells != cells[prev_idx], level, len(cells)), offsets[:-1]
    )
    return np.minimum(max_lengths, first_mismatch)


def _digest_blocks(batches: Batches) -> Iterator[Columns]:
    """Compute the SHA-256 digest of each node's consecutive blocks, which may span batches."""

    def hash_blocks(blocks: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for block_idx, (_, _, ids) in enumerate(blocks):
            hasher.update((f",{ids}" if block_idx else ids).encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (*node_key, hash_blocks(blocks))
        for node_key, blocks in groupby(rows, key=lambda row: row[:2])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(zip(("conv_id", "depth", "ends_sha256"), zip(*chunk)))
