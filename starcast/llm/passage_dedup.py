"""Deduplication of long passages using a sparse suffix array.

Each window of ``min_words`` words selects a minimiser: the shorter n-gram (seed) within it that has the lowest
hash. Identical windows select the same offset, so only suffixes starting at minimisers are needed, about one
in thirteen. Suffixes with a repeated seed are sorted, adjacent ones are compared, and each match is extended
in both directions. Overlapping matches are merged into passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.llm.arrays import (
    chained,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_rows,
    concat_ranges,
    row_hashes,
    run_offsets,
    segment_sums,
    reduce_sliding_windows,
    to_binary,
    unpack_rows,
)
from starcast.llm.frames import (
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    map_groups,
    choose_partition_count,
    restore_columns,
    extend_schema,
    text_chunks,
)
from starcast.llm.hash_arrays import SortedMap
from starcast.llm.sharded_map import Lookup, Probe, ShardedMap, map_with_lookups
from starcast.llm.text import Words
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

_SUFFIX_BATCH_SIZE = 30_000
_SEEDS_PER_SHARD = 1_000_000

# Documents are keyed by ``rank`` (the id) and ``digest`` (a hash of the id and text).
_DOCUMENT_KEY_COLUMNS = ["rank", "digest"]
_SUFFIXES_SCHEMA = (
    "rank long, digest long, place int, seed long, part long, split boolean, "
    "first_window int, n_windows int, left binary, right binary"
)
_MATCHES_SCHEMA = (
    "rank long, digest long, start int, end int, is_copy boolean, window long"
)
_RESULT_SCHEMA = "n_words long, n_repeated_words long, n_removed_words long, passages array<struct<start: int, end: int>>"


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    suffixes_per_task: int = 40_000,
    suffixes_per_seed: int = 4_000,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from ``text``, keeping the first occurrence.

    A word is repeated if it belongs to a window of that length that also occurs elsewhere, in any document.
    It is removed, along with its trailing whitespace, if the window occurs under a smaller ``doc_id`` or earlier
    in the same text. Words are matched exactly by hash, ignoring the whitespace between them. Adds ``n_words``,
    ``n_repeated_words``, ``n_removed_words`` and ``passages``, the repeated spans as zero-based, half-open word
    ranges. ``suffixes_per_task`` and ``suffixes_per_seed`` limit task memory and do not affect the result.

    Null, empty and shorter texts are unchanged. Rows with the same id and text count as one document and get
    the same result. Null ids sort last, and different texts with the same id are ordered by hash. Very long
    texts are searched in full. Empty input produces empty output. Other columns are preserved unless their
    names collide with an added column.
    """
    if min_words < 2:
        raise ValueError("A passage has two words at least")
    search = _SuffixSearch(min_words, suffixes_per_seed)
    rank = coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max))
    df = isolate_columns(docs, "text", rank=rank, digest=xxhash64("doc_id", "text"))

    seeds = map_batches(df.select("text"), search.seed_counts, "hash long, count long")
    repeated = materialize(
        seeds.groupBy("hash").agg(F.sum("count").alias("count")).filter("count > 1"),
        "seeds",
    )
    n_seeds, n_suffixes = repeated.agg(count("*"), zeroifnull(F.sum("count"))).first()
    probe = Probe(
        ShardedMap.build(repeated, "seed-counts", SortedMap, n_seeds, _SEEDS_PER_SHARD),
        search.seeds,
    )
    suffixes = map_with_lookups(
        df.select(*_DOCUMENT_KEY_COLUMNS, "text"),
        search.suffixes,
        _SUFFIXES_SCHEMA,
        [probe],
    )

    n_tasks = choose_partition_count(df, n_suffixes, suffixes_per_task)
    bucketed = suffixes.withColumn("task", pmod(xxhash64("seed", "part"), lit(n_tasks)))
    matches = materialize(
        map_groups(bucketed, ["task"], search.matches, _MATCHES_SCHEMA, n_tasks),
        "matches",
    )
    spans = matches.filter("window IS NULL").unionByName(
        _matches_across_tasks(matches.filter("window IS NOT NULL"))
    )

    # Spans starting in the same block of ``min_words`` words overlap. Merging leaves at most two per document block.
    grouped_spans = spans.groupBy(
        *_DOCUMENT_KEY_COLUMNS,
        "is_copy",
        expr(f"start div {min_words}").alias("stretch"),
    )
    merged = grouped_spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    doc_spans = merged.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        collect_list(struct("start", "end", "is_copy")).alias("spans")
    )
    with_spans = lookup(df, doc_spans, _DOCUMENT_KEY_COLUMNS).drop(
        *_DOCUMENT_KEY_COLUMNS
    )
    deduplicated = map_batches(
        with_spans,
        _remove_duplicate_spans,
        extend_schema(with_spans.drop("spans"), _RESULT_SCHEMA),
    )
    return restore_columns(
        deduplicated, docs, "n_words", "n_repeated_words", "n_removed_words", "passages"
    )


@dataclass(frozen=True)
class _Minimisers:
    """The minimisers of a chunk, each with its word position, seed hash and the range of windows that select it.

    ``symbols`` holds the 32-bit hash of every word, and ``text_offsets`` marks the text boundaries within it.
    """

    symbols: np.ndarray
    text_offsets: np.ndarray
    places: np.ndarray
    seeds: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


@dataclass(frozen=True)
class _SuffixSearch:
    min_words: int
    suffixes_per_seed: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its seed, left and right combined."""
        return self.min_words // 2

    def _minimisers(self, chunk: pa.RecordBatch) -> _Minimisers:
        """Find each window's minimiser. Ties go to the leftmost seed, so the choice depends only on the window."""
        words = Words.of(chunk["text"])
        hashes = words.hashes()
        seeds = reduce_sliding_windows(hashes, self.min_words - self.reach, chained)
        minima = reduce_sliding_windows(
            seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64),
            self.reach + 1,
            np.minimum,
        )
        windows = concat_ranges(
            words.offsets[:-1],
            np.maximum(np.diff(words.offsets) - self.min_words + 1, 0),
        )
        min_positions = (minima[windows] & 0xFFFFFFFF).view(np.int64)
        runs = run_offsets(min_positions)
        positions = min_positions[runs[:-1]]
        symbols = hashes.astype(np.uint32)
        return _Minimisers(
            symbols,
            words.offsets,
            positions,
            seeds[positions],
            windows[runs[:-1]],
            np.diff(runs),
        )

    def seeds(self, chunk: pa.RecordBatch) -> np.ndarray:
        return self._minimisers(chunk).seeds

    def seed_counts(self, batches: Batches) -> Iterable[Columns]:
        for chunk in text_chunks(batches):
            seeds, counts = np.unique(self.seeds(chunk), return_counts=True)
            yield {"hash": seeds.view(np.int64), "count": counts}

    def suffixes(self, chunks: Batches, count_lookup: Lookup) -> Iterable[Columns]:
        """Yield suffixes whose seed is repeated, with left and right context words ordered outwards from the seed.

        Very frequent seeds are salted to split their suffixes into multiple parts.
        """
        for chunk in chunks:
            minimisers = self._minimisers(chunk)
            counts = count_lookup(minimisers.seeds)[:, 0]
            repeated_idx = np.flatnonzero(counts > 1)
            for idx in np.array_split(
                repeated_idx, 1 + len(repeated_idx) // _SUFFIX_BATCH_SIZE
            ):
                yield self._suffix_rows(
                    chunk,
                    minimisers,
                    idx,
                    n_parts=-(-counts[idx] // self.suffixes_per_seed),
                )

    def _suffix_rows(
        self,
        chunk: pa.RecordBatch,
        minimisers: _Minimisers,
        idx: np.ndarray,
        n_parts: np.ndarray,
    ) -> Columns:
        positions = minimisers.places[idx]
        first_windows = minimisers.first_windows[idx]
        n_windows = minimisers.n_windows[idx]
        text_idx = np.searchsorted(minimisers.text_offsets, positions, side="right") - 1
        max_left = positions - first_windows

        def pack_context(
            starts: np.ndarray, direction: int, lengths: np.ndarray
        ) -> pa.Array:
            # Zero out words not covered by any of the suffix's windows to improve compression.
            distances = np.arange(self.reach)
            words = minimisers.symbols.take(
                starts[:, None] + direction * distances, mode="clip"
            )
            return pack_rows(words * (distances < lengths[:, None]))

        return {
            **{name: chunk[name].take(text_idx) for name in _DOCUMENT_KEY_COLUMNS},
            "place": positions - minimisers.text_offsets[text_idx],
            "seed": minimisers.seeds[idx].view(np.int64),
            "part": row_hashes([chunk["digest"].to_numpy()[text_idx], positions]).view(
                np.int64
            )
            % n_parts,
            "split": n_parts > 1,
            "first_window": first_windows - minimisers.text_offsets[text_idx],
            "n_windows": n_windows,
            "left": pack_context(positions - 1, -1, max_left),
            "right": pack_context(
                positions + self.min_words - self.reach,
                1,
                self.reach - max_left + n_windows - 1,
            ),
        }

    def matches(self, table: pa.Table) -> Columns:
        """Find the repeated spans among one task's suffixes.

        A window consists of a seed plus left and right context. Two windows are equal if their suffixes match
        over that context in both directions. For salted seeds, the first occurrence of each distinct window is
        also emitted with its hash in ``window``, so it can be compared across parts.
        """
        table = table.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY_COLUMNS, "place")]
        )
        columns = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name not in ("left", "right")
        }
        unique_idx = run_offsets(columns["rank"], columns["digest"], columns["place"])[
            :-1
        ]
        columns = {name: values[unique_idx] for name, values in columns.items()}
        left, right = (
            unpack_rows(table[side], np.uint32)[unique_idx]
            for side in ("left", "right")
        )

        suffix_idx = np.repeat(np.arange(len(unique_idx)), columns["n_windows"])
        starts = concat_ranges(columns["first_window"], columns["n_windows"])
        n_left = columns["place"][suffix_idx] - starts
        left_groups = _common_prefix_groups(columns["seed"], left)[n_left, suffix_idx]
        right_groups = _common_prefix_groups(columns["seed"], right)[
            self.reach - n_left, suffix_idx
        ]
        window_keys = (n_left * len(unique_idx) + left_groups) * len(
            unique_idx
        ) + right_groups
        _, first_idx, codes, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated = counts[codes] > 1
        is_copy = first_idx[codes] != np.arange(len(window_keys))

        runs = run_offsets(suffix_idx, is_repeated, is_copy)
        run_firsts, run_lasts = (
            endpoints[is_repeated[runs[:-1]]] for endpoints in (runs[:-1], runs[1:] - 1)
        )
        salted_idx = first_idx[columns["split"][suffix_idx[first_idx]]]
        contexts = (left, n_left[salted_idx]), (right, self.reach - n_left[salted_idx])
        context_hashes = [
            _prefix_hashes(words)[lengths, suffix_idx[salted_idx]]
            for words, lengths in contexts
        ]
        window_hashes = row_hashes(
            [columns["seed"][suffix_idx[salted_idx]], *context_hashes]
        ).view(np.int64)
        span_firsts = np.concatenate([run_firsts, salted_idx])
        span_lasts = np.concatenate([run_lasts, salted_idx])
        return {
            **{
                name: columns[name][suffix_idx[span_firsts]]
                for name in _DOCUMENT_KEY_COLUMNS
            },
            "start": starts[span_firsts],
            "end": starts[span_lasts] + self.min_words,
            "is_copy": is_copy[span_firsts],
            "window": pa.concat_arrays(
                [pa.nulls(len(run_firsts), pa.int64()), pa.array(window_hashes)]
            ),
        }


def _common_prefix_groups(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return ``group_ids[n, i]``, equal for suffixes with the same seed and the same first ``n`` of ``words``.

    Sorts the suffixes and computes the longest common prefix (LCP) of each adjacent pair.
    """
    keys = np.column_stack([seeds.view(np.uint32).reshape(-1, 2), words])
    order = np.argsort(keys.view(f"S{keys.shape[1] * 4}").ravel())
    keys = keys[order]
    lcp_lengths = (
        np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 2
    )
    group_ids = np.zeros((words.shape[1] + 1, len(keys)), np.int64)
    group_ids[:, order[1:]] = np.cumsum(
        lcp_lengths < np.arange(len(group_ids))[:, None], axis=1
    )
    return group_ids


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Return ``hashes[n, i]``, the hash of the first ``n`` words of row ``i``."""
    hashes = [np.ones(len(words), np.uint64)]
    for column in words.T:
        hashes.append(chained(hashes[-1], column))
    return np.array(hashes)


def _matches_across_tasks(candidates: DataFrame) -> DataFrame:
    """Given each task's first occurrence of a window, keep those that also occur in another task."""
    occurrence = struct(*_DOCUMENT_KEY_COLUMNS, "start")
    bounds = candidates.groupBy("window").agg(
        F.min(occurrence).alias("first"), F.max(occurrence).alias("last")
    )
    matches = lookup(
        candidates, bounds.filter("first != last").drop("last"), "window", "inner"
    )
    return matches.withColumn("is_copy", occurrence != col("first")).drop("first")


def _remove_duplicate_spans(batches: Batches) -> Iterable[Columns]:
    for chunk in text_chunks(batches):
        words, spans = Words.of(chunk["text"]), chunk["spans"].flatten()
        base_offsets = np.repeat(
            words.offsets[:-1], chunk["spans"].value_lengths().fill_null(0)
        )
        starts, ends = (
            base_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        is_copy = spans.field("is_copy").to_numpy(zero_copy_only=False)
        repeated_starts, repeated_ends, repeated_offsets = _merge_spans(
            starts, ends, words
        )
        removed_starts, removed_ends, removed_offsets = _merge_spans(
            starts[is_copy], ends[is_copy], words
        )

        # Also remove the separator space that ``Words`` appends to each text.
        text_ends = words.text_starts[1:] - 1
        byte_starts = words.starts[removed_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[removed_ends],
            text_ends[offsets_to_segment_ids(removed_offsets)],
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
            text_ends
        ] = False
        sizes = (
            np.diff(words.text_starts)
            - 1
            - segment_sums(byte_ends - byte_starts, removed_offsets)
        )
        texts = to_binary(words.data[keep_mask], lengths_to_offsets(sizes)).view(
            pa.large_string()
        )

        base_offsets = words.offsets[offsets_to_segment_ids(repeated_offsets)]
        bounds = [
            (positions - base_offsets).astype(np.int32)
            for positions in (repeated_starts, repeated_ends)
        ]
        passages = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield {
            **batch_to_columns(chunk),
            "text": pc.if_else(chunk["text"].is_valid(), texts, None),
            "n_words": np.diff(words.offsets),
            "n_repeated_words": segment_sums(
                repeated_ends - repeated_starts, repeated_offsets
            ),
            "n_removed_words": segment_sums(
                removed_ends - removed_starts, removed_offsets
            ),
            "passages": pa.ListArray.from_arrays(repeated_offsets, passages),
        }


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text, returning their starts, ends and per-text offsets."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(words.offsets, starts, side="right")
    runs = run_offsets(text_ids, np.cumsum(starts > np.roll(max_ends, 1)))
    return (
        starts[runs[:-1]],
        max_ends[runs[1:] - 1],
        np.searchsorted(starts[runs[:-1]], words.offsets),
    )
