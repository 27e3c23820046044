"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices.

Only line hashes are shuffled. Their counts are stored in shards indexed by a minimal perfect hash and looked up
from each document's partition, which avoids exploding texts into rows and reassembling them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starcast.llm.arrays import (
    from_binary,
    downcast_unsigned,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from starcast.llm.frames import (
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    restore_columns,
    extend_schema,
    text_chunks,
)
from starcast.llm.hash_arrays import PerfectHash
from starcast.llm.sharded_map import Lookup, Probe, ShardedMap, map_with_lookups
from starcast.llm.text import xxh64
from starcast.sources.scratch import materialize

_NULL_ID_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class LineCounts(PerfectHash):
    """Fingerprint and document count for each distinct line, indexed by perfect hash slot.

    Uses about six bytes per line. ``keepers`` holds the ID of the document that retains a line, and is stored only
    for the few lines that occur in multiple documents.
    """

    fingerprints: np.ndarray
    counts: np.ndarray
    shared_slots: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> LineCounts:
        index = PerfectHash.of(hashes)
        order = np.argsort(index.find(hashes)[1])
        counts, owner_ids = (column[order] for column in columns)
        shared_slots = np.flatnonzero(counts > 1)
        arrays = (
            _fingerprints(hashes[order]),
            downcast_unsigned(counts),
            shared_slots,
            owner_ids[shared_slots],
        )
        return cls(index.bitmap, index.ranks, index.level_offsets, *arrays)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return each line's document count and owning document ID. Fingerprints filter out unindexed lines."""
        hits, slots = self.find(hashes)
        is_known = self.fingerprints[slots] == _fingerprints(hashes[hits])
        hits, slots = hits[is_known], slots[is_known]
        values = np.zeros((len(hashes), 2), np.int64)
        values[hits, 0] = self.counts[slots]
        is_shared = values[hits, 0] > 1
        values[hits[is_shared], 1] = self.keepers[
            np.searchsorted(self.shared_slots, slots[is_shared])
        ]
        return values


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


@dataclass(frozen=True)
class _Lines:
    """All ``lines`` in a chunk, grouped into documents by ``offsets``.

    ``places``, ``hashes`` and ``doc_ids`` hold the index, key hash and document ID of each line that meets the
    minimum length.
    """

    lines: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, min_length: int) -> _Lines:
        split = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines = split.flatten()
        offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        data, key_offsets = from_binary(keys)
        doc_ids = (
            chunk["id"]
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[offsets_to_segment_ids(offsets)[indices]]
        )
        return cls(
            lines,
            offsets,
            indices,
            xxh64(data, key_offsets[indices], key_offsets[indices + 1]),
            doc_ids,
        )


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    lines_per_shard: int = 1_000_000,
) -> DataFrame:
    """Remove shared lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. If a key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents, it is removed from all but the one with the largest ``doc_id``, which keeps every occurrence.
    Keys are compared by 64-bit hash.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id`` count as one
    document, and null IDs sort lowest. No rows are dropped, and empty input gives empty output. Other columns are
    preserved unless an added column has the same name. There is no limit on text or line length.
    """
    if min_documents < 2:
        raise ValueError("A line is shared by two documents at least")
    input_df = isolate_columns(docs, "text", id=col("doc_id").cast("long"))

    def hash_lines(batches: Batches) -> Iterable[Columns]:
        for chunk in text_chunks(batches):
            lines = _Lines.of(chunk, min_length)
            yield {"hash": lines.hashes.view(np.int64), "id": lines.doc_ids}

    def deduplicate_lines(chunks: Batches, lookup_counts: Lookup) -> Iterable[Columns]:
        for chunk in chunks:
            lines = _Lines.of(chunk, min_length)
            counts, owner_ids = lookup_counts(lines.hashes).T
            keep_mask = np.ones(len(lines.lines), bool)
            keep_mask[lines.places] = (counts < min_documents) | (
                owner_ids == lines.doc_ids
            )
            n_lines = np.diff(lines.offsets)
            n_kept = segment_sums(keep_mask, lines.offsets)
            kept_lines = pa.ListArray.from_arrays(
                lengths_to_offsets(n_kept),
                lines.lines.filter(keep_mask),
                mask=chunk["text"].is_null(),
            )
            text = pc.binary_join(kept_lines, pa.scalar("\n", lines.lines.type))
            yield {
                **batch_to_columns(chunk),
                "text": text,
                "n_lines": n_lines,
                "n_dropped": n_lines - n_kept,
            }

    line_doc_pairs = map_batches(
        input_df.select("id", "text"), hash_lines, "hash long, id long"
    ).distinct()
    line_counts = line_doc_pairs.groupBy("hash").agg(
        count("*").alias("count"), F.max("id").alias("keeper")
    )
    line_counts = materialize(line_counts, "lines")
    index = ShardedMap.build(
        line_counts, "line-counts", LineCounts, line_counts.count(), lines_per_shard
    )
    probe = Probe(index, lambda chunk: _Lines.of(chunk, min_length).hashes)
    result = map_with_lookups(
        input_df,
        deduplicate_lines,
        extend_schema(input_df, "n_lines long, n_dropped long"),
        [probe],
    )
    return restore_columns(result, docs, "n_lines", "n_dropped")
