"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.arrays import row_hashes, stable_argsort
from starcast.llm.frames import text_chunks
from starcast.llm.hash_arrays import PerfectHash, SortedMap
from starcast.llm.neighbors import nearby_blocks
from starcast.llm.text import Words, xxh64
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, split_words

text_lists = st.lists(
    st.none() | st.text() | st.text(" \t\nAb é") | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=8,
)


@settings(deadline=None)
@given(text_lists)
def test_tokenization_matches_regex(batch):
    tokenized = Words.of(pa.array(["sliced off", *batch], pa.string())[1:], lower=True)
    for words in (tokenized, tokenized.single_spaced()):
        tokens = [
            words.data[start:end].tobytes().decode()
            for start, end in zip(words.starts, words.ends)
        ]
        tokens_by_text = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert tokens_by_text == [split_words(ascii_lower(text)) for text in batch]


def test_span_hashes_match_xxh64_at_every_length():
    data = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    expected = [
        xxhash.xxh64_intdigest(data[start:].tobytes(), 42) for start in range(101)
    ]
    assert xxh64(data, np.arange(101), np.full(101, 100)).tolist() == expected


def test_argsort_is_stable_when_keys_differ_only_in_low_bits():
    keys = np.random.default_rng(0).integers(0, 50, 1000).astype(np.uint64) + np.uint64(
        2**63
    )
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_chunking_emits_each_row_once_without_splitting_long_texts():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in text_chunks([batch, batch[:0]], limit=10)
    ]
    assert chunks == [["a" * 6, None, "b" * 6], ["c" * 50], ["", "d"]]


@pytest.mark.parametrize("compact", [False, True])
@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
def test_sorted_map_returns_stored_values_and_zero_for_missing_keys(size, compact):
    keys = np.arange(2 * size + 5)
    sorted_map = SortedMap.build(
        row_hashes([keys[:size]]), [keys[:size] + 1, -keys[:size] % 3], compact
    )
    expected = np.column_stack([keys + 1, -keys % 3]) * (keys < size)[:, None]
    np.testing.assert_array_equal(sorted_map.get(row_hashes([keys])), expected)


@pytest.mark.parametrize("size", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    hashes = row_hashes([np.arange(size)])
    index = PerfectHash.of(hashes)
    assert sorted(index.find(hashes)[1]) == list(range(size))
    assert index.bitmap.nbytes + index.ranks.nbytes <= 64 + size * 6 / 8


def test_nearby_blocks_cover_each_neighbor_pair_once_and_prune_most_others():
    points = np.random.default_rng(0).integers(0, 40, (5, 600))
    indices = np.arange(600)
    pair_counts = np.zeros((600, 600), int)
    for left, right in nearby_blocks(points, indices, indices, reach=3, max_pairs=200):
        pair_counts[np.ix_(left, right)] += 1
    is_neighbor = np.abs(points[:, :, None] - points[:, None, :]).max(axis=0) <= 3
    assert (pair_counts[is_neighbor] == 1).all()
    assert pair_counts.max() == 1 and pair_counts.mean() < 0.1
