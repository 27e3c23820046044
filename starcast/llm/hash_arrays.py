"""Read-only maps from 64-bit hashes to values, backed by flat arrays that can be memory-mapped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starcast.llm.arrays import (
    chained,
    factorize,
    downcast_unsigned,
    lengths_to_offsets,
    row_hashes,
    stable_argsort,
)


@dataclass(frozen=True)
class SortedHashes:
    """Hashes in ascending order, with a prefix directory that limits binary search to a few steps.

    ``keys`` stores either full hashes or only the 32 bits after the directory prefix. Truncation halves
    the size, at a false positive rate of about three in a billion.
    """

    directory: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, sorted_hashes: np.ndarray, per_bucket: float = 1, shortened: bool = False
    ) -> SortedHashes:
        prefix_bits = max(1, int(len(sorted_hashes) / per_bucket).bit_length())
        directory = lengths_to_offsets(
            np.bincount(
                (sorted_hashes >> (64 - prefix_bits)).view(np.int64),
                minlength=1 << prefix_bits,
            )
        )
        return cls(
            downcast_unsigned(directory),
            (
                (sorted_hashes >> (32 - prefix_bits)).astype(np.uint32)
                if shortened
                else sorted_hashes
            ),
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their positions in ``keys``."""
        prefix_bits = len(self.directory).bit_length() - 1
        buckets = (hashes >> (64 - prefix_bits)).view(np.int64)
        positions = self.directory.take(buckets)
        sizes = self.directory[1:].take(buckets) - positions
        candidates = np.flatnonzero(sizes > 0)
        positions = positions[candidates].astype(np.int64)
        sizes = sizes[candidates].astype(np.int64)
        search_keys = hashes[candidates]
        if self.keys.dtype == np.uint32:
            search_keys = (search_keys >> (32 - prefix_bits)).astype(np.uint32)
        for _ in range((int(sizes.max(initial=1)) - 1).bit_length()):
            half = sizes >> 1
            positions += half * (
                self.keys.take(positions + half, mode="clip") <= search_keys
            )
            sizes -= half
        matches = np.flatnonzero(self.keys.take(positions) == search_keys)
        return candidates[matches], positions[matches]


@dataclass(frozen=True)
class SortedMap(SortedHashes):
    """A map from hashes to rows of integers. Rows are dictionary-encoded because counts repeat often."""

    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, columns: Sequence[np.ndarray], compact: bool = False
    ) -> SortedMap:
        """Map distinct hashes to their values in ``columns``. A ``compact`` map truncates its keys to 32 bits."""
        order = stable_argsort(hashes)
        index = SortedHashes.of(
            hashes[order], per_bucket=16 if compact else 2, shortened=compact
        )
        codes, distinct_indices = factorize(
            row_hashes(column.view(f"u{column.itemsize}") for column in columns)
        )
        rows = np.pad(
            np.stack([column[distinct_indices] for column in columns], axis=1),
            [(1, 0), (0, 0)],
        )
        return cls(
            index.directory, index.keys, downcast_unsigned(codes + 1)[order], rows
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash. Missing hashes map to the first row, which is all zeros."""
        matches, positions = self.find(hashes)
        codes = np.zeros(len(hashes), np.int64)
        codes[matches] = self.codes.take(positions)
        return self.rows.take(codes, axis=0)

    def row_counts(self) -> np.ndarray:
        """Count the keys that map to each of the distinct ``rows``."""
        return np.bincount(self.codes, minlength=len(self.rows))


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash that maps n known hashes to slots 0 to n - 1, using about five bits per key.

    Implemented as a cascade of bitmaps (Limasset et al., 2017). At each level, a hash sets its bit if it
    has no collision, and colliding hashes move to the next level. A hash's slot is the rank of its bit,
    that is, the number of set bits before it.
    """

    bitmap: np.ndarray
    ranks: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        levels, pending = [], np.unique(hashes)
        while len(pending):
            n_bits = -(-2 * len(pending) // 64) * 64
            bit_positions = _level_bits(pending, len(levels), n_bits)
            levels.append(np.bincount(bit_positions, minlength=n_bits) == 1)
            pending = pending[~levels[-1][bit_positions]]
        bitmap = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        level_offsets = lengths_to_offsets(
            np.array([len(level) for level in levels], np.int64)
        )
        return PerfectHash(
            bitmap,
            downcast_unsigned(lengths_to_offsets(np.bitwise_count(bitmap))),
            level_offsets,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their slots. An unknown hash may match any slot."""
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            bit_positions = start + _level_bits(hashes[pending], level, end - start)
            shifted_words = self.bitmap[bit_positions >> 6] << (
                63 - (bit_positions & 63)
            ).view(np.uint64)
            is_set = shifted_words >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[bit_positions[is_set] >> 6].astype(np.int64)
                + np.bitwise_count(shifted_words[is_set])
                - 1
            )
            pending = pending[~is_set]
            if not len(pending):
                break
        matches = np.flatnonzero(slots >= 0)
        return matches, slots[matches]


def _level_bits(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (chained(hashes, np.array([level])) % n_bits).view(np.int64)
