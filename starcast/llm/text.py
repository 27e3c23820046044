"""Vectorized tokenization, code point extraction and XXH64 hashing of text batches. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, regexp_count, split, zeroifnull

from starcast.llm.arrays import from_binary, lengths_to_offsets, run_offsets

# Only the six ASCII whitespace characters delimit words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Spark's ``xxhash64`` seed, the five XXH64 primes, and the minimum input length for XXH64's stripe processing.
SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE = 32

ByteTest = Callable[[np.ndarray], np.ndarray]


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"{NOT_SPACE}+"))).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    return array_join(
        F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, count.cast("int")), ""
    )


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``data`` holds the UTF-8 bytes of each text followed by one space. Text ``t`` starts at byte ``text_starts[t]``
    and at word index ``offsets[t]``. ``in_word`` returns a mask of the bytes that belong to words.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    in_word: ByteTest

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, in_word: ByteTest = _is_not_space
    ) -> Words:
        """Tokenize the texts, lowercasing ASCII letters first if ``lower`` is set."""
        texts = texts.cast(pa.string()).fill_null("")
        data, text_starts = from_binary(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts) if lower else texts, "", " "
            )
        )
        boundaries = np.flatnonzero(np.diff(in_word(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            in_word,
        )

    def single_spaced(self) -> Words:
        """Return a copy with exactly one space after each word."""
        keep_mask = self.in_word(self.data)
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        bounds = lengths_to_offsets(self.ends - self.starts + 1)
        data[bounds[1:] - 1] = ord(" ")
        return Words(
            data,
            bounds[self.offsets],
            bounds[:-1],
            bounds[1:] - 1,
            self.offsets,
            self.in_word,
        )

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offset of each string."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``. Matches Spark's ``xxhash64``, but is unsigned.

    Short spans are grouped by length and hashed with NumPy. The few long spans fall back to the C library.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for run_start, run_end in pairwise(run_offsets(lengths[order])):
        spans = order[run_start:run_end]
        length = int(lengths[order[run_start]])
        if length < _STRIPE:
            hashes[spans] = _short_xxh64(lanes, starts[spans], length)
        else:
            view, bounds = memoryview(padded), zip(
                starts[spans].tolist(), ends[spans].tolist()
            )
            hashes[spans] = np.fromiter(
                (xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in bounds), np.uint64
            )
    return hashes


def _short_xxh64(lanes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    state = np.full(len(starts), SEED + _P5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(lanes[starts + offset] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    tail = lanes[starts + length // 8 * 8]
    if length & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(length & 3):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
