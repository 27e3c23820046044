"""SentencePiece encoding and decoding, using a Viterbi search vectorised over batches of words.

For a unigram model, the search maximises the sum of the piece scores. BPE has no such objective, but its
encoding is the only one in which every pair of adjacent pieces, encoded in isolation, yields the same two
pieces. Forbidding all other transitions therefore lets the same search reproduce the BPE token ids exactly.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from starcast.llm.frames import (
    SMALL_CHUNK_BYTES,
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    restore_columns,
    extend_schema,
    text_chunks,
)
from starcast.llm.hash_arrays import SortedHashes
from starcast.llm.text import decode_strings, code_points
from starcast.sources.filesystem import StoragePath

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# Limit the model file size because its lookup tables are broadcast.
_MAX_MODEL_BYTES = 16 << 20

# Span length as a multiple of the longest piece. Very long words are split into spans and searched in parallel.
_PIECES_PER_SPAN = 16

# SentencePiece scores an unknown character this far below the minimum piece score.
_UNKNOWN_PENALTY = 10

_DECODE_BATCH_SIZE = 256
_N_CHARACTER_CLASSES = 1024
_MEMO_BITS = 20
_Kind = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer for unigram or BPE models with no text normalisation and byte fallback for unknown characters."""

    tables: Broadcast[PieceTables]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceTokenizer:
        """Load and broadcast a model. Defaults to ``DEFAULT_MODEL_NAME`` in the local directory ``$TOKENIZER_DIR``."""
        file = StoragePath(
            spark,
            path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL_NAME}",
        )
        if file.size() > _MAX_MODEL_BYTES:
            raise ValueError(
                f"{file.qualified()} is too large to be a SentencePiece model"
            )
        return cls(spark.sparkContext.broadcast(PieceTables.parse(file.read_bytes())))

    def encode(self, docs_df: DataFrame, verify: bool = False) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

        If ``verify`` is set, also add ``round_trip``, indicating whether the ids decode to the original text. It is
        false only if the text is invalid UTF-8 or contains U+2581, which SentencePiece treats as a space.

        Null text yields null and empty text yields an empty array. Long texts and words are never truncated. Ties
        between unigram paths are broken in favour of the longer last piece. Rows are encoded independently, and
        empty input yields empty output. Other columns are preserved unless they share a name with an output column.
        """

        def encode_batches(batches: Batches) -> Iterable[Columns]:
            encoder = Encoder(self.tables.value)
            for chunk in text_chunks(batches, SMALL_CHUNK_BYTES):
                columns = {
                    **batch_to_columns(chunk),
                    "token_ids": encoder.encode(chunk["text"]),
                }
                if verify:
                    decoded = self.tables.value.decode(columns["token_ids"])
                    columns["round_trip"] = pc.equal(decoded, chunk["text"]).fill_null(
                        True
                    )
                yield columns

        input_df = isolate_columns(docs_df, "text")
        encoded_df = map_batches(
            input_df,
            encode_batches,
            extend_schema(
                input_df, "token_ids array<int>" + ", round_trip boolean" * verify
            ),
        )
        return restore_columns(
            encoded_df, docs_df, *encoded_df.columns[len(input_df.columns) :]
        )

    def decode(self, docs_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        A null array yields null text, and control tokens are skipped. Null or out-of-vocabulary ids decode to the
        unknown token's surface form, and invalid UTF-8 bytes become U+FFFD. Otherwise behaves like ``encode``.
        """

        def decode_batches(batches: Batches) -> Iterable[Columns]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                    yield {
                        **batch_to_columns(chunk),
                        "text": self.tables.value.decode(chunk["token_ids"]),
                    }

        input_df = isolate_columns(docs_df, "token_ids")
        return restore_columns(
            map_batches(
                input_df, decode_batches, extend_schema(input_df, "text string")
            ),
            docs_df,
            "text",
        )


@dataclass(frozen=True)
class PieceTables:
    """Lookup tables for a SentencePiece model. Arrays are indexed by piece id, except as described below.

    ``index`` holds the sorted hashes of the pieces that can be emitted, and ``ids`` holds their ids in the same
    order. ``joinable`` indicates whether characters of two ``classes`` are adjacent in any piece.
    ``merges`` is set only for BPE. It stores each piece's merge sequence as the score of each merge and the
    first and last parts before that merge.
    """

    index: SortedHashes
    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    classes: np.ndarray
    joinable: np.ndarray
    merges: tuple[np.ndarray, np.ndarray, np.ndarray] | None
    byte_ids: np.ndarray
    spellings: pa.Array
    unknown_id: int
    prefix: str

    @staticmethod
    @lru_cache(maxsize=2)
    def parse(model_bytes: bytes) -> PieceTables:
        model = ModelProto.FromString(model_bytes)
        _require_lossless(model)
        texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        scores = [piece.score for piece in model.pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if model.pieces[piece_id].type == _Kind.NORMAL
        }
        merges = None
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            vocab, merges = _merge_tables(vocab, scores)

        codepoints, offsets = code_points(texts)
        lengths = np.diff(offsets)
        hashes = np.zeros(len(texts), np.uint64)
        for pos in range(lengths.max()):
            hashes[lengths > pos] = _extend_hashes(
                hashes[lengths > pos], codepoints[offsets[:-1][lengths > pos] + pos]
            )
        ids = np.array(sorted(vocab.values(), key=hashes.__getitem__))

        special_surfaces = {
            _Kind.UNKNOWN: model.trainer_spec.unk_surface,
            _Kind.CONTROL: "",
        }
        surfaces = [
            special_surfaces.get(piece.type, text).encode()
            for piece, text in zip(model.pieces, texts)
        ]
        byte_ids = [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        return PieceTables(
            SortedHashes.of(hashes[ids], per_bucket=0.125),
            ids,
            hashes,
            lengths,
            np.array(scores),
            *_joinable_characters(vocab),
            merges,
            np.array(byte_ids),
            pa.array(surfaces, pa.large_binary()),
            model.trainer_spec.unk_id,
            " " * model.normalizer_spec.add_dummy_prefix,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        data, piece_offsets = from_binary(self.spellings.take(ids))
        texts = to_binary(
            data,
            piece_offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        is_null = token_ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.removeprefix(self.prefix) for text in decode_strings(texts)],
            pa.string(),
            mask=is_null,
        )


class _Lattice(NamedTuple):
    """Viterbi state per character: the score and last piece of the ``best`` path from the start of its word."""

    points: np.ndarray
    best: np.ndarray
    last_pieces: np.ndarray


class Encoder:
    """Per-task batch encoder with a fixed-size cache of BPE pair validity checks."""

    def __init__(self, tables: PieceTables):
        self._tables = tables
        self._longest = int(tables.lengths[tables.ids].max())
        self._unknown_score = tables.scores[tables.ids].min() - _UNKNOWN_PENALTY
        self._memo = np.full(1 << _MEMO_BITS, -1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split texts into words at boundaries that no piece can span, and encode each distinct word once."""
        tables = self._tables
        codepoints, offsets = code_points(
            [
                t and tables.prefix + t.replace(_SPACE_MARK, " ")
                for t in decode_strings(texts)
            ]
        )
        classes = tables.classes.take(codepoints, mode="clip")
        is_word_start = np.ones(len(codepoints) + 1, bool)
        is_word_start[1:-1] = ~tables.joinable.take(
            classes[:-1] * _N_CHARACTER_CLASSES + classes[1:]
        )
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary(codepoints, word_offsets).dictionary_encode()
        tokens = self._word_tokens(*from_binary(words.dictionary, np.uint32)).take(
            words.indices
        )
        text_offsets = tokens.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(
            text_offsets, tokens.values, mask=texts.is_null()
        )

    def _word_tokens(self, codepoints: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Backtrack from the end of each word to get its token ids, with byte fallback for unknown characters."""
        last_pieces = self._backpointers(codepoints, offsets)
        n_tokens = np.zeros(len(codepoints), np.int64)
        starts, ends = offsets[:-1], offsets[1:]
        while len(ends):
            n_tokens[ends - 1] = 1
            piece_ids = last_pieces[ends - 1]
            ends = ends - np.where(piece_ids < 0, 1, self._tables.lengths[piece_ids])
            starts, ends = starts[ends > starts], ends[ends > starts]

        unknown_idx = np.flatnonzero((last_pieces < 0) & (n_tokens > 0))
        n_tokens[unknown_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[unknown_idx], side="right"
        )
        tokens = np.repeat(last_pieces, n_tokens).astype(np.int32)
        token_offsets = lengths_to_offsets(n_tokens)
        fallback_bytes = np.frombuffer(
            _code_points_to_text(codepoints[unknown_idx]).encode(), np.uint8
        )
        tokens[concat_ranges(token_offsets[unknown_idx], n_tokens[unknown_idx])] = (
            self._tables.byte_ids[fallback_bytes]
        )
        return pa.ListArray.from_arrays(token_offsets[offsets], tokens)

    def _backpointers(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each character, the last piece of the best path from the start of its word.

        The first pass treats every span as the start of a word. Continuation spans of long words are searched
        again once the preceding state is known.
        """
        lattice = _Lattice(
            codepoints, np.zeros(len(codepoints)), np.full(len(codepoints), -1)
        )
        span_length = _PIECES_PER_SPAN * self._longest
        n_spans = -(-np.diff(offsets) // span_length)
        span_idx = concat_ranges(np.zeros_like(n_spans), n_spans)
        starts = np.repeat(offsets[:-1], n_spans) + span_idx * span_length
        spans = np.column_stack(
            [starts, np.minimum(starts + span_length, np.repeat(offsets[1:], n_spans))]
        )
        self._search(lattice, spans, n_before=0)
        if span_idx.any():
            self._settle_ends(lattice, spans[span_idx > 0])
            self._search(lattice, spans[span_idx > 0], n_before=self._longest)
        return lattice.last_pieces

    def _search(self, lattice: _Lattice, spans: np.ndarray, n_before: int) -> None:
        """Run the Viterbi forward pass over ``start, end`` spans, with ``n_before`` characters of left context.

        Spans are sorted by length and advance in lockstep, one character per step, so spans of equal length
        finish together. Row ``j`` of each matrix corresponds to the last ``j + 1`` characters.
        """
        tables, (codepoints, best_scores, last_pieces), lengths = (
            self._tables,
            lattice,
            spans[:, 1] - spans[:, 0] + n_before,
        )
        starts = spans[np.argsort(-lengths, kind="stable"), 0] - n_before
        hashes = np.zeros((0, len(starts)), np.uint64)
        for step, n_active in enumerate(
            (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
        ):
            positions = starts[:n_active] + step
            hashes = np.concatenate(
                [
                    np.zeros((1, n_active), np.uint64),
                    hashes[: self._longest - 1, :n_active],
                ]
            )
            hashes = _extend_hashes(hashes, codepoints[positions])
            if step < n_before:
                continue
            match_idx, table_idx = tables.index.find(hashes.ravel())
            (lookback, span_idx), piece_ids = (
                np.divmod(match_idx, n_active),
                tables.ids[table_idx],
            )

            n_interior = np.searchsorted(lookback, step)
            prev_positions = (
                positions[span_idx[:n_interior]] - lookback[:n_interior] - 1
            )
            path_scores = tables.scores[piece_ids]
            path_scores[:n_interior] += best_scores[prev_positions]
            if tables.merges:
                path_scores[:n_interior][
                    ~self._may_follow(
                        last_pieces[prev_positions], piece_ids[:n_interior]
                    )
                ] = -np.inf
            candidate_scores = np.full(hashes.shape, -np.inf)
            candidate_ids = np.full(hashes.shape, -1, np.int32)
            candidate_scores[0] = self._unknown_score + (
                best_scores[positions - 1] if step else 0
            )
            candidate_scores.flat[match_idx], candidate_ids.flat[match_idx] = (
                path_scores,
                piece_ids,
            )
            best_idx = len(candidate_scores) - 1 - candidate_scores[::-1].argmax(
                axis=0
            ), np.arange(n_active)
            best_scores[positions], last_pieces[positions] = (
                candidate_scores[best_idx],
                candidate_ids[best_idx],
            )

    def _settle_ends(self, lattice: _Lattice, spans: np.ndarray) -> None:
        """Resolve the lattice state at the end of each continuation span, the only part the next span reads.

        The end state is determined by the span's text and the previous end state, up to a constant score offset.
        Best paths converge quickly regardless of context, and runs of one character repeat the same few states,
        so a few iterations are enough to cache every case.
        """
        (codepoints, best_scores, last_pieces), context_len, cache = (
            lattice,
            self._longest,
            {},
        )
        while True:
            cache_misses = {}
            for start, end in spans.tolist():
                context = slice(start - context_len, start)
                best_scores[context] -= best_scores[context].max()
                span_inputs = (
                    codepoints[start - context_len : end],
                    best_scores[context],
                    last_pieces[context],
                )
                cache_key = hashlib.blake2b(b"".join(span_inputs)).digest()
                if cache_key in cache:
                    (
                        best_scores[end - context_len : end],
                        last_pieces[end - context_len : end],
                    ) = cache[cache_key]
                elif end - start == _PIECES_PER_SPAN * context_len:
                    cache_misses.setdefault(cache_key, (start, end))
            if not cache_misses:
                return
            self._search(
                lattice, np.array(list(cache_misses.values())), n_before=context_len
            )
            for cache_key, (_, end) in cache_misses.items():
                cache[cache_key] = (
                    best_scores[end - context_len : end].copy(),
                    last_pieces[end - context_len : end].copy(),
                )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``_is_valid_bpe_pair`` with caching. Each cache entry packs a pair key and a one-bit result."""
        pair_keys = left * len(self._tables.lengths) + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        if len(miss_idx := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse_idx = np.unique(pair_keys[miss_idx], return_inverse=True)
            is_valid = _is_valid_bpe_pair(
                self._tables, *np.divmod(new_keys, len(self._tables.lengths))
            )
            entries[miss_idx] = self._memo[slots[miss_idx]] = (
                new_keys << 1 | is_valid
            )[inverse_idx]
        return entries & 1 == 1


def _code_points_to_text(codepoints: np.ndarray) -> str:
    return codepoints.tobytes().decode("utf-32-le")


def _extend_hashes(hashes: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one character. The empty string hashes to 0."""
    return (hashes + (codepoints + 1)) * GOLDEN_GAMMA


def _is_valid_bpe_pair(
    tables: PieceTables, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether BPE rebuilds both pieces from their concatenated text without merging across the boundary.

    Replays the merges of both pieces in BPE order: by score, then left to right.
    """
    scores, first_parts, last_parts = tables.merges
    hash_powers = np.cumprod(np.full(tables.lengths.max() + 1, GOLDEN_GAMMA))
    is_valid = np.ones(len(left), bool)
    pending_idx = np.arange(len(left))
    left = left * scores.shape[1]
    right = right * scores.shape[1]
    while len(pending_idx):
        left_tail = last_parts.take(left)
        right_head = first_parts.take(right)
        merged_hashes = (
            tables.hashes[left_tail] * hash_powers[tables.lengths[right_head] - 1]
            + tables.hashes[right_head]
        )
        match_idx, table_idx = tables.index.find(merged_hashes)
        boundary_scores = np.full(len(pending_idx), -np.inf)
        boundary_scores[match_idx] = tables.scores[tables.ids[table_idx]]
        left_scores = scores.take(left)
        right_scores = scores.take(right)
        crosses_boundary = (boundary_scores > left_scores) & (
            boundary_scores >= right_scores
        )
        is_valid[pending_idx[crosses_boundary]] = False
        is_active = ~crosses_boundary & (
            np.maximum(left_scores, right_scores) > -np.inf
        )
        pending_idx = pending_idx[is_active]
        left = (left + (left_scores >= right_scores))[is_active]
        right = (right + (left_scores < right_scores))[is_active]
    return is_valid


def _merge_steps(
    text: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[float, list[str]]]:
    """Run naive BPE on a short text, yielding the next merge's score and the current parts at each step."""
    parts = list(text)
    while True:
        pair_scores = [
            piece_scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-math.inf)
        yield best_score, parts
        if best_score == -math.inf:
            return
        pos = pair_scores.index(best_score)
        parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]


def _merge_tables(
    vocab: Mapping[str, int], scores: list[float]
) -> tuple[dict[str, int], tuple[np.ndarray, ...]]:
    """Return the pieces that BPE can build from their own characters, along with their ``merges`` tables."""
    shape = len(scores), max(map(len, vocab))
    tables = (
        np.full(shape, -np.inf, np.float32),
        np.zeros(shape, np.int32),
        np.zeros(shape, np.int32),
    )
    piece_scores = {text: scores[piece_id] for text, piece_id in vocab.items()}
    reachable_vocab = {}
    for text, piece_id in vocab.items():
        steps = list(_merge_steps(text, piece_scores))
        if steps[-1][1] == [text] and all(character in vocab for character in text):
            reachable_vocab[text] = piece_id
            rows = [
                (score, vocab[parts[0]], vocab[parts[-1]]) for score, parts in steps
            ]
            for table, values in zip(tables, zip(*rows)):
                table[piece_id, : len(rows)] = values
    return reachable_vocab, tables


def _joinable_characters(pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build the character class lookup and the class adjacency matrix.

    Class 0 is never joinable. Collisions in the other classes are harmless and only produce longer words.
    """
    pairs = np.array(
        [(ord(a), ord(b)) for text in pieces for a, b in zip(text, text[1:])], np.int64
    ).reshape(-1, 2)
    characters = np.unique(pairs)
    classes = np.zeros(characters.max(initial=0) + 2, np.int32)
    classes[characters] = 1 + np.arange(len(characters)) % (_N_CHARACTER_CLASSES - 1)
    joinable = np.zeros((_N_CHARACTER_CLASSES, _N_CHARACTER_CLASSES), bool)
    joinable[classes[pairs[:, 0]], classes[pairs[:, 1]]] = True
    return classes, joinable


def _require_lossless(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites the text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "does not mark spaces before words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (_Kind.USER_DEFINED, _Kind.UNUSED) for p in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"This model is not supported: it {', and '.join(errors)}")
