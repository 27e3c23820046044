"""Language identification using one Kneser-Ney character n-gram model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. The prediction is
rejected if that cross-entropy exceeds a per-language threshold calibrated on held-out texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    chained,
    factorize,
    downcast_unsigned,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_rows,
    row_hashes,
    segment_sums,
    unpack_rows,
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
from starcast.llm.hash_arrays import SortedMap
from starcast.llm.kneser_ney import (
    context_stats,
    counts_of_counts,
    estimate_discounts,
    interpolate_probabilities,
)
from starcast.llm.sharded_map import ShardedMap
from starcast.llm.text import decode_strings, code_points
from starcast.sources.filesystem import StoragePath
from starcast.sources.scratch import materialize

UNDETERMINED = "und"

# Alphabet size assumed for unseen characters. Shared by all languages so that their scores are comparable.
_ALPHABET_SIZE = 1 << 16
_WORD_SEPARATOR = ord(" ")

_HOLDOUT_MODULUS = 5

# Maximum characters per block. Bounds memory, since n-gram windows take about 50 bytes per character.
_STRETCH = 3 << 20

# Rejection tolerance in standard errors, since the cross-entropy of a short text is noisy.
_STANDARD_ERRORS = 3.0

# Converts median absolute deviation to standard deviation, assuming normally distributed errors.
_MAD_TO_STDDEV = 1.4826


class Calibration(NamedTuple):
    """Cross-entropy statistics for one language, in bits per character.

    ``usual`` is the median, ``limit`` the rejection threshold and ``spread`` the per-character standard deviation.
    """

    usual: float = math.nan
    limit: float = math.nan
    spread: float = math.nan

    @classmethod
    def of(
        cls, language_id: int, scored: pa.Table, false_rejection_rate: float
    ) -> Calibration:
        """Calibrate one language from its model's ``bits`` on all held-out texts, both original and ``reversed``.

        The threshold is the midpoint between this language and the nearest other language, raised if it would
        reject more than ``false_rejection_rate`` of this language's texts. It is capped at the midpoint between
        the language's original and reversed texts, which have the same letters but different words.
        """
        labels, is_reversed, lengths, bits = (
            scored[name].to_numpy() for name in ("truth", "reversed", "length", "bits")
        )
        is_target = (labels == language_id) & ~is_reversed
        if not is_target.any():
            return cls()
        median = np.median(bits[is_target])
        stddev = _MAD_TO_STDDEV * np.median(
            np.abs(bits[is_target] - median) * np.sqrt(lengths[is_target])
        )
        quantile = np.quantile(
            bits[is_target] - _STANDARD_ERRORS * stddev / np.sqrt(lengths[is_target]),
            1 - false_rejection_rate,
        )
        other_medians = [
            np.median(bits[(labels == other) & ~is_reversed])
            for other in set(labels.tolist()) - {language_id}
        ]
        reversed_median = np.median(bits[(labels == language_id) & is_reversed])
        threshold = min(
            max((median + min(other_medians, default=reversed_median)) / 2, quantile),
            (median + reversed_median) / 2,
        )
        return cls(median, threshold, stddev) if threshold > median else cls()


@dataclass(frozen=True)
class CharacterModel(SortedMap):
    """Character model for one language: n-gram counts, context statistics and discounts for every order."""

    discounts: np.ndarray

    @classmethod
    def fit(cls, windows: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from the distinct highest-order n-grams (rows of code points) and their counts."""
        hashes, stats, discounts = [], [], []
        for level in _build_ngram_levels(windows):
            zeros = np.zeros(len(counts), np.int64)
            hashes += [level.grams, level.contexts]
            stats += [
                np.column_stack([counts, *[zeros] * 4]),
                np.column_stack([zeros, *context_stats(counts)]),
            ]
            discounts.append(estimate_discounts(counts_of_counts(counts).tolist()))
            counts = np.bincount(level.suffixes)
        keys, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = [
            downcast_unsigned(np.bincount(codes, column).astype(np.int64))
            for column in np.concatenate(stats).T
        ]
        return cls(**vars(SortedMap.build(keys, sums)), discounts=np.array(discounts))

    def bits(self, levels: Sequence[_NgramLevel]) -> np.ndarray:
        """Return the negative log2 probability of each distinct window's last character, given its context."""
        probabilities = np.array([1 / _ALPHABET_SIZE])
        for level, discounts in zip(levels[::-1], self.discounts[::-1]):
            counts = self.get(level.grams)[:, 0]
            contexts = self.get(level.contexts)[:, 1:]
            probabilities = interpolate_probabilities(
                counts, contexts, discounts, probabilities[level.suffixes]
            )
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted identifier with one ``models`` shard per language. Shards stay in scratch storage until saved."""

    languages: Sequence[str]
    models: ShardedMap
    calibrations: Sequence[Calibration]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 5,
        sample_bytes: int = 4_000_000,
        false_rejection_rate: float = 0.002,
        max_languages: int = 1000,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, sampling about ``sample_bytes`` of whole texts per language.

        Sampling and the holdout split are based on text hashes, so they are deterministic. Duplicate texts count
        once. See ``Calibration.of`` for ``false_rejection_rate``. Rows with a null ``lang`` or no letters are
        ignored. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
        """
        labelled = docs.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        ).select(
            col("lang").cast("string"),
            "text",
            (pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)).alias("draw"),
        )
        lang_stats = labelled.groupBy("lang").agg(
            F.sum(octet_length("text")), F.min("draw")
        )
        lang_stats = sorted(lang_stats.limit(max_languages + 1).collect())
        if len(lang_stats) > max_languages:
            raise ValueError(f"There are more than {max_languages} different languages")
        languages = [lang for lang, _, _ in lang_stats]
        models = ShardedMap.new(
            docs.sparkSession, "languages", len(languages), CharacterModel, 5
        )
        uncalibrated = cls(languages, models, [Calibration()] * len(languages), order)
        if not languages:
            return uncalibrated

        # Always train on the text with the lowest draw, so that every language has training data.
        min_draw = get(lit([draw for _, _, draw in lang_stats]), col("shard"))
        sample_fraction = get(
            lit([sample_bytes / n_bytes for _, n_bytes, _ in lang_stats]), col("shard")
        )
        is_held_out = (col("draw") > min_draw) & (
            pmod(F.hash("text"), lit(_HOLDOUT_MODULUS)) == 0
        )
        sample = labelled.withColumn(
            "shard", (array_position(lit(languages), col("lang")) - 1).cast("int")
        )
        sample = sample.filter(
            col("draw") <= greatest(sample_fraction, min_draw)
        ).withColumn("held_out", is_held_out)
        sample = materialize(sample.distinct(), "language-sample")
        _write_models(
            sample.filter(~col("held_out")).select("shard", "text"), models, order
        )
        uncalibrated = replace(
            uncalibrated, models=models.on_every_machine(docs.sparkSession)
        )
        return replace(
            uncalibrated,
            calibrations=uncalibrated._calibrated(
                sample.filter("held_out"), false_rejection_rate
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``cross_entropy`` (bits per character), ``score`` and ``rejected`` columns.

        Only ``text`` is read, and it is never truncated. Very long texts are processed in blocks, which bounds
        memory without changing the result. Letters are lowercased and each run of other characters becomes one
        separator. Ties are broken by language name. ``score`` ranges from 0 to 1 and measures how well the text
        fits the predicted language: 0.98 is typical, and texts below 0.5 are ``rejected``. A language with too
        little held-out text to calibrate always scores 0.5 and rejects nothing.

        Null texts and texts with no letters are labelled ``und``, score 0 and are rejected. If no language was
        trained, all other texts are also ``und``, with a score of 0.5. Rows are scored independently, and empty
        input gives empty output. Other columns are preserved unless an added column has the same name.
        """
        input_df = isolate_columns(docs, "text")
        fields = (
            "lang_pred string, cross_entropy double, score double, rejected boolean"
        )
        predictions = map_batches(
            input_df, self._identified, extend_schema(input_df, fields)
        )
        return restore_columns(
            predictions, docs, *predictions.columns[len(input_df.columns) :]
        )

    def save(self, path: str) -> None:
        """Save to a new directory. ``model.json`` is written last, so a partial save cannot be loaded."""
        spark = SparkSession.active()
        calibrations = dict(zip(self.languages, self.calibrations))
        metadata = {
            "models": self.models.save(spark, path),
            "calibrations": calibrations,
            "order": self.order,
        }
        StoragePath(spark, f"{path}/model.json").create_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by ``save``."""
        metadata = StoragePath(spark, f"{path}/model.json").read_json()
        models = ShardedMap.load(
            spark, path, metadata["models"], CharacterModel
        ).on_every_machine(spark)
        calibrations = [
            Calibration(*values) for values in metadata["calibrations"].values()
        ]
        return cls(
            list(metadata["calibrations"]), models, calibrations, metadata["order"]
        )

    def _identified(self, batches: Batches) -> Iterable[Columns]:
        labels = np.array([*self.languages, UNDETERMINED])
        calibrations = np.array([*self.calibrations, Calibration()])
        for chunk, lengths, entropies in self._cross_entropies(batches):
            entropies = np.column_stack([entropies, np.full(len(chunk), np.inf)])
            best = np.where(lengths > 0, entropies.argmin(axis=1), len(self.languages))
            entropy, (median, threshold, stddev) = (
                entropies[np.arange(len(chunk)), best],
                calibrations[best].T,
            )
            margin = (
                threshold
                - entropy
                + _STANDARD_ERRORS * stddev / np.sqrt(np.maximum(lengths, 1))
            )
            raw_score = (1 + np.tanh(2 * margin / (threshold - median))) / 2
            score = np.where(lengths > 0, np.nan_to_num(raw_score, nan=0.5), 0.0)
            yield {
                **batch_to_columns(chunk),
                "lang_pred": labels[best].tolist(),
                "cross_entropy": pa.array(entropy, mask=np.isinf(entropy)),
                "score": score,
                "rejected": score < 0.5,
            }

    def _cross_entropies(
        self, batches: Batches
    ) -> Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk with its normalized text lengths and per-language cross-entropies in bits per character."""
        models = [self.models.read(shard) for shard in range(len(self.languages))]
        for chunk in text_chunks(batches, SMALL_CHUNK_BYTES):
            lengths = np.zeros(len(chunk), np.int64)
            bits = np.zeros((len(models), len(chunk)))
            for windows, codes, offsets in _iter_ngram_windows(
                chunk["text"], self.order
            ):
                levels = _build_ngram_levels(windows)
                lengths += np.diff(offsets)
                for total_bits, model in zip(bits, models):
                    total_bits += segment_sums(
                        model.bits(levels)[codes], offsets, np.float64
                    )
            yield chunk, lengths, (bits / np.maximum(lengths, 1)).T

    def _calibrated(
        self, held_out: DataFrame, false_rejection_rate: float
    ) -> list[Calibration]:
        def score_batches(batches: Batches) -> Iterable[Columns]:
            for chunk, lengths, entropies in self._cross_entropies(batches):
                for shard, bits in enumerate(entropies.T):
                    yield {
                        **batch_to_columns(chunk),
                        "shard": pa.scalar(shard),
                        "length": lengths,
                        "bits": bits,
                    }

        def calibrate(shard: int, scored: pa.Table) -> Columns:
            return {
                "shard": [shard],
                "figures": [list(Calibration.of(shard, scored, false_rejection_rate))],
            }

        with_reversed = held_out.selectExpr(
            "shard truth",
            "stack(2, false, text, true, reverse(text)) AS (reversed, text)",
        )
        scores = map_batches(
            with_reversed,
            score_batches,
            "shard long, truth int, reversed boolean, length long, bits double",
        )
        calibrations = self.models.map_shards(
            scores, calibrate, "shard long, figures array<double>"
        )
        return [Calibration(*row.figures) for row in sorted(calibrations.collect())]


def _write_models(sample: DataFrame, models: ShardedMap, order: int) -> None:
    """Count n-grams in Spark, then fit and write each language's model in one task, bounded by the sample size."""

    def count_ngrams(batches: Batches) -> Iterable[Columns]:
        for chunk in text_chunks(batches, SMALL_CHUNK_BYTES):
            for windows, codes, offsets in _iter_ngram_windows(chunk["text"], order):
                keys = (
                    codes * models.n_shards
                    + chunk["shard"].to_numpy()[offsets_to_segment_ids(offsets)]
                )
                keys, counts = np.unique(keys, return_counts=True)
                codes, shards = np.divmod(keys, models.n_shards)
                yield {
                    "shard": shards,
                    "window": pack_rows(windows[codes]),
                    "count": counts,
                }

    def write_shard(shard: int, rows: pa.Table) -> Columns:
        models.write(
            shard,
            CharacterModel.fit(
                unpack_rows(rows["window"], np.uint32), rows["count"].to_numpy()
            ),
        )
        return {"shard": [shard]}

    counts = map_batches(sample, count_ngrams, "shard long, window binary, count long")
    models.map_shards(
        counts.groupBy("shard", "window").agg(F.sum("count").alias("count")),
        write_shard,
        "shard long",
    ).count()


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(windows, codes, offsets)`` for each block of symbols.

    ``windows`` has one row per distinct n-gram of length ``order``, ``codes`` indexes the window ending at each
    symbol, and ``offsets`` delimits the texts. Each text is left-padded with separators, and context carries over
    when a text spans multiple blocks.
    """
    last_text_idx, last_window = None, []
    for symbols, offsets in _iter_symbols(texts):
        text_indices = np.flatnonzero(np.diff(offsets))
        columns, hashes = [symbols], symbols.astype(np.uint64)
        for lag in range(1, order):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][offsets[text_indices]] = _WORD_SEPARATOR
            if text_indices[0] == last_text_idx:
                columns[0][0] = last_window[-lag]
            hashes *= GOLDEN_GAMMA
            hashes += columns[0]
        last_text_idx = text_indices[-1]
        last_window = [column[-1] for column in columns]
        codes, unique_indices = factorize(hashes)
        windows = np.column_stack([column[unique_indices] for column in columns])
        del columns, hashes
        yield windows, codes, offsets


def _iter_symbols(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield non-empty blocks of case-folded letters and collapsed separators, each with offsets for all texts.

    Each text ends with a separator. Texts with no letters are treated as empty.
    """
    strings = [
        f"{text} " if any(map(str.isalpha, text)) else ""
        for text in decode_strings(texts)
    ]
    joined = "".join(strings)
    offsets = lengths_to_offsets(np.array([len(text) for text in strings]))
    previous = _WORD_SEPARATOR
    for start in range(0, len(joined), _STRETCH):
        symbols = _casefold_text(joined[start : start + _STRETCH])
        keep_mask = (symbols != _WORD_SEPARATOR) | np.append(
            previous != _WORD_SEPARATOR, symbols[:-1] != _WORD_SEPARATOR
        )
        previous = symbols[-1]
        symbols = symbols[keep_mask]
        if len(symbols):
            yield symbols, lengths_to_offsets(
                segment_sums(keep_mask, np.clip(offsets - start, 0, len(keep_mask)))
            )


def _casefold_text(text: str) -> np.ndarray:
    points, _ = code_points([text])
    counts = np.bincount(points)
    fold_table = np.zeros(len(counts), np.uint32)
    fold_table[counts > 0] = [
        _casefold_code_point(point) for point in np.flatnonzero(counts).tolist()
    ]
    return fold_table[points]


def _casefold_code_point(point: int) -> int:
    """Lowercase letters and combining marks, and map everything else to the word separator."""
    return (
        ord(chr(point).lower()[0])
        if unicodedata.category(chr(point))[0] in "LM"
        else _WORD_SEPARATOR
    )


class _NgramLevel(NamedTuple):
    """Distinct n-grams of one order: their hashes, context hashes and suffix indices into the next lower order."""

    grams: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


def _build_ngram_levels(windows: np.ndarray) -> list[_NgramLevel]:
    """Build one level per order from the distinct windows and their suffixes, highest order first."""
    levels = []
    while windows.shape[1]:
        contexts = np.broadcast_to(row_hashes(windows.T[:-1]), len(windows))
        suffixes, unique_indices = factorize(
            np.broadcast_to(row_hashes(windows.T[1:]), len(windows)).copy()
        )
        levels.append(
            _NgramLevel(chained(contexts, windows[:, -1]), contexts, suffixes)
        )
        windows = windows[unique_indices, 1:]
    return levels
