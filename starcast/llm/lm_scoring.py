"""Log-probability and perplexity scoring with a word n-gram language model.

The model uses interpolated modified Kneser-Ney smoothing over all n-grams, without pruning. Spark counts the
highest order from the texts and derives each lower order from the one above. Every order is stored as shards
of sorted hash arrays, which the scoring workers memory-map.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from starcast.llm.arrays import (
    chained,
    factorize,
    downcast_unsigned,
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    segment_sums,
)
from starcast.llm.frames import (
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    choose_partition_count,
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
from starcast.llm.sharded_map import Lookup, Probe, ShardedMap, map_with_lookups
from starcast.llm.tallies import PACKETS_SCHEMA, CountTable, CountExchange
from starcast.llm.text import Words
from starcast.sources.filesystem import StoragePath
from starcast.sources.scratch import scratch_scope

# Special token ids precede the word ids. Looking up a missing hash returns zeros, so _UNKNOWN must be 0.
_UNKNOWN, _START, _END, _FIRST_WORD = range(4)

# An n-gram's count plus its four context statistics. The highest order stores only the count.
_N_STATS = 5

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model, backed by files in scratch storage until it is saved.

    A text is tokenized into ASCII-lowercased words plus one end token. A null or empty text has only the
    end token. ``vocabulary`` maps a word to its id and count, and ``tables[n - 1]`` maps an n-gram of ids
    to its statistics. ``n_tokens`` and ``n_types`` are the total and distinct training token counts.
    """

    vocabulary: ShardedMap
    tables: Sequence[ShardedMap]
    discounts: Sequence[np.ndarray]
    empty_context: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        bytes_per_shard: int = 8 << 20,
        fan_out: int = 256,
    ) -> NgramModel:
        """Fit a model on the full ``text`` of every row, including duplicates.

        A model fitted on an empty DataFrame assigns probability 1 to every text. One shard is created per
        ``bytes_per_shard`` of text. Neither that setting nor ``fan_out`` affects the scores.
        """
        if order < 1:
            raise ValueError("The order must be 1 or more")
        spark = docs.sparkSession
        texts = docs.select("text")
        n_texts, n_bytes = texts.agg(
            count("*"), zeroifnull(F.sum(octet_length("text")))
        ).first()
        n_shards = choose_partition_count(docs, n_bytes, bytes_per_shard)

        vocabulary = ShardedMap.new(spark, "vocabulary", n_shards, SortedMap, 2)
        _count_words(texts, CountExchange(vocabulary, 1, fan_out))
        widths = enumerate([*[_N_STATS] * (order - 1), 1], start=1)
        tables = [
            ShardedMap.new(spark, f"grams-{n}", n_shards, SortedMap, width)
            for n, width in widths
        ]
        _count_grams(
            texts,
            vocabulary,
            [
                CountExchange(table, n, fan_out)
                for n, table in enumerate(tables, start=1)
            ],
        )

        totals = _totals_by_order(spark, tables)
        discounts = [estimate_discounts(sums[4:].tolist()) for sums in totals]
        _, _, n_twice, n_more, n_once, *_ = totals[0].tolist()
        return cls(
            vocabulary,
            tables,
            discounts,
            totals[0][:4],
            n_texts,
            int(totals[-1][0]),
            n_once + n_twice + n_more,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` columns.

        ``score`` is the log10 probability of the full ``text``, with all out-of-vocabulary words mapped to one
        unknown token. ``perplexity`` is ``10 ** (-score / n_tokens)``. ``base_score`` is the log10 probability
        under a unigram baseline with add-one smoothing. ``n_known`` counts tokens seen in training.

        Rows are scored independently, including duplicates. Empty input produces empty output. Other columns
        are preserved unless their names collide with an added column.
        """
        input_df = isolate_columns(docs, "text")
        probes = [Probe(self.vocabulary, _word_keys)] + [
            Probe(
                table,
                lambda chunk, lookup, n=n: _Tokens.of(
                    chunk, lookup, len(self.tables)
                ).gram_keys(n),
            )
            for n, table in enumerate(self.tables, start=1)
        ]
        scored = map_with_lookups(
            input_df, self._scored, extend_schema(input_df, _SCORES_SCHEMA), probes
        )
        return restore_columns(scored, docs, *scored.columns[len(input_df.columns) :])

    def save(self, path: str) -> None:
        """Save the model to a new directory. ``model.json`` is written last so a partial save cannot be loaded."""
        spark = SparkSession.active()
        metadata = {
            "maps": [
                table.save(spark, path) for table in (self.vocabulary, *self.tables)
            ],
            "discounts": np.array(self.discounts).tolist(),
            "empty_context": self.empty_context.tolist(),
            "totals": {
                "n_texts": self.n_texts,
                "n_tokens": self.n_tokens,
                "n_types": self.n_types,
            },
        }
        StoragePath(spark, f"{path}/model.json").create_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by ``save``."""
        metadata = StoragePath(spark, f"{path}/model.json").read_json()
        vocabulary, *tables = (
            ShardedMap.load(spark, path, entry, SortedMap) for entry in metadata["maps"]
        )
        return cls(
            vocabulary,
            tables,
            np.array(metadata["discounts"]),
            np.array(metadata["empty_context"]),
            **metadata["totals"],
        )

    def _scored(
        self, chunks: Batches, vocab_lookup: Lookup, *stats_lookups: Lookup
    ) -> Iterable[Columns]:
        for chunk in chunks:
            tokens = _Tokens.of(chunk, vocab_lookup, len(self.tables))
            unigrams, *higher_orders = tokens.gram_hashes()
            stats = stats_lookups[0](unigrams)
            probs = interpolate_probabilities(
                stats[:, 0],
                self.empty_context,
                self.discounts[0],
                1 / (self.n_types + 1),
            )
            stats = stats.take(tokens.codes, axis=0)
            probs = probs[tokens.codes]
            for hashes, lookup, discounts in zip(
                higher_orders, stats_lookups[1:], self.discounts[1:]
            ):
                contexts, stats = stats[:-1, 1:], lookup(hashes)
                probs = interpolate_probabilities(
                    stats[:, 0], contexts, discounts, probs[1:]
                )

            counts = np.where(tokens.types == _END, self.n_texts, tokens.counts)[
                tokens.codes[tokens.places]
            ]
            base_log_probs = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
            score = segment_sums(
                np.log10(probs[tokens.places - len(higher_orders)]),
                tokens.offsets,
                np.float64,
            )
            yield {
                **batch_to_columns(chunk),
                "n_tokens": np.diff(tokens.offsets),
                "n_known": segment_sums(counts > 0, tokens.offsets),
                "base_score": segment_sums(base_log_probs, tokens.offsets, np.float64),
                "score": score,
                "perplexity": 10 ** (-score / np.diff(tokens.offsets)),
            }


@dataclass(frozen=True)
class _Tokens:
    """The concatenated tokens of a chunk, with each text left-padded by ``order - 1`` start tokens.

    ``codes`` indexes into ``types`` and ``counts``, which hold each distinct token's id and training count.
    ``places`` holds the positions of non-padding tokens, and ``offsets`` marks the text boundaries in ``places``.
    """

    types: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    order: int

    @classmethod
    def of(cls, chunk: pa.RecordBatch, vocab_lookup: Lookup, order: int) -> _Tokens:
        words = Words.of(chunk["text"], lower=True)
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        word_codes, unique_idx = factorize(hashes)
        types, counts = np.vstack(
            [vocab_lookup(row_hashes([hashes[unique_idx]])), [[_START, 0], [_END, 0]]]
        ).T

        bounds = lengths_to_offsets(n_words + order)
        start = len(unique_idx)
        end = len(unique_idx) + 1
        codes = np.full(bounds[-1], start)
        (
            codes[concat_ranges(bounds[:-1] + order - 1, n_words)],
            codes[bounds[1:] - 1],
        ) = (word_codes, end)
        return cls(
            downcast_unsigned(types),
            counts,
            codes,
            np.flatnonzero(codes != start),
            lengths_to_offsets(n_words + 1),
            order,
        )

    def gram_hashes(self) -> list[np.ndarray]:
        """Return one hash array per order: ``types`` for unigrams, and all n-grams left to right for the rest."""
        type_hashes = row_hashes([self.types])
        ids = self.types[self.codes]
        hashes = [type_hashes[self.codes]]
        for n in range(1, self.order):
            hashes.append(chained(hashes[-1][:-1], ids[n:]))
        return [type_hashes, *hashes[1:]]

    def gram_keys(self, n: int) -> np.ndarray:
        """Return the ``Probe`` keys corresponding to the ``gram_hashes`` of order ``n``."""
        return (
            sliding_window_view(self.types[self.codes], n)
            if n > 1
            else row_hashes([self.types])
        )


def _word_keys(chunk: pa.RecordBatch) -> np.ndarray:
    return row_hashes([Words.of(chunk["text"], lower=True).hashes()])


def _count_words(texts: DataFrame, exchange: CountExchange) -> None:
    """Write the vocabulary. Each shard assigns ids by descending word count, because small ids compress well."""

    def count_chunks(batches: Batches) -> Iterable[CountTable]:
        for chunk in text_chunks(batches):
            hashes, counts = np.unique(
                Words.of(chunk["text"], lower=True).hashes(), return_counts=True
            )
            yield [hashes, downcast_unsigned(counts)]

    def write_shard(shard: int, count_table: CountTable) -> Columns:
        hashes, counts = count_table or _empty_count_table(2)
        order = np.argsort(-counts.astype(np.int64), kind="stable")
        ids = downcast_unsigned(
            np.arange(len(order)) * exchange.target.n_shards + shard + _FIRST_WORD
        )
        exchange.target.write(
            shard, SortedMap.build(row_hashes([hashes[order]]), [ids, counts[order]])
        )
        return {"shard": [shard]}

    packets = map_batches(
        texts, lambda batches: exchange.send(count_chunks(batches)), PACKETS_SCHEMA
    )
    exchange.receive(packets, write_shard, "shard long").count()


def _count_grams(
    texts: DataFrame, vocabulary: ShardedMap, exchanges: Sequence[CountExchange]
) -> None:
    """Count n-grams and write their tables in a single job with one stage per order."""
    order = len(exchanges)

    def count_chunks(chunks: Batches, vocab_lookup: Lookup) -> Iterable[CountTable]:
        for chunk in chunks:
            tokens = _Tokens.of(chunk, vocab_lookup, order)
            ids = tokens.types[tokens.codes]
            ngrams = (ids[tokens.places - lag] for lag in reversed(range(order)))
            yield [*ngrams, np.ones(len(tokens.places), np.uint8)]

    def write_shard(n: int, shard: int, count_table: CountTable) -> Columns:
        table = exchanges[n - 1].target
        count_table = count_table or _empty_count_table(n + table.width)
        ngrams, stats = count_table[:n], count_table[n:]
        table.write(shard, SortedMap.build(row_hashes(ngrams), stats, compact=n > 1))
        lower_packets = (
            exchanges[n - 2].send([_lower_order_counts(ngrams, stats[0], n == order)])
            if n > 1
            else iter(())
        )
        return next(lower_packets, {"shard": [], "n_rows": [], "planes": []})

    probes = [Probe(vocabulary, _word_keys)]
    with scratch_scope(texts.sparkSession), _shuffle_cleanup_enabled(
        texts.sparkSession
    ):
        packets = map_with_lookups(
            texts,
            lambda *args: exchanges[-1].send(count_chunks(*args)),
            PACKETS_SCHEMA,
            probes,
        )
        for n in range(order, 0, -1):
            packets = exchanges[n - 1].receive(
                packets,
                lambda shard, counts, n=n: write_shard(n, shard, counts),
                PACKETS_SCHEMA,
            )
        packets.count()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, so the files do not stay on disk during scoring."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _lower_order_counts(
    ngrams: Sequence[np.ndarray], counts: np.ndarray, is_highest: bool
) -> CountTable:
    """Derive partial counts for the next lower order.

    Each observed n-gram adds 1 to its suffix's continuation count and contributes to its context's statistics.
    At the highest order, counts are raw occurrences, and a context occurs exactly as often as it appears as a
    suffix, unless it starts a text. Its total can therefore be carried on the suffix rows, so singleton
    n-grams, which are the majority, need no separate context row.
    """
    _, *bucket_counts = context_stats(counts)
    zeros = np.zeros(len(counts), np.uint8)
    total_by_suffix, total_by_context = (
        (counts, counts * (ngrams[-2] == _START)) if is_highest else (zeros, counts)
    )
    suffix_cols = [
        *ngrams[1:],
        (counts > 0).view(np.uint8),
        total_by_suffix,
        *[zeros] * len(bucket_counts),
    ]
    context_cols = [*ngrams[:-1], zeros, total_by_context, *bucket_counts]
    context_idx = np.flatnonzero((total_by_context > 0) | (counts > 1))
    return [
        np.concatenate([suffixes, contexts[context_idx]])
        for suffixes, contexts in zip(suffix_cols, context_cols)
    ]


def _empty_count_table(n_columns: int) -> CountTable:
    return [np.zeros(0, np.uint64)] * n_columns


def _totals_by_order(
    spark: SparkSession, tables: Sequence[ShardedMap]
) -> list[np.ndarray]:
    """Return each order's four context statistics summed over its n-grams, followed by its ``counts_of_counts``."""

    def summarize_shards(batches: Batches) -> Iterable[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            sums = []
            for shard_map in (table.read(shard) for table in tables):
                counts, weights = (
                    shard_map.rows[:, 0].astype(np.int64),
                    shard_map.row_counts(),
                )
                sums += [
                    *(stat @ weights for stat in context_stats(counts)),
                    *counts_of_counts(counts, weights),
                ]
            yield {"place": np.arange(len(sums)), "value": np.array(sums)}

    partial_sums = map_batches(
        spark.range(tables[0].n_shards), summarize_shards, "place long, value long"
    )
    sums = [
        value
        for _, value in sorted(partial_sums.groupBy("place").sum("value").collect())
    ]
    return np.split(np.array(sums), len(tables))
