"""Distributed count aggregation for high-cardinality integer keys, such as word n-grams.

With one Spark row per n-gram, the shuffle would be several times the size of the corpus. Instead, each task
pre-aggregates and sorts its counts and sends each shard one row of compressed columns, about four bytes per trigram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starcast.llm.arrays import (
    downcast_unsigned,
    row_hashes,
    run_offsets,
    stable_argsort,
)
from starcast.llm.frames import Batches, Columns, map_batches
from starcast.llm.sharded_map import ShardedMap

# Unsigned integer columns: the key columns followed by the count columns.
CountTable = list[np.ndarray]

PACKETS_SCHEMA = "shard long, n_rows int, planes array<array<binary>>"

_BUFFERED_ROWS = 1 << 20


@dataclass(frozen=True)
class CountExchange:
    """Shuffles counts to the shards of ``target``, hash-partitioned on their ``n_keys`` key columns.

    A task sends to at most about ``fan_out`` destinations, which keeps packets large. With more shards
    than that, the shuffle runs in several stages, each resolving one base-``fan_out`` digit of the shard id.
    """

    target: ShardedMap
    n_keys: int
    fan_out: int = 256

    def send(self, tables: Iterable[CountTable], stage: int = 0) -> Iterator[Columns]:
        """Pre-aggregate count tables within a task and yield them as compressed ``PACKETS_SCHEMA`` rows."""
        for buffered in _buffer_counts(tables):
            hashes = row_hashes(buffered[: self.n_keys])
            destinations = downcast_unsigned(
                self.target.shard_of(hashes) // self._spans()[stage]
            )
            table, source_indices = self._summed(
                buffered,
                _composite_sort_key(
                    destinations - destinations.min(),
                    _composite_sort_key(buffered[0], hashes),
                ),
            )
            destinations = destinations.take(source_indices)
            offsets = run_offsets(destinations)
            planes = [
                _compress_counts([column[start:end] for column in table])
                for start, end in pairwise(offsets)
            ]
            yield {
                "shard": destinations[offsets[:-1]],
                "n_rows": np.diff(offsets),
                "planes": planes,
            }

    def receive(
        self,
        packets: DataFrame,
        kernel: Callable[[int, CountTable], Columns],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` once per shard on its fully aggregated counts, or on an empty list if it has no keys."""
        for stage, span in enumerate(self._spans()[:-1], start=1):
            # Salt the partition key so a destination covering several shards is spread across as many tasks.
            salted_df = packets.repartition(
                self.target.n_shards, "shard", pmod(F.hash("planes"), lit(span))
            )
            packets = map_batches(
                salted_df,
                lambda batches, stage=stage: self.send(
                    _decompress_counts(batches), stage
                ),
                PACKETS_SCHEMA,
            )

        def reduce_shard(shard: int, rows: pa.Table) -> Columns:
            if table := _concat_counts(_decompress_counts(rows.to_batches())):
                table, _ = self._summed(table, row_hashes(table[: self.n_keys]))
            return kernel(shard, table)

        return self.target.map_shards(packets, reduce_shard, schema)

    def _spans(self) -> list[int]:
        """Return the number of shards per destination at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.target.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _summed(
        self, table: CountTable, sort_keys: np.ndarray
    ) -> tuple[CountTable, np.ndarray]:
        """Return the counts summed by key, in ``sort_keys`` order, and the index of one source row per key."""
        order = stable_argsort(sort_keys)
        keys = [column.take(order) for column in table[: self.n_keys]]
        last_indices = run_offsets(*keys)[1:] - 1
        cumulative_sums = (
            np.cumsum(column.take(order), dtype=np.int64).take(last_indices)
            for column in table[self.n_keys :]
        )
        sums = (
            downcast_unsigned(np.diff(totals, prepend=0)) for totals in cumulative_sums
        )
        return [*(column.take(last_indices) for column in keys), *sums], order.take(
            last_indices
        )


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Build a 64-bit sort key from ``primary``, followed by as many high bits of ``secondary`` as fit."""
    n_bits = int(primary.max()).bit_length()
    return (
        primary.astype(np.uint64) << (64 - n_bits) | secondary >> n_bits
        if n_bits
        else secondary
    )


def _buffer_counts(tables: Iterable[CountTable]) -> Iterator[CountTable]:
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table[0])
        if n_rows >= _BUFFERED_ROWS:
            combined = _concat_counts(buffer)
            buffer = []
            n_rows = 0
            yield combined
    if n_rows:
        yield _concat_counts(buffer)


def _concat_counts(tables: Iterable[CountTable]) -> CountTable:
    return [np.concatenate(columns) for columns in zip(*tables)]


def _compress_counts(table: CountTable) -> list[list[bytes]]:
    """Compress each byte plane of each column separately, delta-encoding the sorted first column."""
    codec = pa.Codec("zstd", 1)
    columns = (
        downcast_unsigned(column)
        for column in (np.diff(table[0], prepend=table[0].dtype.type(0)), *table[1:])
    )
    return [
        [
            codec.compress(plane.copy(), asbytes=True)
            for plane in column.view(np.uint8).reshape(len(column), -1).T
        ]
        for column in columns
    ]


def _decompress_counts(batches: Batches) -> Iterator[CountTable]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for n_rows, compressed_cols in zip(
            batch["n_rows"].to_pylist(), batch["planes"]
        ):
            table = [
                np.stack(
                    [
                        np.frombuffer(codec.decompress(plane, n_rows), np.uint8)
                        for plane in planes
                    ],
                    axis=1,
                )
                .view(f"u{len(planes)}")
                .ravel()
                for planes in compressed_cols.as_py()
            ]
            yield [downcast_unsigned(np.cumsum(table[0], dtype=np.uint64)), *table[1:]]
