"""Sharded maps too large for one machine. Tasks write shards to scratch storage and workers memory-map them.

A shard is a dataclass of NumPy arrays with a ``get(hashes)`` method, saved as one Arrow file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields, replace
from functools import cache, lru_cache
from itertools import pairwise
from typing import Any, NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from starcast.llm.arrays import factorize, downcast_unsigned, row_hashes, run_offsets
from starcast.llm.frames import (
    Batches,
    Columns,
    batch_builder,
    batch_to_columns,
    map_batches,
    map_groups,
    choose_partition_count,
    text_chunks,
)
from starcast.llm.hash_arrays import SortedMap
from starcast.llm.shelf import ArrowStore
from starcast.operators.skew import union_all
from starcast.sources.filesystem import StoragePath
from starcast.sources.scratch import materialize

# Maximum total size of the maps that every worker memory-maps. Workers on the same machine share the pages.
MAPPED_BYTES_SETTING = "spark.starcast.maxMappedBytes"
DEFAULT_MAPPED_BYTES = 8 << 30

# For larger maps, texts are staged in blocks of up to this size and their keys are shuffled to the shards.
_BLOCK_BYTES = 8 << 20
_MESSAGES_SCHEMA = "block string, probe long, shard long, content binary"
_SHAPE_HEADER = struct.Struct("<IH")

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardedMap:
    """Handle to a map's shard files. Each hash maps to ``width`` integers, all zero if the hash is missing."""

    folder: str
    n_shards: int
    shard_type: type
    width: int
    copied: bool = False

    @classmethod
    def new(
        cls,
        spark: SparkSession,
        label: str,
        n_shards: int,
        shard_type: type,
        width: int,
    ) -> ShardedMap:
        """Create a map with no shard files yet. The caller must write every shard, including empty ones."""
        return cls(ArrowStore.new(spark, label).folder, n_shards, shard_type, width)

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        label: str,
        shard_type: type,
        n_rows: int,
        rows_per_shard: int,
    ) -> ShardedMap:
        """Store about ``n_rows`` rows, each a unique ``hash`` and integer values, using ``shard_type.build``."""
        value_cols = [name for name in rows.columns if name != "hash"]
        sharded_map = cls.new(
            rows.sparkSession,
            label,
            choose_partition_count(rows, n_rows, rows_per_shard),
            shard_type,
            len(value_cols),
        )

        def write_shard(shard: int, table: pa.Table) -> Columns:
            hashes = table["hash"].to_numpy().view(np.uint64)
            sharded_map.write(
                shard,
                shard_type.build(
                    hashes, [table[name].to_numpy() for name in value_cols]
                ),
            )
            return {"shard": [shard]}

        sharded_map.map_shards(
            rows.withColumn("shard", pmod("hash", lit(sharded_map.n_shards))),
            write_shard,
            "shard long",
        ).count()
        return sharded_map

    def save(self, spark: SparkSession, parent_dir: str) -> dict:
        """Copy the shards from scratch storage to a new folder in ``parent_dir`` and return metadata for ``load``."""
        metadata = {"name": self._name, "n_shards": self.n_shards, "width": self.width}
        saved_map = self.load(spark, parent_dir, metadata, self.shard_type)

        def copy_shards(batches: Batches) -> Iterable[Columns]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                saved_map.write(shard, self.read(shard))
                yield {"shard": [shard]}

        map_batches(spark.range(self.n_shards), copy_shards, "shard long").count()
        return metadata

    @classmethod
    def load(
        cls, spark: SparkSession, parent_dir: str, metadata: dict, shard_type: type
    ) -> ShardedMap:
        return cls(
            StoragePath(spark, f"{parent_dir}/{metadata['name']}").qualified(),
            metadata["n_shards"],
            shard_type,
            metadata["width"],
        )

    def map_shards(
        self, rows: DataFrame, kernel: Callable[[int, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Group rows by ``shard`` and run ``kernel`` once per shard, even if empty. Rows must not contain nulls."""
        seeded_df = union_all(
            [
                rows,
                rows.sparkSession.range(self.n_shards, numPartitions=1).toDF("shard"),
            ]
        )
        return map_groups(
            seeded_df,
            ["shard"],
            lambda group: kernel(group["shard"][0].as_py(), group.drop_null()),
            schema,
            self.n_shards,
        )

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) % self.n_shards

    def write(self, shard: int, content: Any) -> None:
        columns = {
            field.name: _to_arrow_list(getattr(content, field.name))
            for field in fields(content)
        }
        self._shelf().put(shard, pa.record_batch(columns))

    def read(self, shard: int) -> Any:
        """Load a shard, memory-mapping a local file or reading a remote one in full."""
        (batch,) = self._shelf().get(shard).to_batches()
        return self.shard_type(
            **{name: _from_arrow_list(batch[name]) for name in batch.column_names}
        )

    def lookup(self) -> Lookup:
        """Return a function that maps hashes to their values, loading each shard lazily."""
        read_shard = cache(self.read)

        def get_values(hashes: np.ndarray) -> np.ndarray:
            shards = downcast_unsigned(self.shard_of(hashes))
            order = np.argsort(shards, kind="stable")
            shards, hashes, inverse_order = (
                shards[order],
                hashes[order],
                np.empty(len(order), np.int64),
            )
            inverse_order[order] = np.arange(len(order))
            shard_values = [
                read_shard(int(shards[start])).get(hashes[start:end])
                for start, end in pairwise(run_offsets(shards))
            ]
            return (
                np.concatenate(shard_values or [np.empty((0, self.width))])
                .take(inverse_order, axis=0)
                .astype(np.int64)
            )

        return get_values

    def on_every_machine(self, spark: SparkSession) -> ShardedMap:
        """Return a map that workers can memory-map, distributed with ``addFile`` unless its folder is mounted."""
        if self._is_mounted():
            return self
        spark.sparkContext.addFile(self.folder, recursive=True)
        return replace(self, copied=True)

    @property
    def _name(self) -> str:
        return self.folder.rpartition("/")[2]

    def _is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    def _shelf(self) -> ArrowStore:
        return ArrowStore(
            f"file:{SparkFiles.get(self._name)}" if self.copied else self.folder
        )


def _to_arrow_list(array: np.ndarray) -> pa.Array:
    flat = pa.array(array.ravel())
    values = (
        flat
        if array.ndim == 1
        else pa.FixedSizeListArray.from_arrays(flat, array.shape[1])
    )
    return pa.LargeListArray.from_arrays([0, len(values)], values)


def _from_arrow_list(list_array: pa.Array) -> np.ndarray:
    if pa.types.is_fixed_size_list(list_array.values.type):
        return list_array.values.values.to_numpy().reshape(
            -1, list_array.values.type.list_size
        )
    return list_array.values.to_numpy()


class Probe(NamedTuple):
    """A map that a kernel reads, where ``keys(chunk)`` returns every key the kernel may look up.

    Keys are hashes, or composite keys of several ids that are looked up by their ``row_hashes``. Unlike hashes,
    small ids compress well. For later probes, ``keys`` also receives the first probe's lookup function.
    """

    target: ShardedMap
    keys: Callable[..., np.ndarray]


def map_with_lookups(
    docs: DataFrame,
    kernel: Callable[..., Iterable[Columns]],
    schema: str | StructType,
    probes: Sequence[Probe],
) -> DataFrame:
    """Run ``kernel(chunks, *lookups)`` over rows with a ``text`` column, passing one lookup function per probe.

    If the maps fit on one machine, every task reads the shard files directly, with no shuffle. Otherwise,
    keys are shuffled to the shards and values are shuffled back. Both strategies give the same results.
    """
    spark = docs.sparkSession
    if not _fits_on_one_machine(spark, [probe.target for probe in probes]):
        return _map_with_fetched_values(docs, kernel, schema, probes)
    targets = [probe.target.on_every_machine(spark) for probe in probes]
    return map_batches(
        docs,
        lambda batches: kernel(text_chunks(batches), *(t.lookup() for t in targets)),
        schema,
    )


def _fits_on_one_machine(spark: SparkSession, maps: Sequence[ShardedMap]) -> bool:
    """Return whether the maps' total size is within the memory-mapping limit.

    Shards are similar in size, so an estimate from the first rejects very large maps without listing their files.
    """
    max_bytes = int(spark.conf.get(MAPPED_BYTES_SETTING, str(DEFAULT_MAPPED_BYTES)))
    estimated_bytes = sum(
        m.n_shards * ArrowStore(m.folder).size(spark, 0) for m in maps
    )
    return (
        estimated_bytes <= 2 * max_bytes
        and sum(StoragePath(spark, m.folder).size() for m in maps) <= max_bytes
    )


def _map_with_fetched_values(
    docs: DataFrame,
    kernel: Callable[..., Iterable[Columns]],
    schema: str | StructType,
    probes: Sequence[Probe],
) -> DataFrame:
    """Run ``kernel`` with lookup values fetched from the shards by shuffle.

    A task holds at most one shard, or one block of texts and its requested values. Texts are written once and
    never shuffled. Requests contain a block's distinct keys. Responses contain only the values, since the keys
    can be recomputed from the block. Both are compressed.
    """
    block_store = ArrowStore.new(docs.sparkSession, "blocks")

    def stage_blocks(batches: Batches) -> Iterable[Columns]:
        for block in text_chunks(batches, _BLOCK_BYTES):
            block_store.put(name := uuid.uuid4().hex, block, compression="zstd")
            yield {"block": [name]}

    blocks_df = materialize(
        map_batches(docs, stage_blocks, "block string"), "block-names"
    )
    n_partitions = choose_partition_count(docs, blocks_df.count(), 1)

    def map_blocks(
        rows: DataFrame,
        block_fn: Callable[[_Block], Iterable[Columns]],
        output_schema: str | StructType,
    ) -> DataFrame:
        build_batch = batch_builder(docs, output_schema)

        def process_block(responses: pa.Table) -> pa.Table:
            name = responses["block"][0]
            block = _Block(
                name,
                list(text_chunks(block_store.get(name.as_py()).to_batches())),
                responses,
                probes,
            )
            batches = [build_batch(columns) for columns in block_fn(block)]
            return pa.Table.from_batches(batches) if batches else pa.table({})

        return (
            rows.repartition(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(process_block, output_schema)
        )

    def fetch_values(input_df: DataFrame, probe_indices: range) -> DataFrame:
        requests_df = map_blocks(
            input_df,
            lambda block: map(block.questions, probe_indices),
            _MESSAGES_SCHEMA,
        )
        n_shards = max(probes[i].target.n_shards for i in probe_indices)
        partitioned_df = requests_df.repartition(
            n_shards, "shard"
        ).sortWithinPartitions("probe", "shard")
        return map_batches(
            partitioned_df,
            _make_lookup_kernel([probe.target for probe in probes]),
            _MESSAGES_SCHEMA,
        )

    blocks_df = union_all([blocks_df, fetch_values(blocks_df, range(1))])
    if len(probes) > 1:
        blocks_df = materialize(blocks_df, "values")
        blocks_df = union_all(
            [blocks_df, fetch_values(blocks_df, range(1, len(probes)))]
        )
    return map_blocks(
        blocks_df,
        lambda block: kernel(
            iter(block.chunks), *map(block.lookup, range(len(probes)))
        ),
        schema,
    )


class _Block:
    """A block of texts and the lookup ``responses`` received from the shards so far."""

    def __init__(
        self,
        name: pa.Scalar,
        chunks: Sequence[pa.RecordBatch],
        responses: pa.Table,
        probes: Sequence[Probe],
    ):
        self.chunks = chunks
        self._name = name
        self._answers = responses
        self._probes = probes
        self._lookups: dict[int, Lookup] = {}

    def questions(self, probe: int) -> Columns:
        keys, shards = self._keys(probe)
        offsets = run_offsets(shards)
        content = [_compress_keys(keys[start:end]) for start, end in pairwise(offsets)]
        return {
            "block": self._name,
            "probe": pa.scalar(probe),
            "shard": shards[offsets[:-1]],
            "content": content,
        }

    def lookup(self, probe: int) -> Lookup:
        if probe not in self._lookups:
            (keys, _), width = self._keys(probe), self._probes[probe].target.width
            responses = (
                self._answers.filter(pc.field("probe") == probe)
                .sort_by("shard")["content"]
                .to_pylist()
            )
            values = np.concatenate(
                [np.empty((0, width), np.uint64), *map(_decompress_matrix, responses)]
            )
            values = values.view(np.int64).reshape(len(keys), width)
            self._lookups[probe] = SortedMap.build(
                _keys_to_hashes(keys), list(values.T)
            ).get
        return self._lookups[probe]

    def _keys(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a probe's distinct keys, as rows sorted by shard and then by key, and their shard ids."""
        (target, key_fn), lookup_args = self._probes[probe], (
            [self.lookup(0)] if probe else []
        )
        keys = np.concatenate(
            [np.column_stack([key_fn(chunk, *lookup_args)]) for chunk in self.chunks]
        )
        hashes = _keys_to_hashes(keys)
        _, unique_indices = factorize(hashes)
        keys = keys[unique_indices]
        shards = target.shard_of(hashes[unique_indices])
        order = np.lexsort([*keys.T[::-1], downcast_unsigned(shards)])
        return keys[order], shards[order]


def _make_lookup_kernel(
    targets: Sequence[ShardedMap],
) -> Callable[[Batches], Iterable[Columns]]:
    """Return a kernel that replaces the keys in each request with their values."""

    def handle_requests(batches: Batches) -> Iterable[Columns]:
        read_shard = lru_cache(maxsize=1)(
            lambda probe, shard: targets[probe].read(shard)
        )

        def get_compressed_values(probe: int, shard: int, keys: bytes) -> bytes:
            return _compress_matrix(
                read_shard(probe, shard).get(_keys_to_hashes(_decompress_keys(keys)))
            )

        for batch in batches:
            request_cols = (
                batch[name].to_pylist() for name in ("probe", "shard", "content")
            )
            yield {
                **batch_to_columns(batch),
                "content": list(map(get_compressed_values, *request_cols)),
            }

    return handle_requests


def _keys_to_hashes(keys: np.ndarray) -> np.ndarray:
    return row_hashes(keys.T) if keys.shape[1] > 1 else keys.ravel()


def _compress_matrix(rows: np.ndarray) -> bytes:
    """Compress an integer matrix in byte-plane order. For small values, most planes are all zeros."""
    planes = np.ascontiguousarray(rows, np.uint64).view(np.uint8).T
    return _SHAPE_HEADER.pack(*rows.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_matrix(content: bytes) -> np.ndarray:
    rows = np.empty(_SHAPE_HEADER.unpack_from(content), np.uint64)
    planes = rows.view(np.uint8).T
    data = pa.decompress(content[_SHAPE_HEADER.size :], rows.nbytes, "zstd")
    planes[:] = np.frombuffer(data, np.uint8).reshape(planes.shape)
    return rows


def _compress_keys(sorted_keys: np.ndarray) -> bytes:
    """Compress sorted keys, delta-encoding the first column."""
    keys = sorted_keys.astype(np.uint64)
    keys[1:, 0] = np.diff(keys[:, 0])
    return _compress_matrix(keys)


def _decompress_keys(content: bytes) -> np.ndarray:
    keys = _decompress_matrix(content)
    keys[:, 0] = np.cumsum(keys[:, 0])
    return keys
