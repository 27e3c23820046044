"""Helpers for running Arrow kernels over DataFrames and avoiding name collisions with passthrough columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.arrays import lengths_to_offsets, run_offsets
from starcast.session import ship_package

# Approximate bytes of text per chunk, which bounds kernel memory. A single long text can exceed it.
CHUNK_BYTES = 1 << 21

# Smaller chunk size for kernels that store several numbers per character.
SMALL_CHUNK_BYTES = 1 << 20

_PASSTHROUGH_PREFIX = "_carried_"

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]


def isolate_columns(
    df: DataFrame, *input_columns: str, **derived_columns: Column
) -> DataFrame:
    """Keep ``input_columns``, add ``derived_columns``, and alias all other columns to avoid name collisions.

    Input columns are matched case-insensitively. If several match, an exact match is preferred, then the first.
    """
    aliases = {name: f"{_PASSTHROUGH_PREFIX}new_{name}" for name in derived_columns}
    extended_df = df.select(
        "*", *(value.alias(aliases[name]) for name, value in derived_columns.items())
    )
    original_names = df.columns
    new_names = [f"{_PASSTHROUGH_PREFIX}{i}" for i in range(len(original_names))]
    lowercase_names = [name.lower() for name in original_names]
    for name in set(input_columns).intersection(lowercase_names):
        new_names[
            (original_names if name in original_names else lowercase_names).index(name)
        ] = name
    return extended_df.toDF(*new_names, *derived_columns)


def restore_columns(
    result_df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo ``isolate_columns`` and append ``added_columns``, replacing any original columns of the same name."""
    result_names = set(result_df.columns)
    replaced_names = {name.lower() for name in added_columns}
    original_columns = [
        col(
            f"{_PASSTHROUGH_PREFIX}{i}"
            if f"{_PASSTHROUGH_PREFIX}{i}" in result_names
            else name.lower()
        ).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return result_df.select(*original_columns, *added_columns)


def row_digest(df: DataFrame) -> Column:
    """Hash all columns of an ``isolate_columns`` result, for use as a deterministic tie-breaker."""
    return xxhash64(*(col(name).cast("string") for name in df.columns))


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in ``fields_ddl`` appended."""
    return StructType(df.schema.fields + StructType.fromDDL(fields_ddl).fields)


def batch_to_columns(batch: pa.RecordBatch | pa.Table) -> dict[str, Any]:
    return dict(zip(batch.column_names, batch.columns))


def text_chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of whole rows whose ``text`` starts in the same ``limit``-byte window."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // limit)):
            yield batch.slice(start, end - start)


def batch_builder(
    df: DataFrame, schema: str | StructType
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts a kernel's output columns to a record batch with the given schema.

    Also ships the package to the workers so that they can import it.
    """
    ship_package(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def build_batch(columns: Columns) -> pa.RecordBatch:
        values = [columns[name] for name in arrow_schema.names]
        n_rows = next(
            len(value) for value in values if not isinstance(value, pa.Scalar)
        )
        return pa.record_batch(
            [_as_column(value, n_rows) for value in values], arrow_schema
        )

    return build_batch


def _as_column(value: Any, n_rows: int) -> Any:
    """Convert a value to a batch column, repeating an Arrow scalar for every row."""
    if isinstance(value, pa.Scalar):
        return pa.repeat(value, n_rows)
    return value.combine_chunks() if isinstance(value, pa.ChunkedArray) else value


def map_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run a kernel over each partition's batches. The kernel yields its output as dicts of columns."""
    build_batch = batch_builder(df, schema)

    def process_partition(batches: Batches) -> Batches:
        yield from map(build_batch, kernel(batches))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Otherwise a reused worker stays at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str | StructType,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a kernel over each group of rows. The caller must ensure that group sizes are bounded.

    Adaptive query execution sizes tasks by bytes, so set ``n_tasks`` for small but compute-heavy inputs.
    """
    build_batch = batch_builder(df, schema)
    partitioned_df = df.repartition(n_tasks, *keys) if n_tasks else df
    return partitioned_df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(kernel(group))]), schema
    )


def choose_partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, with at least one per core."""
    return max(
        -(-total_size // partition_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )
