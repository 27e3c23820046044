"""Shared utilities for reading streams and processing each micro-batch exactly once.

No job sets a watermark. Ratings can arrive weeks late and duplicates can arrive at any time, and no rating may
be dropped or double-counted. State therefore grows with the stream, and is stored on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.session import SHUFFLE_PARTITIONS
from starcast.sources.scratch import materialize, scratch_scope

# Defaults applied when a job starts, unless the session already sets them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = path.rstrip("/").rpartition("/")
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


@dataclass(frozen=True)
class StreamJob:
    """Checkpointed stream writers, with a ``read`` function that returns their output table."""

    spark: SparkSession
    writers: list[DataStreamWriter]
    read: Callable[[], DataFrame]

    def follow(self, trigger_interval: str) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger such as ``"1 minute"``."""
        return self._start(processingTime=trigger_interval)

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the output table."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _start(self, **trigger_options) -> list[StreamingQuery]:
        with _state_store_conf(self.spark):
            return [
                writer.trigger(**trigger_options).start() for writer in self.writers
            ]


def foreach_batch_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch, version)`` per micro-batch and checkpoints under ``folder``.

    Versions start at 1, and a batch replayed after a failure gets the same version. ``process_batch`` is
    exactly-once if it reads stored tables as they were ``before`` that version and writes that version.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates streaming state only once, however often ``process_batch`` reads it,
        # and moves it to the caller's session, where adaptive query execution is enabled.
        with scratch_scope(spark):
            process_batch(materialize(batch, "batch", spark), batch_id + 1)

    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(handle_batch)
    )


def union_with_new_flag(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Materialize the deduplicated union of both inputs, with ``is_new`` true for rows found only in ``batch``."""
    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        batch.withColumn("is_new", lit(True))
    )
    return materialize(
        combined_df.groupBy(batch.columns).agg(bool_and("is_new").alias("is_new")),
        "marked",
    )


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    # The state partition count is fixed on the first run, and Spark's default of 200 is rarely appropriate.
    settings = {
        **STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
