"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage, and gives the planner a true size to choose
joins by. Scratch space is removed when the application exits, or earlier with ``scratch_scope``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_lock = threading.Lock()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = ManagedFolder(spark, f"file:{tempfile.gettempdir()}")
        temp_dir.delete_on_exit()
        checkpoint_dir = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _current_folder(spark: SparkSession) -> ManagedFolder:
    if scope := _scope.get():
        return scope
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _application_folders:
            _application_folders[key] = ManagedFolder(spark, checkpoint_dir)
            _application_folders[key].delete_on_exit()
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in scratch space."""
    return f"{_current_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark`` (default: the DataFrame's session)."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A rolling checkpoint for loops in which each iteration depends only on the previous one.

    When used as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        folder = ManagedFolder(self._spark, _current_folder(self._spark).path)
        path = f"{folder.path}/{self._label}"
        rows.write.parquet(path)
        self._discard()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(path)

    def _discard(self) -> None:
        if self._folder:
            self._folder.delete()

    def __enter__(self) -> IterationCheckpoint:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Long-running jobs wrap each batch in this. DataFrames built inside must not be used afterwards.
    """
    folder = ManagedFolder(spark, _current_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.delete()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write inside the block as soon as that write completes.

    Otherwise they remain until the driver runs garbage collection, so a multi-step job needs disk for all of them at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # When blocks overlap, only the one that enabled cleanup restores the setting.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
