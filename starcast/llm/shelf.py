"""Write-once Arrow blocks in scratch storage that any number of tasks can read directly.

This avoids shuffling a separate copy of a block to every task that needs it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from starcast.sources.filesystem import StoragePath
from starcast.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class ArrowStore:
    """A directory of Arrow files. ``folder`` is a URI that includes the filesystem scheme."""

    folder: str

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> ArrowStore:
        return cls(StoragePath(spark, new_scratch_path(spark, label)).qualified())

    def put(
        self,
        name: str | int,
        rows: pa.Table | pa.RecordBatch,
        compression: str | None = None,
    ) -> None:
        """Write to a temporary file and rename it, so a retried or failed task never publishes a partial block."""
        filesystem, folder = self._place()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        options = pa.ipc.IpcWriteOptions(compression=compression)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, rows.schema, options=options
        ) as writer:
            writer.write(rows)
        filesystem.move(temp_path, f"{folder}/{name}.arrow")

    def get(self, name: str | int) -> pa.Table:
        """Load a block, memory-mapping a local file or reading a remote one in full."""
        filesystem, folder = self._place()
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with open_file(f"{folder}/{name}.arrow") as source:
            return pa.ipc.open_file(source).read_all()

    def size(self, spark: SparkSession, name: str | int) -> int:
        """Return a block's file size in bytes."""
        return StoragePath(spark, f"{self.folder}/{name}.arrow").size()

    def _place(self) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("file:"):
            return fs.LocalFileSystem(), self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://"))
