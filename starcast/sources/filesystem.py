"""File utilities built on the Hadoop FileSystem API, for any supported path scheme."""

from __future__ import annotations

import json
import uuid
from typing import Any, ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of all entries that this library's writers create in an output directory.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "predictor=",
)


class StoragePath:
    """A file or directory on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def contains(self, other: StoragePath) -> bool:
        """Return True if ``other`` is this path or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified()}/")

    def names(self) -> list[str]:
        """List a directory's sorted entry names, or a file's own name. The list is empty if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        temp_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())


class ManagedFolder(StoragePath):
    """A newly created directory with a random name. The library only ever deletes these directories."""

    _made: ClassVar[dict[str, ManagedFolder]] = {}

    def __init__(self, spark: SparkSession, parent_dir: str, findable: bool = False):
        self.path = f"{parent_dir}/starcast-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        if findable:
            self._made[self.path] = self

    @classmethod
    def find(cls, path: str) -> ManagedFolder | None:
        """Return the ``findable`` directory at ``path``, if this process created it and has not deleted it."""
        return cls._made.get(path)

    def delete(self) -> None:
        self._fs.delete(self._path, True)
        self._made.pop(self.path, None)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites only the output of a previous run at ``path``.

    Raises ``FileExistsError`` if the path contains anything other than Spark output, so a
    mistyped output path cannot delete a data directory.
    """
    for name in StoragePath(rows.sparkSession, path).names():
        if not name.startswith(_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"{path} holds {name!r}, which is not earlier output; not replacing it"
            )
    return rows.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it back."""
    safe_overwrite_writer(rows, path).format("parquet").save()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
