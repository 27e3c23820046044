"""A keyed Parquet table with atomic commits and a write cost proportional to the size of the change.

Rows are bucketed by key hash. Every write goes to a new directory under ``data/``, with one part per
affected bucket. Parts become visible once a numbered commit file under ``commits/`` references them, so a
failed job leaves the previous version readable. Upserts are merge-on-read: they write only the changed rows,
as overlay parts that take precedence over older parts. Parts are sorted by key hash and use small Parquet
pages, so a lookup of a few keys reads about one page per part in the matching buckets.

Only one writer at a time is supported. It deletes a directory it created once none of the last
``KEPT_VERSIONS`` versions references it. Data written by previous runs is left in place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.session import SHUFFLE_PARTITIONS
from starcast.sources.filesystem import StoragePath, ManagedFolder
from starcast.sources.tables import create_local_dataframe

# When a bucket exceeds this many parts, its newest parts are compacted to keep reads cheap.
MAX_PARTS = 12
KEPT_VERSIONS = 10

# Maximum number of key hashes to push down to the Parquet reader for page skipping.
MAX_PUSHDOWN_KEYS = 256

# Use small pages and a truncated column index: rows are sorted by hash, so string min/max statistics do not help.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 1024,
    "parquet.columnindex.truncate.length": 4,
}

_BUCKET_PRUNING_FACTOR = 4
_HASH_BITS = 31
_HASH = "_hash"
_BUCKET = "_bucket"
_RANGE = "_range"
_VERSION = "_version"
_DELETED = "_deleted"


class _Part(NamedTuple):
    """The output of one write for one bucket. Unless ``overlays`` is set, it shares no keys with older parts."""

    folder: str
    size: int
    overlays: bool

    @property
    def write(self) -> str:
        """The parent directory of all parts from the same write. Their keys are disjoint."""
        return self.folder.rpartition("/")[0]


@dataclass(frozen=True)
class _Commit:
    """The manifest of one table version, listing the parts of each bucket, oldest first."""

    version: int
    schema: dict
    keys: list[str]
    bucket_by: list[str]
    buckets: list[list[_Part]]
    notes: dict = field(default_factory=dict)

    @property
    def fields(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def key_hash(self) -> Column:
        return shiftrightunsigned(xxhash64(*self.bucket_by), 64 - _HASH_BITS).cast(
            "int"
        )

    @property
    def bucket(self) -> Column:
        return self.hash_range(per_bucket=1)

    def hash_range(self, per_bucket: int) -> Column:
        return shiftright(
            self.key_hash.cast("long") * (len(self.buckets) * per_bucket), _HASH_BITS
        )


class StoredTable:
    """A versioned table stored at ``path``. Versions are numbered consecutively from 0.

    A new table has ``n_buckets`` buckets (default: one per cluster core), fixed until it is overwritten.
    A write may specify its target ``version``. If that is already the latest version, the write is a
    no-op, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        self.path = path
        self._n_buckets = n_buckets or spark.sparkContext.defaultParallelism
        self._last_listed: dict[ManagedFolder, int] = {}

    def exists(self) -> bool:
        return self._commit_file(0).exists()

    def next_version(self) -> int:
        """Find the next version by binary search, since a stream creates too many commits to list on every batch."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def notes(self) -> dict:
        """Return the custom metadata most recently recorded with a commit."""
        return self._commit().notes

    def size(self) -> int:
        """Return the size of the current version in bytes."""
        return sum(part.size for parts in self._commit().buckets for part in parts)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or version ``before - 1`` if ``before`` is given."""
        commit = self._commit(before)
        return self._rows(commit, range(len(commit.buckets)))

    def matching(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the table with ``lookup_keys``, which is evaluated twice."""
        return self.near(lookup_keys, before).join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )

    def near(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows that match ``lookup_keys``.

        If it includes the bucketing columns and they have few distinct values, most of the table is pruned.
        """
        commit = self._commit(before)
        n_buckets = len(commit.buckets)
        if not set(commit.bucket_by) <= set(lookup_keys.columns) or not any(
            commit.buckets
        ):
            return self._rows(commit, range(n_buckets))
        full_scan_threshold = 1 + max(
            MAX_PUSHDOWN_KEYS, _BUCKET_PRUNING_FACTOR * n_buckets
        )
        hashes = [
            value
            for (value,) in lookup_keys.select(commit.key_hash)
            .distinct()
            .limit(full_scan_threshold)
            .collect()
        ]
        buckets = (
            range(n_buckets)
            if len(hashes) == full_scan_threshold
            else {value * n_buckets >> _HASH_BITS for value in hashes}
        )
        if len(hashes) > MAX_PUSHDOWN_KEYS:
            return self._rows(commit, buckets)
        # Use OR: Parquet prunes pages by only the min/max of a long IN list, but checks each equality separately.
        return self._rows(
            commit,
            buckets,
            " OR ".join(["false", *(f"{_HASH} = {value}" for value in hashes)]),
        )

    def create_if_absent(
        self,
        schema: str | StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table if none exists. ``bucket_by`` may be a subset of ``keys``."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(self._empty(struct_type, keys, bucket_by))

    def overwrite(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Replace the table contents with ``rows``. Later upserts require ``keys`` to be unique and non-null."""
        commit = replace(self._empty(rows.schema, keys, bucket_by), notes=notes or {})
        self._publish(self._with_rows(commit, rows, overlays=False))

    def append(
        self, rows: DataFrame, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Append ``rows`` with optional ``notes`` metadata. If the table also receives upserts, the keys must be new."""
        if commit := self._begin(version):
            self._publish(
                self._with_rows(
                    replace(commit, notes=notes or commit.notes), rows, overlays=False
                )
            )

    def upsert(
        self,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or replace ``rows``, one per key, and remove the keys in ``deletes``."""
        if commit := self._begin(version):
            self._publish(self._with_rows(commit, rows, overlays=True, deletes=deletes))

    def forget_earlier_versions(self) -> list[str]:
        """Vacuum this run's directories that the current version does not use; return those left by previous runs."""
        referenced_dirs = {
            part.write for parts in self._commit().buckets for part in parts
        }
        unused_paths = [
            f"{self.path}/data/{name}"
            for name in self._location("data").names()
            if f"data/{name}" not in referenced_dirs
        ]
        for folder in filter(None, map(ManagedFolder.find, unused_paths)):
            folder.delete()
        return [path for path in unused_paths if StoragePath(self.spark, path).exists()]

    def _empty(
        self, schema: StructType, keys: Sequence[str], bucket_by: Sequence[str]
    ) -> _Commit:
        buckets = [[] for _ in range(self._n_buckets)]
        return _Commit(
            self.next_version(),
            schema.jsonValue(),
            list(keys),
            list(bucket_by or keys),
            buckets,
        )

    def _commit_file(self, version: int) -> StoragePath:
        return self._location(f"commits/{version:012d}.json")

    def _commit(self, before: int | None = None) -> _Commit:
        version = (self.next_version() if before is None else before) - 1
        if version < 0:
            raise FileNotFoundError(f"No committed table at {self.path}")
        commit = _Commit(**self._commit_file(version).read_json())
        return replace(
            commit,
            buckets=[[_Part(*part) for part in parts] for parts in commit.buckets],
        )

    def _begin(self, version: int | None) -> _Commit | None:
        """Return a copy of the latest commit with the next version number, or None if ``version`` is a replay."""
        latest = self._commit()
        if version == latest.version:
            return None
        if version not in (None, latest.version + 1):
            raise ValueError(
                f"{self.path} is at version {latest.version}; it cannot take version {version}"
            )
        return replace(latest, version=latest.version + 1)

    def _publish(self, commit: _Commit) -> None:
        self._commit_file(commit.version).create_json(asdict(commit))
        referenced_dirs = {
            f"{self.path}/{part.write}" for parts in commit.buckets for part in parts
        }
        for folder, version in list(self._last_listed.items()):
            if folder.path in referenced_dirs:
                self._last_listed[folder] = commit.version
            elif version + KEPT_VERSIONS <= commit.version:
                folder.delete()
                del self._last_listed[folder]

    def _with_rows(
        self,
        commit: _Commit,
        rows: DataFrame,
        overlays: bool,
        deletes: DataFrame | None = None,
    ) -> _Commit:
        records = rows.select(*commit.fields.names, lit(False).alias(_DELETED))
        if deletes is not None:
            tombstones = deletes.select(*commit.keys, lit(True).alias(_DELETED))
            records = records.unionByName(tombstones, allowMissingColumns=True)
        buckets = list(commit.buckets)
        for bucket_id, part_info in self._write(
            commit, records.withColumn(_VERSION, lit(commit.version).cast("bigint"))
        ):
            # Once a bucket has an overlay, appends must be overlays too, or an older tombstone could mask a new key.
            buckets[bucket_id] = [
                *buckets[bucket_id],
                _Part(*part_info, overlays or _has_overlay(buckets[bucket_id])),
            ]
        return self._compacted(replace(commit, buckets=buckets))

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact the newest parts of buckets over ``MAX_PARTS``. Tombstones are dropped if no older part remains."""
        n_retained = {
            bucket_id: _count_parts_to_keep(parts)
            for bucket_id, parts in enumerate(commit.buckets)
            if len(parts) > MAX_PARTS
        }
        if not n_retained:
            return commit
        parts_to_compact = {
            bucket_id: commit.buckets[bucket_id][count:]
            for bucket_id, count in n_retained.items()
        }
        records = self._records(
            commit, [part for parts in parts_to_compact.values() for part in parts]
        )
        records = records.filter(
            ~col(_DELETED)
            | commit.bucket.isin(
                [bucket_id for bucket_id in n_retained if n_retained[bucket_id]]
            )
        )
        buckets = [
            parts[: n_retained.get(bucket_id)]
            for bucket_id, parts in enumerate(commit.buckets)
        ]
        for bucket_id, part_info in self._write(commit, records):
            buckets[bucket_id].append(
                _Part(
                    *part_info,
                    n_retained[bucket_id] > 0
                    and _has_overlay(parts_to_compact[bucket_id]),
                )
            )
        return replace(commit, buckets=buckets)

    def _write(
        self, commit: _Commit, records: DataFrame
    ) -> list[tuple[int, tuple[str, int]]]:
        """Write ``records`` and return ``(bucket_id, (folder, size))`` for each new part.

        A part too large for one task is split by hash range, so each key appears in only one of its files.
        """
        output_dir = ManagedFolder(self.spark, f"{self.path}/data", findable=True)
        self._last_listed[output_dir] = commit.version
        relative_dir = output_dir.path.removeprefix(f"{self.path}/")
        prefix = f"{_BUCKET}="
        ranges_per_bucket = max(
            1, int(self.spark.conf.get(SHUFFLE_PARTITIONS)) // len(commit.buckets)
        )
        layout_cols = {
            _HASH: commit.key_hash,
            _BUCKET: commit.bucket,
            _RANGE: commit.hash_range(ranges_per_bucket),
        }
        rebalanced_df = (
            records.withColumns(layout_cols).hint("rebalance", _RANGE).drop(_RANGE)
        )
        writer = rebalanced_df.sortWithinPartitions(_BUCKET, _HASH).write.options(
            **_PARQUET_OPTIONS
        )
        writer.mode("append").partitionBy(_BUCKET).parquet(output_dir.path)
        return [
            (
                int(name.removeprefix(prefix)),
                (
                    f"{relative_dir}/{name}",
                    self._location(f"{relative_dir}/{name}").size(),
                ),
            )
            for name in output_dir.names()
            if name.startswith(prefix)
        ]

    def _location(self, folder: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{folder}")

    def _records(
        self, commit: _Commit, parts: Sequence[_Part], condition: str = "true"
    ) -> DataFrame:
        """Return the latest record for each key in ``parts``, including tombstones."""
        schema = (
            commit.fields.add(_DELETED, "boolean")
            .add(_VERSION, "long")
            .add(_HASH, "integer")
        )

        def scan_parts(overlays: bool) -> DataFrame:
            paths = [
                f"{self.path}/{part.folder}"
                for part in parts
                if part.overlays == overlays
            ]
            df = (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else create_local_dataframe(self.spark, [], schema)
            )
            # Only overlays can contain tombstones, so the column can be pruned when scanning other parts.
            return df.filter(condition).withColumn(_DELETED, col(_DELETED) & overlays)

        if not _has_overlay(parts):
            return scan_parts(overlays=False)
        latest_changes = changes = scan_parts(overlays=True)
        if len({part.write for part in parts if part.overlays}) > 1:
            value_cols = [name for name in schema.names if name not in commit.keys]
            latest_changes = changes.groupBy(commit.keys).agg(
                *(max_by(name, _VERSION).alias(name) for name in value_cols)
            )
        return latest_changes.unionByName(
            scan_parts(overlays=False).join(changes, commit.keys, "left_anti")
        )

    def _rows(
        self, commit: _Commit, buckets: Iterable[int], condition: str = "true"
    ) -> DataFrame:
        records = self._records(
            commit,
            [part for bucket_id in buckets for part in commit.buckets[bucket_id]],
            condition,
        )
        return records.filter(~col(_DELETED)).select(commit.fields.names)


def _has_overlay(parts: Sequence[_Part]) -> bool:
    return any(part.overlays for part in parts)


def _count_parts_to_keep(parts: Sequence[_Part]) -> int:
    """Return how many of the oldest parts to exclude from compaction.

    To limit write amplification, an older part is compacted only once the newer ones total at least half its size.
    """
    count = len(parts) - 2
    while count and parts[count - 1].size <= 2 * sum(
        part.size for part in parts[count:]
    ):
        count -= 1
    return count
