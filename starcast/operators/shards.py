"""Generate business pairs within the task that consumes them, so that pairs are never shuffled.

Businesses are partitioned into *shards*, one per task. A user's history is shuffled to a shard as a few arrays and
only then exploded into one row per pair. Aggregations, joins and ranking need no further shuffle as long as their keys
include ``shard``. The shard count scales with the number of pairs, so each task's data fits in memory without spilling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.operators.skew import lookup, running_totals
from starcast.sources.scratch import materialize

SHARD = "shard"
LOCAL_PAIR_KEYS = [SHARD, "item", "neighbor"]
BLOCK_KEYS = ["user", "neighbor_block"]

# When present, this column is hashed instead of ``item`` to choose the shard.
ROUTING_KEY = "home"

COMMUNITY = "community"
_ASSIGNED_SHARD = "assigned_shard"

# Below this many rows per task, extra parallelism is not worth the task overhead.
_MIN_ROWS = 50_000

# Maximum number of distinct star values for which a dictionary index fits in one byte.
_MAX_STAR_VALUES = 127


def as_neighbors(cells: DataFrame) -> DataFrame:
    """Rename columns for the neighbor side of a join: ``item`` to ``neighbor``, value columns to ``neighbor_*``."""
    value_exprs = [
        f"{name} AS neighbor_{name}"
        for name in cells.columns
        if name not in ("user", "item", "history")
    ]
    return cells.selectExpr("user", "item AS neighbor", *value_exprs)


def prepare_block_join(
    df: DataFrame, cells: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt a join on ``BLOCK_KEYS``: replicate ``df`` per history block and hash ``cells`` into blocks as neighbors."""
    n_blocks = f"ceil(history / {block_size})"
    replicated = df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks} - 1)) AS neighbor_block"
    )
    return replicated, as_neighbors(
        cells.selectExpr("*", f"pmod(xxhash64(item), {n_blocks}) AS block")
    )


def is_more_rated(entry: Column) -> Column:
    """Return a predicate for neighbors with more ``raters`` than the row's ``item``, or as many and a higher code.

    Filtering on it generates each pair once and keeps nearly all of a popular business's pairs out of its shard.
    """
    raters = col("raters")
    neighbor_raters = entry["neighbor_raters"]
    return (neighbor_raters > raters) | (
        (neighbor_raters == raters) & (entry["neighbor"] > col("item"))
    )


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Mark the build side of a shard-local hash join. The planner would otherwise underestimate and broadcast it."""
    return df.hint("shuffle_hash")


@dataclass(frozen=True)
class NeighborEncoding:
    """Lossless encoding of neighbor columns to reduce shuffle size. The default is a no-op.

    Attributes:
        short_codes: whether all encoded ids fit in four bytes.
        star_values: all distinct star values, if there are few enough for dictionary encoding.
    """

    short_codes: bool = False
    star_values: tuple[float, ...] = ()

    @classmethod
    def of(cls, cells: DataFrame) -> NeighborEncoding:
        """Infer the most compact encoding that can represent all cells."""
        max_codes = cells.groupBy("stars").agg(
            F.max(greatest("user", "item")).alias("code")
        )
        top_rows = max_codes.orderBy(desc("code")).take(_MAX_STAR_VALUES + 1)
        star_values = (
            sorted(row.stars for row in top_rows)
            if len(top_rows) <= _MAX_STAR_VALUES
            else ()
        )
        return cls(all(row.code < 2**31 for row in top_rows), tuple(star_values))

    def pack(self, neighbors: DataFrame) -> DataFrame:
        """Downcast ``neighbor`` and dictionary-encode ``neighbor_stars``, where applicable."""
        if self.star_values and "neighbor_stars" in neighbors.columns:
            star_index = array_position(
                lit(list(self.star_values)), col("neighbor_stars")
            )
            neighbors = neighbors.withColumn(
                "neighbor_stars", star_index.cast("tinyint")
            )
        return (
            neighbors.withColumn("neighbor", col("neighbor").cast("int"))
            if self.short_codes
            else neighbors
        )

    def unpack(self, neighbors: DataFrame) -> DataFrame:
        """Decode the columns encoded by ``pack``."""
        if self.star_values and "neighbor_stars" in neighbors.columns:
            stars = get(lit(list(self.star_values)), col("neighbor_stars") - 1)
            neighbors = neighbors.withColumn("neighbor_stars", stars)
        return (
            neighbors.withColumn("neighbor", col("neighbor").cast("bigint"))
            if self.short_codes
            else neighbors
        )


@dataclass(frozen=True)
class Shards:
    """A partitioning into ``count`` shards, with histories shuffled in blocks of about ``block_size`` ratings.

    Attributes:
        assignment: key-to-shard mapping that replaces hash partitioning. Rows with unmapped keys are dropped.
    """

    count: int
    block_size: int
    assignment: DataFrame | None = None

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        n_rows: float,
        max_rows_per_shard: int,
        block_size: int,
    ) -> Shards:
        """Create enough shards to keep the cluster busy, with at most about ``max_rows_per_shard`` rows each."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS)
        )
        return cls(
            max(2, parallelism, math.ceil(n_rows / max_rows_per_shard)), block_size
        )

    def by_community(
        self, loads: DataFrame, communities: DataFrame, key: str = "item"
    ) -> Shards:
        """Return a copy that range-partitions the keys in ``loads`` by community, balancing ``load`` across shards."""
        members = materialize(
            loads.select(key, "load").join(communities, key, "left"), "members"
        )
        load_per_shard = (
            members.agg(zeroifnull(F.sum("load"))).first()[0] // self.count + 1
        )
        single_group = members.withColumn("line", lit(0))
        cumulative_loads = running_totals(
            single_group, ["line"], [COMMUNITY, key], {"earlier": col("load")}
        )
        assignment = cumulative_loads.selectExpr(
            key, f"int(earlier div {load_per_shard}) AS {_ASSIGNED_SHARD}"
        )
        return replace(self, assignment=materialize(assignment, "assignment"))

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add the assigned shard if there is an assignment. This needs a join, which is cheapest on narrow rows."""
        if self.assignment is None or _ASSIGNED_SHARD in df.columns:
            return df
        return lookup(df, self.assignment, self.assignment.columns[0], "inner")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by ``shard``, taken from the assignment or else from a hash of ``ROUTING_KEY`` or ``item``."""
        if self.assignment is not None:
            return (
                self.addressed(df)
                .withColumnRenamed(_ASSIGNED_SHARD, SHARD)
                .repartitionById(self.count, SHARD)
            )
        shard = pmod(
            xxhash64(ROUTING_KEY if ROUTING_KEY in df.columns else "item"), self.count
        ).cast("int")
        return df.withColumn(SHARD, shard).repartitionById(self.count, SHARD)

    def against_history(
        self,
        df: DataFrame,
        cells: DataFrame,
        predicate: Callable[[Column], Column] | None = None,
        packing: NeighborEncoding = NeighborEncoding(),
    ) -> DataFrame:
        """Join each row to its user's ``cells`` as neighbors, in the ``shard`` of the row's ``item``.

        ``predicate`` filters the neighbor structs before they are shuffled to shards. ``packing`` must be able to
        represent all cells.
        """
        input_cols, df = df.columns, self.addressed(df)
        replicated, blocks = prepare_block_join(df, cells, self.block_size)
        neighbor_cols = blocks.drop(*BLOCK_KEYS).columns
        entries = collect_list(
            struct(*sorted(neighbor_cols, key=lambda name: name != "neighbor_raters"))
        )
        # Sort by rater count so that ``is_more_rated`` selects suffixes of one array, which compress well together.
        entries = sort_array(entries) if predicate else entries
        packed = (
            packing.pack(blocks)
            .repartition(*BLOCK_KEYS)
            .groupBy(BLOCK_KEYS)
            .agg(entries.alias("entries"))
        )
        joined = replicated.join(packed.hint("merge"), BLOCK_KEYS)
        if predicate:
            # Wrap the filter in explode; as a plain column it would be re-evaluated by every predicate on its result.
            joined = joined.select(
                *df.columns,
                explode(array(F.filter("entries", predicate))).alias("entries"),
            )
        sharded = self.deal(
            joined.selectExpr(
                *df.columns,
                *(f"entries.{name} AS all_{name}" for name in neighbor_cols),
            )
        )
        value_exprs = (
            f"get(all_{name}, place) AS {name}"
            for name in neighbor_cols
            if name != "neighbor"
        )
        exploded = sharded.selectExpr(
            "*", "posexplode(all_neighbor) AS (place, neighbor)"
        )
        return packing.unpack(
            exploded.selectExpr(SHARD, *input_cols, "neighbor", *value_exprs)
        )
