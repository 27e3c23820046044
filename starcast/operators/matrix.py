"""Deduplicated ratings with integer-encoded ids, built once for all computations on business pairs.

Comparing businesses expands each rating into tens of rows. Shuffling those with 8-byte codes instead
of string ids halves the run time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, least, struct

from starcast.functions.weights import deviation
from starcast.operators.communities import business_communities
from starcast.operators.ratings import (
    MEAN_KINDS,
    distinct_pairs,
    rating_stats,
    sort_ratings_by_user,
)
from starcast.operators.shards import (
    BLOCK_KEYS,
    NeighborEncoding,
    Shards,
    as_neighbors,
    prepare_block_join,
)
from starcast.operators.skew import numbered
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.session import run_concurrently
from starcast.sources.filesystem import StoragePath, write_table
from starcast.sources.scratch import materialize, scratch_scope

_TABLES = ("users", "businesses", "cells")


@dataclass(frozen=True)
class MatrixLimits:
    """Size thresholds that select the execution strategy for a matrix. None of them affects results.

    Attributes:
        long_history: a user with more ratings is never handled by a single task.
        hot_business: a business with more raters can overload a task through one of its pairs.
        history_block: approximate number of ratings per block when joining user histories.
        broadcast_cells: a matrix with at most this many ratings (about 40 MB) is broadcast instead.
        cells_per_request: with at least this many ratings per request, a matrix too large to broadcast
            is first filtered to the cells relevant to the requests.
        packed_businesses: maximum number of businesses for which two codes fit in one 64-bit integer.
        shard_pairs: approximate number of business pairs that a task holds at a time.
        popular_business: the requests for a business with more raters are never handled by a single task.
        stored_co_ratings: a store initialised with more co-ratings keeps sums only for popular businesses.
        hashed_shards: a workload that needs more shards is partitioned by community instead of by hash.
    """

    long_history: int = 2000
    hot_business: int = 2_000_000
    history_block: int = 128
    broadcast_cells: int = 500_000
    cells_per_request: int = 1000
    packed_businesses: int = 3_000_000_000
    shard_pairs: int = 1_000_000
    popular_business: int = 50_000
    stored_co_ratings: int = 1_000_000
    hashed_shards: int = 16

    def needs_communities(self, n_pairs: float) -> bool:
        """Return True if hash partitioning ``n_pairs`` pairs would spread user histories over too many shards."""
        return n_pairs > self.hashed_shards * self.shard_pairs

    def shards(self, spark: SparkSession, n_pairs: float) -> Shards:
        """Return shards sized for ``n_pairs`` pairs."""
        return Shards.holding(spark, n_pairs, self.shard_pairs, self.history_block)


@dataclass(frozen=True)
class RatingMatrix:
    """A set of ratings stored as three scratch tables. Integer codes are assigned from 0 in id order.

    Attributes:
        users: ``user_id``, its code ``user``, ``history`` (number of businesses rated) and the distinct
            mean as ``user_mean``.
        businesses: ``business_id``, its code ``item``, ``raters``, ``distinct_mean``, ``rater_mean``.
        cells: one row per deduplicated rating: ``user``, ``item``, ``stars``, ``history``, ``raters``,
            and both kinds of business mean with the rating's deviation from each.
        has_long_histories: whether any user exceeds ``limits.long_history``.
        long_histories_dominate: whether most co-ratings come from such users.
        has_hot_business: whether any business exceeds ``limits.hot_business``.
        has_hot_pair: whether at least two businesses exceed that limit.
        communities: the result of ``business_communities``, if it has been computed.
    """

    users: DataFrame
    businesses: DataFrame
    cells: DataFrame
    n_users: int
    n_businesses: int
    n_cells: int
    has_long_histories: bool
    long_histories_dominate: bool
    has_hot_business: bool
    limits: MatrixLimits
    has_hot_pair: bool = True
    communities: DataFrame | None = None

    @classmethod
    def build(
        cls, ratings: DataFrame, limits: MatrixLimits = MatrixLimits()
    ) -> RatingMatrix:
        """Clean, summarise and code ``seq, user_id, business_id, stars`` rows."""
        sorted_ratings = materialize(
            sort_ratings_by_user(ratings).drop("seq"), "ratings"
        )
        return cls.from_counted(
            sorted_ratings.filter("is_counted"),
            sorted_ratings.filter("NOT is_counted"),
            limits,
        )

    @classmethod
    def from_counted(
        cls,
        deduplicated: DataFrame,
        ratings: DataFrame | None = None,
        limits: MatrixLimits = MatrixLimits(),
    ) -> RatingMatrix:
        """Build a matrix from valid ratings that are deduplicated by pair and cheap to read.

        ``ratings`` holds the superseded rows, if any, and may also include the deduplicated rows.
        """
        deduplicated = deduplicated.select(*PAIR_KEYS, "stars")
        ratings = deduplicated.limit(0) if ratings is None else ratings
        return cls.from_stats(
            deduplicated,
            *(
                rating_stats(ratings, key, deduplicated, in_order=True)
                for key in PAIR_KEYS
            ),
            limits,
        )

    @classmethod
    def from_stats(
        cls,
        deduplicated: DataFrame,
        user_stats: DataFrame,
        business_stats: DataFrame,
        limits: MatrixLimits = MatrixLimits(),
    ) -> RatingMatrix:
        """From ``user_id, business_id, stars`` rows and the ``rating_stats`` of both sides, each sorted by id."""
        spark = deduplicated.sparkSession
        user_attributes = user_stats.selectExpr(
            USER, "n_ratings AS history", "distinct_mean AS user_mean"
        )
        business_attributes = business_stats.selectExpr(
            BUSINESS, "n_ratings AS raters", "distinct_mean", "rater_mean"
        )
        (users, n_users), (businesses, n_businesses) = run_concurrently(
            spark,
            lambda: numbered(user_attributes, "user"),
            lambda: numbered(business_attributes, "item"),
        )
        joined = deduplicated.join(users, USER, "left").join(
            businesses, BUSINESS, "left"
        )
        is_long = f"history > {limits.long_history}"
        summary_df = users.unionByName(businesses, allowMissingColumns=True).selectExpr(
            "zeroifnull(sum(history)) AS n_cells",
            f"count_if({is_long}) > 0 AS has_long_histories",
            f"zeroifnull(sum(if({is_long}, 1D, -1D) * history * history)) > 0 AS long_histories_dominate",
            f"count_if(raters > {limits.hot_business}) > 0 AS has_hot_business",
            f"count_if(raters > {limits.hot_business}) > 1 AS has_hot_pair",
        )
        cells, summary = run_concurrently(
            spark,
            lambda: materialize(joined.drop(*PAIR_KEYS, "user_mean"), "cells"),
            summary_df.first,
        )
        stars = col("stars")
        cells = cells.withColumns(
            {f"{k}_deviation": deviation(stars, col(f"{k}_mean")) for k in MEAN_KINDS}
        )
        return cls(
            users,
            businesses,
            cells,
            n_users,
            n_businesses,
            **summary.asDict(),
            limits=limits,
        )

    @classmethod
    def kept_at(
        cls, path: str, ratings: DataFrame, limits: MatrixLimits = MatrixLimits()
    ) -> RatingMatrix:
        """Load the matrix stored at ``path``, first building and writing it if it does not exist."""
        spark = ratings.sparkSession
        metadata_file = StoragePath(ratings.sparkSession, f"{path}/matrix.json")
        if not metadata_file.exists():
            with scratch_scope(spark):
                fields = vars(cls.build(ratings, limits))
                run_concurrently(
                    spark,
                    *(
                        partial(write_table, fields[name], f"{path}/{name}")
                        for name in _TABLES
                    ),
                )
            metadata_file.create_json(
                {
                    name: value
                    for name, value in fields.items()
                    if name not in (*_TABLES, "limits")
                }
            )
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES),
            **metadata_file.read_json(),
            limits=limits,
        )

    @cached_property
    def n_co_ratings(self) -> float:
        """The number of business pairs rated by the same user, summed over all users."""
        return self.users.selectExpr(
            "zeroifnull(sum(history / 2 * (history - 1)))"
        ).first()[0]

    @cached_property
    def packing(self) -> NeighborEncoding:
        """The most compact encoding for shuffling the cells."""
        return NeighborEncoding.of(self.cells)

    def shards(self, n_pairs: float | None = None) -> Shards:
        """Return shards sized for ``n_pairs`` pairs, or for all co-ratings by default."""
        return self.limits.shards(
            self.cells.sparkSession, self.n_co_ratings if n_pairs is None else n_pairs
        )

    def with_communities(self) -> RatingMatrix:
        """Return the matrix with ``communities`` set. Newly computed ones expire with the current scratch scope."""
        return (
            self
            if self.communities is not None
            else replace(self, communities=business_communities(self.cells))
        )

    def shards_for(self, loads: DataFrame, n_pairs: float) -> Shards:
        """Return shards for the businesses in ``item, load`` rows, assigned by community if ``n_pairs`` is large."""
        if not self.limits.needs_communities(n_pairs):
            return self.shards(n_pairs)
        return self.shards(n_pairs).by_community(
            loads, self.with_communities().communities
        )

    def named_cells(self) -> DataFrame:
        """Return the cells with their ``business_id``, so pairs built from them need no join to get their ids."""
        return self.cells.join(self.businesses.select("item", BUSINESS), "item", "left")

    def short_and_long(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with ``history`` up to ``limits.long_history`` and those above it."""
        is_long = col("history") > self.limits.long_history
        return df.filter(~is_long), df.filter(is_long)

    def code(self, requests: DataFrame) -> DataFrame:
        """Return the distinct requested pairs with their user and business columns, which are null for unknown ids.

        The business's distinct mean is also aliased as ``item_mean``, the name of that fallback.
        """
        joined = (
            distinct_pairs(requests)
            .join(self.businesses, BUSINESS, "left")
            .join(self.users, USER, "left")
        )
        return joined.selectExpr("*", "distinct_mean AS item_mean")

    def dwarfs(self, requests: DataFrame) -> bool:
        """Return True if the matrix is too large to broadcast and the requests too few to justify processing it all."""
        is_large = self.n_cells > self.limits.broadcast_cells
        return (
            is_large
            and requests.count() * self.limits.cells_per_request <= self.n_cells
        )

    def of_users(self, user_codes: DataFrame) -> RatingMatrix:
        """Return the matrix with its cells filtered to the ``user`` codes in a small table."""
        return self._with_cells(self.cells.join(user_codes, "user", "left_semi"))

    def narrowed_to(self, probes: DataFrame) -> RatingMatrix:
        """Filter the cells to those needed to compare each probe's less rated ``item`` with its ``neighbor`` exactly.

        Only the item's raters are considered, so a hot neighbour does not pull in all its users. With few probes, each
        step writes a small table that Spark can broadcast, so the cells are scanned but not shuffled.
        """
        endpoints = probes.selectExpr(
            "stack(2, item, true, neighbor, false) AS (item, is_rarer)"
        )
        probe_items = materialize(endpoints.distinct(), "involved")
        raters = self.cells.join(
            probe_items.filter("is_rarer"), "item", "left_semi"
        ).select("user")
        users = materialize(raters.distinct(), "witnesses")
        return self._with_cells(
            self.cells.join(users, "user", "left_semi").join(
                probe_items, "item", "left_semi"
            )
        )

    def _with_cells(self, cells: DataFrame) -> RatingMatrix:
        cells = materialize(cells, "cells")
        return replace(self, cells=cells, n_cells=cells.count())

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Join the original ids for whichever of the code columns ``user``, ``item`` and ``neighbor`` are present."""
        columns = df.columns
        if "user" in columns:
            df = df.join(self.users.select("user", USER), "user", "left")
        for code_column, id_column in (("item", BUSINESS), ("neighbor", "neighbor_id")):
            if code_column in columns:
                df = df.join(
                    self.businesses.select("item", BUSINESS).toDF(
                        code_column, id_column
                    ),
                    code_column,
                    "left",
                )
        return df

    def with_pair(self, df: DataFrame) -> DataFrame:
        """Add ``pair``, an order-independent key for ``item`` and ``neighbor``.

        If the codes fit, they are packed into one integer, which Spark sorts and hashes much faster than two.
        """
        low = least("item", "neighbor")
        high = greatest("item", "neighbor")
        if self.n_businesses > self.limits.packed_businesses:
            return df.withColumn(
                "pair", struct(low.alias("item"), high.alias("neighbor"))
            )
        return df.withColumn("pair", low * self.n_businesses + high)

    def with_ends(self, df: DataFrame) -> DataFrame:
        """Unpack ``pair`` into its two codes: the smaller as ``item``, the larger as ``neighbor``."""
        if self.n_businesses > self.limits.packed_businesses:
            return df.select("*", "pair.*")
        base = max(self.n_businesses, 1)
        return df.selectExpr(
            "*", f"pair div {base} AS item", f"pair % {base} AS neighbor"
        )

    def against_history(self, df: DataFrame, cells: DataFrame) -> DataFrame:
        """Join each row, which must have ``user`` and ``history``, to that user's ``cells`` as neighbours."""
        if self.n_cells <= self.limits.broadcast_cells and not self.has_long_histories:
            return df.join(broadcast(as_neighbors(cells)), "user")
        return join_history_blocks(df, cells, self.limits.history_block)


def join_history_blocks(df: DataFrame, cells: DataFrame, block_size: int) -> DataFrame:
    """Run ``RatingMatrix.against_history`` as a salted join that scales to any number of cells.

    Each user's history is hashed into blocks and each row is replicated to all of them. This limits the fan-out
    per row to roughly ``block_size`` and spreads the work for a very active user across the cluster.
    """
    replicated, blocks = prepare_block_join(df, cells, block_size)
    # Force a sort-merge join: the planner's size estimate misses the replicated rows, so it might broadcast them.
    return replicated.join(blocks.hint("merge"), BLOCK_KEYS)
