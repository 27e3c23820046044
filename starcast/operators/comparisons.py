"""Inspectable intermediate results for the business pairs that a set of requests needs compared.

A request compares its business with every business that its user rated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    when,
    zeroifnull,
)

from starcast.functions.numbers import nine_decimals
from starcast.functions.weights import has_zero_norm
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import (
    ShardedRequests,
    route_by_popularity,
    candidate_neighbors,
    encode_requests,
    neighbor_mean_columns,
    get_target_items,
)
from starcast.operators.ratings import BLOCK_SIZE, MEAN_KINDS
from starcast.operators.shards import LOCAL_PAIR_KEYS, SHARD, with_hash_join_hint
from starcast.operators.similarity import (
    INDEX_KEYS,
    build_probe_pairs,
    co_ratings,
    moment_weight,
    norms,
    self_co_ratings,
    pair_moments,
    mean_fallback_weight,
)
from starcast.operators.skew import collect_blocks, lookup, concat_blocks
from starcast.schemas import BUSINESS, USER
from starcast.sources.scratch import materialize

_CELL_COLUMNS = ["user", "item", "history"]


def _join_business_attributes(
    sharded: ShardedRequests,
    df: DataFrame,
    mean_kinds: Sequence[str] = (),
    by_neighbor: bool = False,
) -> DataFrame:
    """Join the ids and the given means of both businesses to required pairs keyed by ``LOCAL_PAIR_KEYS``.

    A shard has too many neighbours for Parquet dictionary encoding, so sorting ``by_neighbor`` improves compression.
    """
    aliases = {BUSINESS: "neighbor_id", **neighbor_mean_columns(mean_kinds)}
    df = sharded.described(df, "neighbor", aliases, in_order=by_neighbor)
    return sharded.described(df, "item", {name: name for name in aliases})


def _local_co_ratings(sharded: ShardedRequests, *value_columns: str) -> DataFrame:
    """Return co-ratings of the requested businesses with all others, with ``user_id`` and both sides' values."""
    cells = sharded.matrix.cells.select(*_CELL_COLUMNS, *value_columns)
    cells_with_user_id = cells.join(
        sharded.matrix.users.select("user", USER), "user", "left"
    )
    return sharded.co_ratings(cells_with_user_id, cells).filter("item != neighbor")


def _aggregate_local_overlaps(
    sharded: ShardedRequests, co_rated: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return both ids and the ``aggregates`` of the shard-local co-ratings for each required pair that has any.

    Most candidates have no common rater, so pairs are shuffled as integer codes and ids are joined after aggregation.
    """
    overlaps = sharded.needed(co_rated).groupBy(LOCAL_PAIR_KEYS[::-1]).agg(*aggregates)
    targets = sharded.shards.deal(sharded.requests.select("item", BUSINESS).distinct())
    return sharded.matrix.with_ids(
        overlaps.join(with_hash_join_hint(targets), [SHARD, "item"]).drop(SHARD, "item")
    )


def _local_rater_lists(sharded: ShardedRequests) -> DataFrame:
    """Compute ``common_raters`` per shard. Lists are bounded by the rater count of a business that fits one shard."""
    co_rated = sharded.needed(_local_co_ratings(sharded))
    rater_lists = co_rated.groupBy(LOCAL_PAIR_KEYS[::-1]).agg(
        sort_array(collect_list(USER)).alias("user_ids")
    )
    pairs = (
        sharded.pairs()
        .distinct()
        .filter("item != neighbor")
        .join(rater_lists.hint("merge"), LOCAL_PAIR_KEYS[::-1], "left")
    )
    columns = (
        "coalesce(user_ids, array()) AS user_ids",
        "zeroifnull(bigint(array_size(user_ids))) AS n_common",
    )
    return _join_business_attributes(sharded, pairs).selectExpr(*INDEX_KEYS, *columns)


def _build_comparisons(
    matrix: RatingMatrix, encoded_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``item, neighbor`` pairs that the encoded requests need, and their co-ratings."""
    candidates = candidate_neighbors(matrix, encoded_requests, matrix.cells)
    # Grouping by the pair alone leaves the rows partitioned for the join with the co-ratings.
    directions = candidates.groupBy("pair").agg(
        expr("bool_or(item <= neighbor) AS upward"),
        expr("bool_or(item > neighbor) AS downward"),
    )
    comparisons = matrix.with_ends(directions).selectExpr(
        "pair",
        "stack(2, item, neighbor, upward, neighbor, item, downward) AS (item, neighbor, wanted)",
    )
    return comparisons.filter("wanted"), co_ratings(
        matrix, build_probe_pairs(candidates), get_target_items(encoded_requests)
    )


def item_similarity(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Return the similarity weight and rule, for both kinds of mean, of every business pair the requests need."""

    def compute_sharded(sharded: ShardedRequests) -> DataFrame:
        comparisons = (
            sharded.pairs()
            .distinct()
            .join(
                with_hash_join_hint(sharded.moments(by_directory=True)),
                LOCAL_PAIR_KEYS,
                "left",
            )
        )
        return _compute_weights_and_rules(
            _join_business_attributes(
                sharded, comparisons, MEAN_KINDS, by_neighbor=True
            )
        )

    def compute_by_pair(encoded_requests: DataFrame) -> DataFrame:
        comparisons, co_rated = _build_comparisons(matrix, encoded_requests)
        moments = pair_moments(co_rated.unionByName(self_co_ratings(matrix)))
        targets = matrix.businesses.select(
            "item", BUSINESS, "distinct_mean", "rater_mean"
        )
        neighbors = targets.toDF(
            "neighbor", "neighbor_id", "neighbor_distinct_mean", "neighbor_rater_mean"
        )
        joined = comparisons.join(moments, "pair", "left").join(targets, "item", "left")
        return _compute_weights_and_rules(joined.join(neighbors, "neighbor", "left"))

    return route_by_popularity(
        matrix, encode_requests(matrix, requests), compute_sharded, compute_by_pair
    )


def _compute_weights_and_rules(df: DataFrame) -> DataFrame:
    """Compute similarity weights and rules from pairs that have both ids, all means and nullable moments."""
    output_columns = []
    for kind in MEAN_KINDS:
        rule = when(isnull("n_common"), "mean_ratio").when(
            has_zero_norm(*norms(kind)), "zero_norm"
        )
        df = df.withColumn(
            kind, coalesce(moment_weight(kind), mean_fallback_weight(kind))
        )
        output_columns += [
            nine_decimals(col(kind)).alias(f"{kind}_weight"),
            rule.otherwise("pearson").alias(f"{kind}_rule"),
        ]
    return df.select(
        *INDEX_KEYS, zeroifnull("n_common").alias("n_common"), *output_columns
    )


def requested_co_ratings(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Return both ratings of every common rater for the business pairs the requests need, excluding self-pairs."""

    def compute_sharded(sharded: ShardedRequests) -> DataFrame:
        co_rated = _join_business_attributes(
            sharded, sharded.needed(_local_co_ratings(sharded, "stars"))
        )
        return co_rated.select(*INDEX_KEYS, USER, "stars", "neighbor_stars")

    def compute_by_pair(encoded_requests: DataFrame) -> DataFrame:
        comparisons, co_rated = _build_comparisons(matrix, encoded_requests)
        return matrix.with_ids(
            lookup(co_rated, comparisons, "pair", "inner")
        ).selectExpr(
            *INDEX_KEYS,
            USER,
            "if(item < neighbor, low_stars, high_stars) AS stars",
            "if(item < neighbor, high_stars, low_stars) AS neighbor_stars",
        )

    return route_by_popularity(
        matrix, encode_requests(matrix, requests), compute_sharded, compute_by_pair
    )


def common_raters(
    matrix: RatingMatrix, requests: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a sorted, possibly empty list of common raters for each pair the requests need, excluding self-pairs.

    A hot pair is joined and sorted across many tasks, but its output row still holds all its common raters.
    """

    def compute_by_pair(encoded_requests: DataFrame) -> DataFrame:
        comparisons, blocks = _build_rater_blocks(matrix, encoded_requests, block_size)
        rater_lists = matrix.with_ids(
            comparisons.join(concat_blocks(blocks), "pair", "left")
        )
        columns = (
            "coalesce(user_ids, array()) AS user_ids",
            "zeroifnull(n_common) AS n_common",
        )
        return rater_lists.selectExpr(*INDEX_KEYS, *columns)

    return route_by_popularity(
        matrix, encode_requests(matrix, requests), _local_rater_lists, compute_by_pair
    )


def common_rater_blocks(
    matrix: RatingMatrix, requests: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``common_raters`` lists split into blocks to bound the row size. Empty lists produce no blocks."""

    def compute_sharded(sharded: ShardedRequests) -> DataFrame:
        aggregates = sort_array(collect_list(USER)).alias("user_ids"), count("*").alias(
            "n_common"
        )
        rater_lists = _aggregate_local_overlaps(
            sharded, _local_co_ratings(sharded), *aggregates
        )
        blocks = rater_lists.selectExpr(
            "*", f"explode(sequence(0L, (n_common - 1) div {block_size})) AS block_no"
        )
        user_ids = f"slice(user_ids, int(block_no * {block_size} + 1), {block_size}) AS user_ids"
        return blocks.selectExpr(*INDEX_KEYS, "block_no", user_ids, "n_common")

    def compute_by_pair(encoded_requests: DataFrame) -> DataFrame:
        comparisons, blocks = _build_rater_blocks(matrix, encoded_requests, block_size)
        blocks_with_ids = matrix.with_ids(lookup(blocks, comparisons, "pair", "inner"))
        return blocks_with_ids.select(*INDEX_KEYS, "block_no", "user_ids", "n_common")

    return route_by_popularity(
        matrix, encode_requests(matrix, requests), compute_sharded, compute_by_pair
    )


def _build_rater_blocks(
    matrix: RatingMatrix, encoded_requests: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the comparisons without self-pairs, and the rater blocks per ``pair``, shared by both directions."""
    comparisons, co_rated = _build_comparisons(matrix, encoded_requests)
    comparisons = materialize(comparisons.filter("item != neighbor"), "compared")
    pair_raters = lookup(
        co_rated.select("user", "pair"), comparisons, "pair", "left_semi"
    )
    pair_rater_ids = materialize(
        matrix.with_ids(pair_raters).drop("user"), "co-ratings"
    )
    return comparisons, collect_blocks(
        pair_rater_ids, ["pair"], {USER: "user_ids"}, "n_common", block_size
    )
