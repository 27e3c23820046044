"""Item-item similarity between businesses, computed from the users who rated both.

A *co-rating* is one user's ratings of two businesses: a row of ``user``, the matrix's ``pair`` key, and
the stars and deviations of the smaller item code as ``low_*`` and of the larger as ``high_*``.

Co-ratings are generated in two ways. *Pairing* self-joins each user's rating history, which is cheap for
typical users but quadratic in history length. *Probing* starts from candidate business pairs and looks up
their common raters. Long histories are probed when they would dominate the cost of the self-join, which
keeps results exact while avoiding a row explosion on skewed users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least

from starcast.functions.numbers import nine_decimals
from starcast.functions.weights import mean_ratio_weight, pearson_weight
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import MEAN_KINDS
from starcast.operators.shards import SHARD, as_neighbors, is_more_rated
from starcast.operators.skew import lookup, top_k
from starcast.schemas import BUSINESS

# Maximum neighbours per business in the index, and the minimum common raters required for each.
INDEX_SIZE = 50
MIN_COMMON_RATERS = 3
INDEX_KEYS = [BUSINESS, "neighbor_id"]
INDEX_COLUMNS = [*INDEX_KEYS, "rank", "weight", "n_common"]


def _self_join_cells(
    matrix: RatingMatrix, cells: DataFrame, targets: DataFrame | None
) -> DataFrame:
    if targets is None:
        return matrix.against_history(cells, cells).filter("item < neighbor")
    flagged_cells = lookup(
        cells, targets.selectExpr("item", "true AS is_target"), "item"
    )
    joined_cells = matrix.against_history(
        flagged_cells.filter("is_target"), flagged_cells
    )
    return joined_cells.filter("item < neighbor OR neighbor_is_target IS NULL")


def _as_co_ratings(
    matrix: RatingMatrix, joined_cells: DataFrame, *extra_cols: str
) -> DataFrame:
    value_cols = ["stars", *(f"{kind}_deviation" for kind in MEAN_KINDS)]
    return matrix.with_pair(joined_cells).selectExpr(
        "user",
        "pair",
        *extra_cols,
        *(
            f"if(item < neighbor, {name}, neighbor_{name}) AS low_{name}"
            for name in value_cols
        ),
        *(
            f"if(item < neighbor, neighbor_{name}, {name}) AS high_{name}"
            for name in value_cols
        ),
    )


def paired_co_ratings(
    matrix: RatingMatrix, cells: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return all co-ratings in ``cells``, or only those involving the distinct ``item`` codes in ``targets``."""
    return _as_co_ratings(matrix, _self_join_cells(matrix, cells, targets))


def self_co_ratings(matrix: RatingMatrix) -> DataFrame:
    """Return the co-ratings of each business with itself, which the other functions exclude."""
    neighbor_exprs = [f"{name} AS neighbor_{name}" for name in matrix.cells.columns]
    return _as_co_ratings(
        matrix, matrix.cells.selectExpr("*", "item AS neighbor", *neighbor_exprs)
    )


def build_probe_pairs(candidate_pairs: DataFrame) -> DataFrame:
    """Deduplicate ``item, neighbor, raters, neighbor_raters`` rows into unordered pairs, excluding self-pairs.

    The business with fewer raters becomes the ``item`` that drives the join, so a popular neighbour adds no cost.
    """
    is_ordered = (
        "raters < neighbor_raters OR (raters = neighbor_raters AND item < neighbor)"
    )
    probe_pairs = candidate_pairs.filter("item != neighbor").selectExpr(
        f"if({is_ordered}, item, neighbor) AS item",
        f"if({is_ordered}, neighbor, item) AS neighbor",
        "least(raters, neighbor_raters) AS fewest_raters",
    )
    return probe_pairs.distinct()


def probed_co_ratings(
    matrix: RatingMatrix, cells: DataFrame, probe_pairs: DataFrame
) -> DataFrame:
    """Return the co-ratings in ``cells`` for the pairs from ``build_probe_pairs``."""
    return _as_co_ratings(
        matrix,
        probe_pairs.join(cells, "item").join(as_neighbors(cells), ["user", "neighbor"]),
    )


def co_ratings(
    matrix: RatingMatrix, probe_pairs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return a superset of the co-ratings of ``probe_pairs``. Each pair must involve one of ``targets``."""
    if not matrix.long_histories_dominate:
        return paired_co_ratings(matrix, matrix.cells, targets)
    short, long = matrix.short_and_long(matrix.cells)
    return paired_co_ratings(matrix, short, targets).unionByName(
        probed_co_ratings(matrix, long, probe_pairs)
    )


def pair_moments(
    df: DataFrame,
    keys: Sequence[str] = ("pair",),
    mean_kinds: Sequence[str] = MEAN_KINDS,
) -> DataFrame:
    """Aggregate co-ratings by ``keys`` into ``n_common`` and, for each kind of mean, the dot product and both norms.

    The columns are ``<kind>_dot``, ``<kind>_low_norm`` and ``<kind>_high_norm``. Spark prunes
    any that the caller does not use.
    """
    agg_exprs = ["count(*) AS n_common"]
    for kind in mean_kinds:
        low = f"low_{kind}_deviation"
        high = f"high_{kind}_deviation"
        agg_exprs += [
            f"sum({low} * {high}) AS {kind}_dot",
            f"sqrt(sum({low} * {low})) AS {kind}_low_norm",
            f"sqrt(sum({high} * {high})) AS {kind}_high_norm",
        ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def matched_moments(
    joined_cells: DataFrame, keys: Sequence[str], mean_kinds: Sequence[str]
) -> DataFrame:
    """Compute ``pair_moments`` for cells joined to their neighbours, treating ``item`` as the low side."""
    prefixes = {"": "low_", "neighbor_": "high_"}
    renames = {
        f"{old}{kind}_deviation": f"{new}{kind}_deviation"
        for kind in mean_kinds
        for old, new in prefixes.items()
    }
    return pair_moments(joined_cells.withColumnsRenamed(renames), keys, mean_kinds)


def norms(kind: str) -> tuple[Column, Column]:
    """Return the low and high norm columns of ``pair_moments``."""
    return col(f"{kind}_low_norm"), col(f"{kind}_high_norm")


def moment_weight(kind: str) -> Column:
    """Return the unrounded Pearson weight for a row of ``pair_moments``."""
    return pearson_weight(col(f"{kind}_dot"), *norms(kind))


def mean_fallback_weight(kind: str) -> Column:
    """Return the unrounded fallback weight for a business pair with no common raters."""
    return mean_ratio_weight(col(f"{kind}_mean"), col(f"neighbor_{kind}_mean"))


def overlapping_moments(
    matrix: RatingMatrix, min_common: int, targets: DataFrame | None = None
) -> DataFrame:
    """Compute the moments of all ``item < neighbor`` pairs with at least ``min_common`` common raters.

    If ``targets`` is given, only pairs involving one of its ``item`` codes are returned. Sharding is skipped when
    the co-ratings fit in one shard, as packing them is not worth the overhead.
    """
    cells = matrix.cells.filter(f"raters >= {min_common} AND history > 1")
    if matrix.long_histories_dominate and min_common > 1:
        moments = pair_moments(_pruned_co_ratings(matrix, cells, min_common, targets))
    elif targets is not None or matrix.n_co_ratings <= matrix.limits.shard_pairs:
        moments = pair_moments(paired_co_ratings(matrix, cells, targets))
    else:
        moments = _all_moments(matrix, cells, {})
    return matrix.with_ends(moments.filter(col("n_common") >= min_common))


def _all_moments(
    matrix: RatingMatrix, cells: DataFrame, extra_cols: dict[str, Column]
) -> DataFrame:
    """Compute ``pair_moments`` over ``cells``, adding ``extra_cols``, which must be constant within a pair.

    Each pair is aggregated in the shard of the business with fewer raters. A pair of hot businesses would
    skew that shard, so their co-ratings are partially aggregated in their raters' partitions instead.
    """

    def aggregate_moments(joined_cells: DataFrame, *keys: str) -> DataFrame:
        return pair_moments(
            _as_co_ratings(matrix, joined_cells.withColumns(extra_cols), *keys),
            [*keys, "pair"],
        )

    is_hot = (col("raters") > matrix.limits.hot_business) & matrix.has_hot_pair
    neighbors = cells.drop(*(f"{kind}_mean" for kind in MEAN_KINDS))
    item_loads = (
        cells.filter(~is_hot).groupBy("item").agg(F.sum("history").alias("load"))
    )
    shards = matrix.shards_for(item_loads, matrix.n_co_ratings)
    joined_cells = shards.against_history(
        cells.filter(~is_hot), neighbors, is_more_rated, matrix.packing
    )
    moments = aggregate_moments(joined_cells, SHARD, *extra_cols).drop(SHARD)
    if not matrix.has_hot_pair:
        return moments
    return moments.unionByName(
        aggregate_moments(
            _self_join_cells(matrix, cells.filter(is_hot), None), *extra_cols
        )
    )


def _pruned_co_ratings(
    matrix: RatingMatrix, cells: DataFrame, min_common: int, targets: DataFrame | None
) -> DataFrame:
    """Return all co-ratings of the pairs that could have at least ``min_common`` common raters.

    Such a pair either appears in a short history, or each of its businesses has at least ``min_common``
    raters with long histories. A single user who rated every business is therefore probed, not self-joined.
    """
    short, long = matrix.short_and_long(cells)
    short_history_pairs = _self_join_cells(matrix, short, targets)
    frequent_items = long.groupBy("item").count().filter(col("count") >= min_common)
    long_history_pairs = _self_join_cells(
        matrix, lookup(long, frequent_items, "item", "left_semi"), targets
    )
    probed = probed_co_ratings(
        matrix,
        long,
        build_probe_pairs(short_history_pairs.unionByName(long_history_pairs)),
    )
    return _as_co_ratings(matrix, short_history_pairs).unionByName(probed)


def co_rating_moments(matrix: RatingMatrix) -> DataFrame:
    """Compute overlap, dot product and norms, centred on rater means, for all business pairs with a common rater."""
    low_norm, high_norm = norms("rater")
    id_cols = BUSINESS, f"neighbor_{BUSINESS}"
    ordered_ids = {"low_id": least(*id_cols), "high_id": greatest(*id_cols)}
    moments = _all_moments(
        matrix, matrix.named_cells().filter("history > 1"), ordered_ids
    )
    return moments.withColumnsRenamed(dict(zip(ordered_ids, INDEX_KEYS))).select(
        *INDEX_KEYS,
        "n_common",
        nine_decimals(col("rater_dot")).alias("dot"),
        nine_decimals(low_norm).alias("norm"),
        nine_decimals(high_norm).alias("neighbor_norm"),
    )


def supported_weights(
    matrix: RatingMatrix,
    min_common: int = MIN_COMMON_RATERS,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return ``item, neighbor, weight, n_common`` in both directions, using ratings centred on rater means."""
    weights = overlapping_moments(matrix, min_common, targets).withColumn(
        "weight", moment_weight("rater")
    )
    return symmetrize_pairs(
        weights.withColumn("weight", nine_decimals(col("weight"))), "weight", "n_common"
    )


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Emit each ``item, neighbor`` pair in both directions, keeping ``columns``."""
    both_directions = "inline(array(struct(item, neighbor), struct(neighbor AS item, item AS neighbor)))"
    return pairs.selectExpr(both_directions, *columns)


def filter_positive_neighbors(neighbors: DataFrame) -> DataFrame:
    """Keep only neighbours with a strictly positive weight."""
    return neighbors.filter("weight > 0")


def top_k_neighbors(
    neighbors: DataFrame,
    keys: Sequence[str],
    k: int,
    tiebreaker: str = "neighbor",
    small_groups: bool = False,
) -> DataFrame:
    """Return each group's top ``k`` positive-weight neighbours with their ``rank``, ties by ascending ``tiebreaker``."""
    return top_k(
        filter_positive_neighbors(neighbors),
        keys,
        [desc("weight"), tiebreaker],
        k,
        small_groups,
    )


def similarity_index(
    matrix: RatingMatrix,
    max_neighbors: int = INDEX_SIZE,
    min_common: int = MIN_COMMON_RATERS,
) -> DataFrame:
    """Return each business's nearest neighbours as item codes: ``item, neighbor, weight, n_common, rank``."""
    return top_k_neighbors(
        supported_weights(matrix, min_common), ["item"], max_neighbors
    )


def similar_businesses(matrix: RatingMatrix) -> DataFrame:
    """Return the ``similarity_index`` with business IDs: ``business_id, neighbor_id, rank, weight, n_common``."""
    return matrix.with_ids(similarity_index(matrix)).select(INDEX_COLUMNS)
