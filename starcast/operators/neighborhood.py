"""Item-based collaborative filtering.

To predict a user's rating of a target business, every business the user rated is treated as a
*candidate* neighbor. Candidates are weighted by their similarity to the target, the top k are selected,
and the prediction is the weighted mean of the user's ratings of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starcast.functions.numbers import nine_decimals, total
from starcast.functions.scores import NEUTRAL_STARS, weighted_rating
from starcast.functions.weights import MAX_WEIGHT, deviation
from starcast.operators.coldstart import coalesce_scores
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import MEAN_KINDS
from starcast.operators.shards import (
    ROUTING_KEY,
    LOCAL_PAIR_KEYS,
    SHARD,
    Shards,
    with_hash_join_hint,
)
from starcast.operators.similarity import (
    build_probe_pairs,
    co_ratings,
    matched_moments,
    moment_weight,
    pair_moments,
    top_k_neighbors,
    mean_fallback_weight,
)
from starcast.operators.skew import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    lookup,
    top_k,
    union_all,
)
from starcast.schemas import BUSINESS, PAIR_KEYS
from starcast.sources.scratch import materialize

# Number of neighbors used for each prediction.
DEFAULT_NUM_NEIGHBORS = 50

# For users with long histories, the first pass evaluates this many candidates per required neighbor.
_HEAD_FACTOR = 8

REQUEST_KEYS = ["item", "user"]


@dataclass(frozen=True)
class CandidatePairs:
    """The business pairs that need similarity weights for a set of requests.

    Attributes:
        candidates: output of ``candidate_neighbors``. Each request selects ``k`` of them per kind in ``means``.
        targets: the distinct requested ``item`` codes.
        are_few: whether the request set is very small relative to the matrix.
    """

    matrix: RatingMatrix
    candidates: DataFrame
    targets: DataFrame
    k: int
    means: Sequence[str]
    are_few: bool

    def moments(self, probes: DataFrame | None = None) -> DataFrame:
        """Compute ``pair_moments`` that are exact for all candidate pairs, or for the ``probes`` subset if given."""
        probes = build_probe_pairs(self.candidates) if probes is None else probes
        matrix = self.matrix.narrowed_to(probes) if self.are_few else self.matrix
        return pair_moments(co_ratings(matrix, probes, self.targets))


# Supplies the pair moments from which weights are computed, e.g. ``CandidatePairs.moments``.
MomentsProvider = Callable[[CandidatePairs], DataFrame]


def neighbor_mean_columns(means: Sequence[str]) -> dict[str, str]:
    """Map the column for each kind of mean to its neighbor-side alias."""
    return {f"{kind}_mean": f"neighbor_{kind}_mean" for kind in means}


@dataclass(frozen=True)
class ShardedRequests:
    """Encoded warm-start ``requests``, processed in their business's shard to avoid shuffling pairs.

    If the requests have a ``ROUTING_KEY`` column, it determines the shard instead of ``item``. If ``shards`` has an
    assignment, it contains exactly the requested businesses.
    """

    matrix: RatingMatrix
    requests: DataFrame
    shards: Shards

    def candidates(self, cells: DataFrame) -> DataFrame:
        """Join each request to its user's ``cells``, including the target business if present."""
        return self.shards.against_history(
            self.requests, cells, packing=self.matrix.packing
        )

    def co_ratings(self, target_cells: DataFrame, cells: DataFrame) -> DataFrame:
        """Join the ``target_cells`` of requested businesses to the same user's ``cells``, including self-pairs."""
        if self.shards.assignment is None:
            target_cells = lookup(
                target_cells, get_target_items(self.requests), "item", "left_semi"
            )
        return self.shards.against_history(
            target_cells, cells, packing=self.matrix.packing
        )

    def pairs(self) -> DataFrame:
        """Return the ``LOCAL_PAIR_KEYS`` of each candidate, shuffling only encoded ids."""
        return self.candidates(
            self.matrix.cells.select("user", "item", "history")
        ).select(LOCAL_PAIR_KEYS)

    def described(
        self,
        df: DataFrame,
        join_key: str,
        aliases: Mapping[str, str],
        in_order: bool = False,
    ) -> DataFrame:
        """Enrich candidate pairs with columns of the business in ``join_key``, selected and renamed by ``aliases``.

        The columns come from a per-shard lookup table, so a business is shuffled to a shard once, regardless of how
        many pairs it appears in. If ``in_order`` is set, each shard's output is sorted by ``join_key``.
        """
        shard_items = (
            self.pairs()
            .select(SHARD, explode(array("item", "neighbor")).alias("item"))
            .distinct()
        )
        attributes = shard_items.join(self.matrix.businesses, "item", "left").select(
            SHARD, "item", *aliases
        )
        lookup_df = attributes.repartitionById(self.shards.count, SHARD).toDF(
            SHARD, join_key, *aliases.values()
        )
        return df.join(
            lookup_df.hint("merge") if in_order else with_hash_join_hint(lookup_df),
            [join_key, SHARD],
        )

    def needed(self, co_ratings_df: DataFrame) -> DataFrame:
        """Filter the output of ``co_ratings`` to candidate pairs."""
        return co_ratings_df.join(
            with_hash_join_hint(self.pairs()), LOCAL_PAIR_KEYS, "left_semi"
        )

    def moments(
        self, means: Sequence[str] = MEAN_KINDS, by_directory: bool = False
    ) -> DataFrame:
        """Compute ``pair_moments`` for the candidate pairs, keyed by ``LOCAL_PAIR_KEYS``.

        Co-ratings outnumber candidates, so they carry only the neighbor's stars. Neighbor means come from the
        candidates, or from the per-shard lookup table if ``by_directory`` is set.
        """

        def select_cells(*columns: str) -> DataFrame:
            return self.matrix.cells.select("user", "item", "history", *columns)

        mean_by_deviation = {
            f"neighbor_{kind}_deviation": f"neighbor_{kind}_mean" for kind in means
        }
        if by_directory:
            pairs = self.described(
                self.pairs().distinct(), "neighbor", neighbor_mean_columns(means)
            )
        else:
            pairs = (
                self.candidates(select_cells(*neighbor_mean_columns(means)))
                .select(*LOCAL_PAIR_KEYS, *mean_by_deviation.values())
                .distinct()
            )
        co_ratings_df = self.co_ratings(
            select_cells(*(f"{kind}_deviation" for kind in means)),
            select_cells("stars"),
        )
        deviations = {
            name: deviation(col("neighbor_stars"), col(mean_col))
            for name, mean_col in mean_by_deviation.items()
        }
        matched = co_ratings_df.join(with_hash_join_hint(pairs), LOCAL_PAIR_KEYS)
        return matched_moments(matched.withColumns(deviations), LOCAL_PAIR_KEYS, means)


# Supplies the pair moments for sharded requests, keyed by ``LOCAL_PAIR_KEYS``.
LocalMomentsProvider = Callable[[ShardedRequests], DataFrame]


def route_by_popularity(
    matrix: RatingMatrix,
    encoded_requests: DataFrame,
    process_sharded: Callable[[ShardedRequests], DataFrame],
    process_by_pair: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route requests to ``process_sharded`` if their business fits in a shard, otherwise to ``process_by_pair``.

    Returns the union of both results. A business does not fit if it has too many raters or candidates; shuffling by
    pair spreads these hot keys over all tasks. All requests take that path if long histories must be probed.
    """
    if matrix.long_histories_dominate:
        return process_by_pair(encoded_requests)
    warm_requests = encoded_requests.filter(_is_warm())
    limits = matrix.limits
    loads = warm_requests.groupBy("item", "raters").agg(
        F.sum("history").alias("n_candidates")
    )
    fits_shard = (col("raters") <= limits.popular_business) & (
        col("n_candidates") <= limits.shard_pairs
    )
    n_candidates, n_popular = loads.agg(
        total(when(fits_shard, col("n_candidates"))), count_if(~fits_shard)
    ).first()
    shardable_loads = loads.filter(fits_shard).withColumnRenamed("n_candidates", "load")
    shards = (
        matrix.shards(n_candidates)
        if ROUTING_KEY in encoded_requests.columns
        else matrix.shards_for(shardable_loads, n_candidates)
    )
    if not n_popular:
        return process_sharded(ShardedRequests(matrix, warm_requests, shards))
    popular_items = materialize(loads.filter(~fits_shard).select("item"), "popular")
    sharded_result = process_sharded(
        ShardedRequests(
            matrix, warm_requests.join(popular_items, "item", "left_anti"), shards
        )
    )
    return union_all(
        [
            sharded_result,
            process_by_pair(
                materialize(
                    warm_requests.join(popular_items, "item", "left_semi"), "requests"
                )
            ),
        ]
    )


def encode_requests(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Encode requests with ``RatingMatrix.code`` and materialize them, since prediction reads them three times."""
    return materialize(matrix.code(requests), "requests")


def _is_warm() -> Column:
    """Return a predicate for encoded requests whose user and business both have ratings."""
    return isnotnull("user") & isnotnull("item")


def get_target_items(encoded_requests: DataFrame) -> DataFrame:
    """Return the distinct ``item`` codes of the warm-start requests."""
    return encoded_requests.filter(_is_warm()).select("item").distinct()


def candidate_neighbors(
    matrix: RatingMatrix,
    encoded_requests: DataFrame,
    cells: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Join each warm-start request to its user's ratings in ``cells``, including the target business if present."""
    warm_requests = encoded_requests.filter(_is_warm()).select(
        *REQUEST_KEYS, "history", "raters", "distinct_mean", "rater_mean", *extra_cols
    )
    return matrix.with_pair(matrix.against_history(warm_requests, cells))


def named_candidates(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Return the requests' ``candidate_neighbors`` as ``user_id, business_id, neighbor_id, neighbor_stars``."""
    candidates = candidate_neighbors(
        matrix, matrix.code(requests), matrix.named_cells(), *PAIR_KEYS
    )
    return candidates.selectExpr(
        *PAIR_KEYS, f"neighbor_{BUSINESS} AS neighbor_id", "neighbor_stars"
    )


def add_similarity_weights(
    matrix: RatingMatrix,
    candidates: DataFrame,
    moments: DataFrame,
    means: Sequence[str],
) -> DataFrame:
    """Join each candidate to its pair's moments and add a ``<kind>_weight`` column per kind in ``means``.

    Self-pairs have weight 1. Other pairs missing from ``moments`` have no common rater and fall
    back to a weight based on their means.
    """
    weight_cols = {kind: f"{kind}_weight" for kind in means}
    self_weight = when(expr("item = neighbor"), MAX_WEIGHT)
    pair_weights = moments.withColumns(
        {name: moment_weight(kind) for kind, name in weight_cols.items()}
    )
    if SHARD in moments.columns:
        joined = candidates.join(
            with_hash_join_hint(pair_weights), LOCAL_PAIR_KEYS, "left"
        )
    else:
        # A plain join reuses the partitioning of the moments, but cannot split a skewed join key.
        joined = (
            lookup(candidates, pair_weights, "pair")
            if matrix.has_hot_business
            else candidates.join(pair_weights, "pair", "left")
        )
    joined = joined.withColumns(
        {
            name: coalesce(self_weight, name, mean_fallback_weight(kind))
            for kind, name in weight_cols.items()
        }
    )
    return joined.withColumns(
        {name: nine_decimals(col(name)) for name in weight_cols.values()}
    )


def _validate_mean_kinds(means: Sequence[str]) -> None:
    if unknown := set(means) - set(MEAN_KINDS):
        raise ValueError(
            f"Unknown kind of mean {sorted(unknown)}; choose from {MEAN_KINDS}"
        )


def _select_top_neighbors(
    matrix: RatingMatrix,
    weighted_candidates: DataFrame,
    k: int,
    means: Sequence[str],
    keys: Sequence[str] = tuple(REQUEST_KEYS),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the top ``k`` candidates by weight for each request and each kind in ``means``."""
    columns = [*keys, "neighbor", "neighbor_stars", *extra_cols]
    small_groups = SHARD in keys or not matrix.has_long_histories
    if len(means) == 1:
        candidates = weighted_candidates.selectExpr(
            *columns, f"{means[0]}_weight AS weight"
        )
        return top_k_neighbors(
            candidates, keys, k, small_groups=small_groups
        ).withColumn("mean_kind", lit(means[0]))
    weight_structs = ", ".join(
        f"struct('{kind}' AS mean_kind, {kind}_weight AS weight)" for kind in means
    )
    candidates = weighted_candidates.selectExpr(
        *columns, f"inline(array({weight_structs}))"
    )
    return top_k_neighbors(
        candidates, [*keys, "mean_kind"], k, small_groups=small_groups
    )


def rank_neighbors(
    matrix: RatingMatrix,
    encoded_requests: DataFrame,
    k: int,
    means: Sequence[str],
    evidence: MomentsProvider | None = None,
    local_moments_provider: LocalMomentsProvider | None = None,
    named: bool = False,
) -> DataFrame:
    """Return each request's top ``k`` neighbors as ``item, user, mean_kind, neighbor, neighbor_stars, weight, rank``.

    Weights come from the matrix's co-ratings unless a custom moments provider is passed as ``evidence``. In that
    case, requests are sharded only if an equivalent ``local_moments_provider`` is also given. If ``named`` is set,
    the output includes the original user, business and neighbor ids.
    """
    _validate_mean_kinds(means)
    is_small_batch = matrix.dwarfs(encoded_requests)

    def process_by_pair(requests: DataFrame) -> DataFrame:
        ranked = _rank_by_pair(
            matrix,
            requests,
            k,
            means,
            evidence or CandidatePairs.moments,
            is_small_batch,
        )
        return matrix.with_ids(ranked) if named else ranked

    def process_sharded(sharded: ShardedRequests) -> DataFrame:
        columns = ["user", "item", "history", "stars"]
        mean_aliases = neighbor_mean_columns(means)
        if named:
            candidates = sharded.described(
                sharded.candidates(matrix.cells.select(columns)),
                "neighbor",
                mean_aliases,
            )
        else:
            candidates = sharded.candidates(
                matrix.cells.select(*columns, *mean_aliases)
            )
        moments = (
            local_moments_provider(sharded)
            if local_moments_provider
            else sharded.moments(means, by_directory=named)
        )
        weighted_candidates = add_similarity_weights(matrix, candidates, moments, means)
        ranked = _select_top_neighbors(
            matrix,
            weighted_candidates,
            k,
            means,
            ["user", "item", SHARD],
            PAIR_KEYS if named else (),
        )
        return (
            sharded.described(ranked, "neighbor", {BUSINESS: "neighbor_id"})
            if named
            else ranked
        ).drop(SHARD)

    if is_small_batch or (evidence and not local_moments_provider):
        return process_by_pair(encoded_requests)
    return route_by_popularity(
        matrix, encoded_requests, process_sharded, process_by_pair
    )


def _rank_by_pair(
    matrix: RatingMatrix,
    encoded_requests: DataFrame,
    k: int,
    means: Sequence[str],
    evidence: MomentsProvider,
    is_small_batch: bool,
) -> DataFrame:
    """Rank neighbors by shuffling the candidates by pair, then again by request.

    A user with a long history and many requests would need a weight for every combination of the two.
    Since weights never exceed 1 and ties are broken by lowest id, a request can terminate early once it
    finds ``k`` weights of 1 among its user's lowest item ids. Only the remaining requests scan the full history.
    """
    histories = (
        matrix.of_users(encoded_requests.filter(_is_warm()))
        if is_small_batch
        else matrix
    )

    def rank_candidates(requests: DataFrame, cells: DataFrame) -> DataFrame:
        candidates = candidate_neighbors(histories, requests, cells)
        moments = evidence(
            CandidatePairs(
                matrix, candidates, get_target_items(requests), k, means, is_small_batch
            )
        )
        return _select_top_neighbors(
            matrix, add_similarity_weights(matrix, candidates, moments, means), k, means
        )

    if not matrix.long_histories_dominate:
        return rank_candidates(encoded_requests, histories.cells)

    head_size = min(_HEAD_FACTOR * k, WINDOW_GROUP_LIMIT_THRESHOLD)
    (_, long_requests), (_, long_cells) = matrix.short_and_long(
        encoded_requests
    ), matrix.short_and_long(histories.cells)
    head_cells = top_k(long_cells, ["user"], ["item"], head_size).drop("rank")
    first_pass_inputs = [
        df.withColumn("history", lit(head_size)) for df in (long_requests, head_cells)
    ]
    first_pass = materialize(rank_candidates(*first_pass_inputs), "neighbors")
    kth_at_max_weight = first_pass.filter(
        (col("rank") == k) & (col("weight") == MAX_WEIGHT)
    )
    resolved_requests = (
        kth_at_max_weight.groupBy(REQUEST_KEYS)
        .count()
        .filter(col("count") == len(means))
    )
    remaining_requests = materialize(
        encoded_requests.join(resolved_requests, REQUEST_KEYS, "left_anti"), "requests"
    )
    return first_pass.join(resolved_requests, REQUEST_KEYS, "left_semi").unionByName(
        rank_candidates(remaining_requests, histories.cells)
    )


def _prediction_columns(cf_score: Column) -> list[Column]:
    """Build ``prediction`` and ``source`` for an encoded request from its neighbors' nullable weighted mean."""
    return coalesce_scores(
        {"cf": cf_score, "no_positive": when(_is_warm(), NEUTRAL_STARS)}
    )


def predict_from_neighbors(
    encoded_requests: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Add ``prediction`` and ``source`` to the requests, using neighbors ranked for a single kind of mean."""
    score = weighted_rating(col("weight"), col("neighbor_stars"))
    scored = encoded_requests.join(
        neighbors.groupBy(REQUEST_KEYS).agg(score.alias("cf_score")),
        REQUEST_KEYS,
        "left",
    )
    return scored.select(
        *encoded_requests.columns, *_prediction_columns(col("cf_score"))
    )


def predict_item_cf(
    matrix: RatingMatrix,
    requests: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    mean: str = "distinct",
    evidence: MomentsProvider | None = None,
) -> DataFrame:
    """Return ``user_id, business_id, prediction, source`` for each distinct requested pair.

    ``mean`` selects the kind of business mean used for the weights. ``source`` is ``cf``, or
    ``no_positive`` (3 stars) if no neighbor has a positive weight. Cold-start requests fall back to
    ``user_mean`` for a new business, ``item_mean`` for a new user, and ``default`` (3 stars) if both are new.
    """
    encoded_requests = encode_requests(matrix, requests)
    predictions = predict_from_neighbors(
        encoded_requests, rank_neighbors(matrix, encoded_requests, k, [mean], evidence)
    )
    return predictions.select(*PAIR_KEYS, "prediction", "source")


def predict_variants(
    matrix: RatingMatrix, requests: DataFrame, variants: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Return each distinct pair with one prediction column per named ``(mean, k)`` in ``variants``.

    Candidates are generated, weighted and ranked once for all variants.
    """
    means, k_values = zip(*variants.values(), strict=True)
    encoded_requests = encode_requests(matrix, requests)
    neighbors = rank_neighbors(
        matrix, encoded_requests, max(k_values), sorted(set(means))
    )
    scores = [
        weighted_rating(
            expr(f"if(mean_kind = '{mean}' AND rank <= {k}, weight, 0)"),
            col("neighbor_stars"),
        )
        for mean, k in variants.values()
    ]
    scored = encoded_requests.join(
        neighbors.groupBy(REQUEST_KEYS).agg(*scores).toDF(*REQUEST_KEYS, *variants),
        REQUEST_KEYS,
        "left",
    )
    fallback, _ = _prediction_columns(lit(None))
    return scored.select(
        *PAIR_KEYS, *(coalesce(name, fallback).alias(name) for name in variants)
    )


def top_neighbors(
    matrix: RatingMatrix,
    requests: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    mean: str = "distinct",
) -> DataFrame:
    """Return the neighbor ratings used for each prediction, with their rank and weight."""
    neighbors = rank_neighbors(
        matrix, encode_requests(matrix, requests), k, [mean], named=True
    )
    return neighbors.select(
        *PAIR_KEYS, "neighbor_id", "rank", "weight", "neighbor_stars"
    )
