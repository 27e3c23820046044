"""Exact maximum inner product search using a pivot distance table (Micó et al., 1994).

For any pivot p, the distance from a query q to a vector x is at least |d(q, p) - d(x, p)|. The largest of
these lower bounds gives an upper bound on the score, since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2. Candidates are
scored in descending order of upper bound, and the search stops once the next bound is below the k-th best score.

The index is partitioned into blocks, each with its own pivots, and persisted once. A task scans the blocks
sequentially for its query batch, using each query's current k-th best score as the pruning threshold for the
next block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, forall, lit, sequence
from pyspark.sql.types import IntegralType

from starcast.functions.validity import is_finite
from starcast.llm.arrays import to_padded_matrix, pack_rows, unpack_rows
from starcast.llm.frames import (
    Columns,
    batch_to_columns,
    map_groups,
    choose_partition_count,
)
from starcast.llm.shelf import ArrowStore
from starcast.operators.skew import numbered, top_k

# Distances are stored in single precision, so bounds are relaxed by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-6
_INITIAL_CANDIDATES = 32
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class PivotIndex:
    """An index of ``vec_id`` and ``embedding`` rows, each stored with its distances to its block's pivots.

    Integer vectors get exact integer scores, clamped to the int64 range; other vectors are scored in
    double precision. A row is excluded, as a candidate or a query, if its id or vector is null or any
    element is null or non-finite. Shorter vectors are zero-padded. Duplicate rows are separate
    candidates, and other columns are ignored.
    """

    blocks: ArrowStore
    n_blocks: int
    number_type: str

    @classmethod
    def build(
        cls, vectors_df: DataFrame, n_pivots: int = 32, block_size: int = 8192
    ) -> PivotIndex:
        """Index all valid rows. ``n_pivots`` and ``block_size`` affect only speed and memory."""
        is_integral = isinstance(
            vectors_df.schema["embedding"].dataType.elementType, IntegralType
        )
        number_type = "long" if is_integral else "double"
        valid_df, n_rows = numbered(
            _filter_valid_vectors(vectors_df, number_type), "place"
        )
        n_blocks = min(n_rows, choose_partition_count(valid_df, n_rows, block_size))
        block_store = ArrowStore.new(vectors_df.sparkSession, "pivot-table")

        def write_block(rows: pa.Table) -> Columns:
            rows = rows.sort_by([("vec_id", "ascending"), ("place", "ascending")])
            pivots, distances = _select_farthest_first_pivots(
                to_padded_matrix(rows["embedding"]).astype(np.float64), n_pivots
            )
            pivot_ids = np.full(len(rows), -1, np.int32)
            pivot_ids[pivots] = np.arange(len(pivots))
            pivot_columns = {
                "pivot": pivot_ids,
                "distances": pack_rows(distances.T.astype(np.float32)),
            }
            block_store.put(
                rows["block"][0].as_py(),
                pa.table(
                    batch_to_columns(rows.drop_columns(["place", "block"]))
                    | pivot_columns
                ),
            )
            return {"block": rows["block"][:1]}

        bucketed_df = valid_df.withColumn("block", col("place") % n_blocks)
        map_groups(bucketed_df, ["block"], write_block, "block long", n_blocks).count()
        return cls(block_store, n_blocks, number_type)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        skip_own_id: bool = False,
        batch_size: int = 1024,
    ) -> DataFrame:
        """Return the top ``k`` matches for each ``vec_id, embedding`` query as ``query_id, rank, vec_id, score``.

        Ranks start at 1, and ties are broken by ascending ``vec_id``. If there are fewer than ``k`` candidates,
        all are returned. Queries with the same id share one ranking. The result is empty if there are no
        queries or the index is empty.
        """
        valid_queries_df, n_queries = numbered(
            _filter_valid_vectors(queries_df, self.number_type).distinct(), "place"
        )
        n_batches = max(1, math.ceil(n_queries / batch_size))
        # Too few batches would leave cores idle, so in that case shard each batch's block scan across tasks.
        n_shards = -(
            -choose_partition_count(valid_queries_df, n_queries, batch_size)
            // n_batches
        )
        shard_id = explode(sequence(lit(0), lit(n_shards - 1))).alias("share")
        replicated_df = valid_queries_df.select(
            "vec_id", "embedding", (col("place") % n_batches).alias("batch"), shard_id
        )

        def search_shard(batch: pa.Table) -> Columns:
            block_ids = range(batch["share"][0].as_py(), self.n_blocks, n_shards)
            hits_per_query = self._best_in_blocks(batch, block_ids, k, skip_own_id)
            return {
                "query_id": np.repeat(
                    batch["vec_id"].to_numpy(), [len(hits) for hits in hits_per_query]
                ),
                "vec_id": [vec_id for hits in hits_per_query for _, vec_id in hits],
                "score": [score for hits in hits_per_query for score, _ in hits],
            }

        schema = f"query_id long, vec_id long, score {self.number_type}"
        shard_hits_df = map_groups(
            replicated_df,
            ["batch", "share"],
            search_shard,
            schema,
            2 * n_batches * n_shards,
        )
        return top_k(shard_hits_df, ["query_id"], [desc("score"), "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _best_in_blocks(
        self, batch: pa.Table, block_ids: range, k: int, skip_own_id: bool
    ) -> list[list[tuple]]:
        """Return each query's top ``k`` ``(score, vec_id)`` pairs in the given blocks, loading one block at a time."""
        hits_per_query = [[] for _ in range(len(batch))]
        for rows in map(self.blocks.get, block_ids):
            vectors = to_padded_matrix(
                pa.chunked_array(
                    [*batch["embedding"].chunks, *rows["embedding"].chunks]
                )
            )
            block = PivotBlock.of(
                rows["vec_id"].to_numpy(), vectors[len(batch) :], rows
            )
            for hits, query_id, query in zip(
                hits_per_query, batch["vec_id"].to_pylist(), vectors
            ):
                min_score = hits[-1][0] if len(hits) == k else -math.inf
                indices, scores, _ = block.best(
                    query, k, query_id if skip_own_id else None, min_score
                )
                hits += zip(scores.tolist(), block.ids[indices].tolist())
                hits[:] = sorted(hits, key=lambda hit: (-hit[0], hit[1]))[:k]
        return hits_per_query


@dataclass(frozen=True)
class PivotBlock:
    """An in-memory index block, sorted by ``ids``. ``table[p, i]`` is the distance from vector i to pivot p."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    pivots: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, rows: pa.Table) -> PivotBlock:
        distances = np.ascontiguousarray(unpack_rows(rows["distances"], np.float32).T)
        pivots = vectors[
            np.argsort(rows["pivot"].to_numpy())[-len(distances) :]
        ].astype(np.float64)
        return cls(
            ids,
            vectors,
            np.square(vectors, dtype=np.float64).sum(axis=1),
            pivots,
            distances,
        )

    def best(
        self, query: np.ndarray, k: int, excluded_id: int | None, bar: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices and scores of the top ``k`` vectors, and the number of vectors scored.

        Vectors whose score upper bound is below the threshold ``bar`` are pruned.
        """
        squared_norm = float(np.square(query, dtype=np.float64).sum())
        upper_bounds = self._score_caps(query, squared_norm)
        candidates = np.flatnonzero(~(upper_bounds < bar))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        candidates = (
            candidates[self.ids[candidates] != excluded_id]
            if excluded_id is not None
            else candidates
        )
        may_overflow = (
            query.dtype.kind == "i" and squared_norm * self.squares.max() >= 2.0**124
        )

        indices = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        n_scored = 0
        while n_scored < len(candidates):
            batch = candidates[
                n_scored : n_scored + max(n_scored, k, _INITIAL_CANDIDATES)
            ]
            new_scores = (
                _saturating_inner_products(self.vectors[batch], query)
                if may_overflow
                else self.vectors[batch] @ query
            )
            n_scored += len(batch)
            if len(indices) == k:
                batch = batch[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            indices = np.concatenate([indices, batch])
            scores = np.concatenate([scores, new_scores])
            order = np.lexsort([-indices, scores])[::-1][:k]
            indices, scores = indices[order], scores[order]
            if len(indices) == k and upper_bounds[candidates[-1]] < scores[-1]:
                candidates = candidates[
                    : np.count_nonzero(upper_bounds[candidates] >= scores[-1])
                ]
        return indices, scores, n_scored

    def _score_caps(self, query: np.ndarray, squared_norm: float) -> np.ndarray:
        pivot_distances = np.linalg.norm(self.pivots - query, axis=1).astype(np.float32)
        differences = self.table - pivot_distances[:, None]
        lower_bounds = np.nan_to_num(
            np.abs(differences, out=differences).max(axis=0), posinf=0
        ).astype(np.float64)
        return (
            squared_norm + self.squares - lower_bounds**2
        ) / 2 + _ROUNDING_TOLERANCE * (squared_norm + self.squares.max())


def _saturating_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.clip(
        vectors.astype(object) @ query.astype(object), _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _select_farthest_first_pivots(
    vectors: np.ndarray, n_pivots: int
) -> tuple[list[int], np.ndarray]:
    """Select pivots by farthest-first traversal and return their indices and distances to every vector."""
    pivots = []
    distances = []
    min_distances = np.full(len(vectors), np.inf)
    while len(pivots) < n_pivots and min_distances.max() > 0:
        pivots.append(int(min_distances.argmax()))
        distances.append(np.linalg.norm(vectors - vectors[pivots[-1]], axis=1))
        min_distances = np.minimum(min_distances, distances[-1])
    return pivots, np.array(distances)


def _filter_valid_vectors(vectors_df: DataFrame, number_type: str) -> DataFrame:
    """Keep rows with a non-null id and a finite embedding, and cast both to the index's types."""
    valid_df = vectors_df.filter(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{number_type}>) AS embedding",
    )
