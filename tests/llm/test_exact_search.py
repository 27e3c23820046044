"""Test pivot index search against brute-force top-k search."""

import math

import numpy as np
import pytest

from starcast.llm.arrays import to_padded_matrix
from starcast.llm.exact_search import PivotBlock, PivotIndex
from starcast.sources.tables import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows, element_type="long"):
    return create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(rows, queries, k):
    result = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[:k]
        result += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(result)


@pytest.mark.parametrize(
    "length, spread", [(2, 3), (3, 1000), (32, 50)], ids=["ties", "low", "high"]
)
def test_matches_brute_force_across_blocks_and_query_batches(spark, length, spread):
    rows = list(
        enumerate(
            np.random.default_rng(length)
            .integers(-spread, spread, (900, length))
            .tolist()
        )
    )
    index = PivotIndex.build(table(spark, rows), n_pivots=6, block_size=100)
    result_df = index.search(
        table(spark, rows[::4]), k=5, skip_own_id=True, batch_size=60
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows[::4], 5)


def test_bounds_prune_most_candidates_in_low_dimensions(spark):
    vectors = np.random.default_rng(1).normal(size=(16_000, 4))
    index = PivotIndex.build(table(spark, enumerate(vectors.tolist()), "double"))
    rows = index.blocks.get(0)
    block = PivotBlock.of(
        rows["vec_id"].to_numpy(), to_padded_matrix(rows["embedding"]), rows
    )
    n_scored_without_threshold = n_scored_with_threshold = 0
    for query in vectors[:20]:
        _, scores, n_scored = block.best(query, 5, None)
        assert scores == pytest.approx(np.sort(block.vectors @ query)[::-1][:5])
        assert n_scored < len(rows) / 2
        n_scored_without_threshold += n_scored
        n_scored_with_threshold += block.best(
            query, 5, None, bar=np.sort(vectors @ query)[-5]
        )[2]
    assert n_scored_with_threshold < n_scored_without_threshold


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [0.0, 0.0]),
        (2, [3.0]),
        (3, []),
        (4, [1.0, 1.0, 9.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, [*valid_rows, valid_rows[0], *invalid_rows], "double"),
        "block",
        "score",
    )
    result_df = PivotIndex.build(embeddings_df).search(
        embeddings_df, k=10, skip_own_id=True
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        [*valid_rows, valid_rows[0]], valid_rows, 10
    )


def test_large_integer_scores_are_exact_and_clamped_to_int64(spark):
    embeddings_df = table(
        spark, [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    )
    result_df = PivotIndex.build(embeddings_df).search(
        table(spark, [(1, [2**31, 1])]), k=4
    )
    expected = [(3, 2**63 - 1), (2, 2**62 + 2), (1, 2**62 + 1), (4, -(2**63))]
    assert [row[2:] for row in sorted(result_df.collect())] == expected


def test_handles_empty_input(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1])])
    assert PivotIndex.build(empty_df).search(single_row_df, k=5).isEmpty()
    assert PivotIndex.build(single_row_df).search(empty_df, k=5).isEmpty()
    assert (
        PivotIndex.build(single_row_df)
        .search(single_row_df, k=5, skip_own_id=True)
        .isEmpty()
    )
