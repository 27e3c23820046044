"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from starcast.llm.embedding_dedup import near_duplicate_vectors
from starcast.sources.tables import create_local_dataframe
from tests.helpers import rows_to_dict
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_embeddings_df,
    find_connected_components,
    with_conflicting_columns,
)


def generate_clustered_embeddings(n_dims, noise, seed):
    """Generate loose clusters with many similarities near the threshold, one dense cluster, and exact duplicates."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(60, n_dims))
    vectors = centroids[rng.integers(0, 60, 500)] + noise * rng.normal(
        size=(500, n_dims)
    )
    dense_cluster = centroids[0] + 0.02 * rng.normal(size=(150, n_dims))
    vectors = np.concatenate(
        [
            vectors * rng.uniform(0.1, 9, (500, 1)),
            dense_cluster,
            dense_cluster[[0] * 50],
        ]
    ).astype(np.float32)
    return vectors, np.where(rng.random(700) < 0.85, 0, 1)


@pytest.mark.parametrize(
    "length, noise, threshold, settings",
    [
        (64, 0.27, 0.93, {}),
        (20, 0.27, 0.93, {"tile_size": 150}),
        (6, 0.1, 0.99, {"tile_size": 40, "block_width": 2}),
    ],
    ids=["one tile", "tiles and uneven blocks", "many tiles and narrow blocks"],
)
def test_matches_brute_force(spark, length, noise, threshold, settings):
    vectors, labels = generate_clustered_embeddings(length, noise, seed=length)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    expected = {
        vec_id: (adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    }

    embeddings_df = create_embeddings_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    result_df = near_duplicate_vectors(embeddings_df, threshold, **settings)
    assert rows_to_dict(result_df.drop("embedding", "label"), 1) == expected


def test_transitive_matches_form_one_component(spark):
    rows = [
        (30 - step, [math.cos(0.3 * step), math.sin(0.3 * step)], 1)
        for step in range(12)
    ]
    result = (
        near_duplicate_vectors(create_embeddings_df(spark, rows))
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.n_links, row.component_id) for row in result] == [
        (1, 19),
        *[(2, 19)] * 10,
        (1, 19),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        (None, [1e-300, 2e-300], 1),
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
    ]
    embeddings_df = create_local_dataframe(
        spark,
        unmatched_rows + matched_rows,
        "vec_id long, embedding array<double>, label int",
    )
    result = (
        near_duplicate_vectors(embeddings_df)
        .drop("embedding", "label")
        .orderBy("vec_id")
        .collect()
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
    assert result == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [(1, [1.0], 1), (2, [2.0], 1)]), "copies", "kept"
    )
    assert_conflicting_columns_preserved(near_duplicate_vectors(embeddings_df))
    assert near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()
