"""Test rank-one updates and whitening against NumPy's dense eigensolver."""

import math
from functools import reduce

import numpy as np
import pytest

from starcast.llm import spectra, whitening
from starcast.llm.spectra import Spectrum, rank_one_update
from starcast.llm.whitening import Whitener
from starcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.test_executor_loss import losing_shuffle_output

MATRIX_SIZE = 24
EIGENVALUES = {
    "spread": np.arange(MATRIX_SIZE, dtype=float),
    "all zero": np.zeros(MATRIX_SIZE),
    "tied": np.repeat([0.0, 1.0, 7.0], MATRIX_SIZE // 3),
    "nearly tied": 1 + np.arange(MATRIX_SIZE) * 1e-14,
    "graded": np.logspace(-20, 3, MATRIX_SIZE),
    "huge": np.arange(MATRIX_SIZE) * 1e200,
}


def matrix_to_df(spark, matrix):
    return create_local_dataframe(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<double>"
    )


def generate_correlated_matrix(n_rows, n_dims=MATRIX_SIZE, offset=0.0):
    rng = np.random.default_rng(n_rows)
    return (
        rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims)) + offset
    )


def collect_whitened_vectors(whitener, vectors):
    return np.array(
        [row.whitened for row in sorted(whitener.transform(vectors).collect())]
    )


def assert_matches_top_eigenpairs(whitener, matrix):
    covariance = np.cov(matrix.T, bias=True)
    n_components = len(whitener.variances)
    assert whitener.n_vectors == len(
        matrix
    ) and whitener.total_variance == pytest.approx(np.trace(covariance))
    np.testing.assert_allclose(
        whitener.variances,
        np.linalg.eigvalsh(covariance)[::-1][:n_components],
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        covariance @ whitener.axes, whitener.axes * whitener.variances, atol=1e-8
    )
    np.testing.assert_allclose(
        whitener.axes.T @ whitener.axes, np.eye(n_components), atol=1e-12
    )


@pytest.mark.parametrize("values", EIGENVALUES.values(), ids=EIGENVALUES)
@pytest.mark.parametrize(
    "load",
    [
        0,
        1e-15,
        1e-8,
        1,
        1e9,
        np.logspace(-18, 0, MATRIX_SIZE),
        np.arange(MATRIX_SIZE) % 2,
    ],
)
def test_rank_one_update_is_accurate_across_deflation_cases(values, load):
    rng = np.random.default_rng(0)
    eigvecs = np.linalg.qr(rng.normal(size=(MATRIX_SIZE, MATRIX_SIZE))).Q
    update_vector = eigvecs @ (rng.normal(size=MATRIX_SIZE) * load)
    expected = (eigvecs * values) @ eigvecs.T + np.outer(update_vector, update_vector)
    new_eigvals, new_eigvecs = rank_one_update(values, eigvecs, update_vector)
    assert (np.diff(new_eigvals) >= 0).all()
    np.testing.assert_allclose(
        new_eigvecs.T @ new_eigvecs, np.eye(MATRIX_SIZE), atol=1e-13
    )
    np.testing.assert_allclose(
        (new_eigvecs * new_eigvals) @ new_eigvecs.T,
        expected,
        atol=1e-13 * new_eigvals[-1],
    )


def test_incremental_and_merged_spectra_match_numpy():
    matrix = generate_correlated_matrix(200, offset=1e6)
    incremental = reduce(
        Spectrum.with_rows, matrix[:, None], Spectrum.empty(MATRIX_SIZE)
    )
    merged = reduce(
        Spectrum.merged,
        map(Spectrum.empty(MATRIX_SIZE).with_rows, np.split(matrix, [1, 8, 90])),
    )
    for spectrum in (incremental, merged):
        np.testing.assert_allclose(spectrum.mean, matrix.mean(axis=0), rtol=1e-14)
        scatter = (spectrum.axes * spectrum.values) @ spectrum.axes.T
        np.testing.assert_allclose(
            scatter / spectrum.count, np.cov(matrix.T, bias=True), atol=1e-8
        )


def test_small_blocks_are_batched_to_reduce_updates(monkeypatch):
    matrix = (
        generate_correlated_matrix(2000, offset=1e6) + np.arange(2000)[:, None] / 100
    )
    updates = []

    def update_spy(eigvals, eigvecs, update_vector):
        updates.append(update_vector)
        return rank_one_update(eigvals, eigvecs, update_vector)

    monkeypatch.setattr(spectra, "rank_one_update", update_spy)
    spectrum = Spectrum.empty(MATRIX_SIZE).with_blocks(np.split(matrix, 100))
    assert spectrum.count == 2000 and len(updates) == math.ceil(
        2000 / spectra.group_size(MATRIX_SIZE)
    ) * (MATRIX_SIZE + 1)
    scatter = (spectrum.axes * spectrum.values) @ spectrum.axes.T
    np.testing.assert_allclose(
        scatter / spectrum.count, np.cov(matrix.T, bias=True), atol=1e-8
    )


def test_small_partitions_are_combined_and_tree_merged(spark, monkeypatch):
    matrix = generate_correlated_matrix(20 * spectra.group_size(MATRIX_SIZE))
    parts_per_level = []
    original_merge = whitening._merged

    def merge_spy(parts, n_parts):
        parts_per_level.append(n_parts)
        return original_merge(parts, n_parts)

    monkeypatch.setattr(whitening, "_merged", merge_spy)
    assert_matches_top_eigenpairs(
        Whitener.fit(matrix_to_df(spark, matrix).repartition(200), 5), matrix
    )
    assert len(parts_per_level) > 1 and parts_per_level[0] == max(
        20, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_partitions", [1, 70])
def test_fit_handles_large_mean_offset_regardless_of_partitioning(
    spark, configured, n_partitions
):
    matrix = generate_correlated_matrix(900, offset=1e6)
    vectors = matrix_to_df(spark, matrix).repartition(n_partitions)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        whitener = Whitener.fit(vectors, 5)
        whitened = collect_whitened_vectors(whitener, vectors)
    assert_matches_top_eigenpairs(whitener, matrix)
    np.testing.assert_allclose(
        whitened.T @ whitened / len(matrix), np.eye(5), atol=1e-10
    )
    assert (whitener.axes.max(axis=0) == np.abs(whitener.axes).max(axis=0)).all()


def test_refinement_corrects_eigenvectors_rotated_within_their_span(spark, monkeypatch):
    matrix = generate_correlated_matrix(300)
    original_merge = whitening._merged

    def merge_and_rotate(*args):
        spectrum = original_merge(*args)
        eigvecs = spectrum.axes.copy()
        eigvecs[:, -2:] = eigvecs[:, -2:] @ [[0.8, 0.6], [-0.6, 0.8]]
        return Spectrum(spectrum.count, spectrum.mean, spectrum.values, eigvecs)

    monkeypatch.setattr(whitening, "_merged", merge_and_rotate)
    assert_matches_top_eigenpairs(Whitener.fit(matrix_to_df(spark, matrix), 3), matrix)


def test_identity_error_is_computed_from_input_vectors(spark):
    matrix = generate_correlated_matrix(400)
    whitener = Whitener.fit(matrix_to_df(spark, matrix), MATRIX_SIZE)
    assert whitener.identity_error(matrix_to_df(spark, matrix)) < 1e-9
    assert whitener.identity_error(
        matrix_to_df(spark, 2 * matrix + 5)
    ) == pytest.approx(3)


def test_skips_invalid_vectors_pads_short_vectors_and_counts_duplicates(spark):
    valid = [[1.0, 2.0, 0.5], [3.0, -1.0], [], [0.0, 4.0, 4.0], *[[2.0, 2.0, 2.0]] * 5]
    invalid = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf]]
    vectors = create_embeddings_df(
        spark,
        [
            (None if n == 1 else n, vector, None)
            for n, vector in enumerate(valid + invalid)
        ],
    )
    whitener = Whitener.fit(vectors, 32)
    assert len(whitener.variances) == 3
    assert_matches_top_eigenpairs(
        whitener, np.array([[*vector, 0, 0, 0][:3] for vector in valid])
    )
    assert [row.whitened is None for row in whitener.transform(vectors).collect()] == [
        False
    ] * 9 + [True] * 4


@pytest.mark.parametrize(("n_distinct", "n_components"), [(1, 0), (2, 1), (4, 3)])
def test_drops_zero_variance_components(spark, n_distinct, n_components):
    vectors = matrix_to_df(
        spark, np.tile(generate_correlated_matrix(n_distinct, offset=1e6), (30, 1))
    )
    whitener = Whitener.fit(vectors, 8)
    assert collect_whitened_vectors(whitener, vectors).shape == (
        30 * n_distinct,
        n_components,
    )
    assert whitener.identity_error(vectors) < 1e-9


def test_handles_repeated_eigenvalues(spark):
    vectors = matrix_to_df(spark, np.vstack([np.eye(6), -np.eye(6)]))
    whitener = Whitener.fit(vectors, 4)
    assert (
        whitener.explained == pytest.approx([1 / 6] * 4)
        and whitener.identity_error(vectors) < 1e-12
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [], 1)]], ids=["no rows", "null", "no dimensions"]
)
def test_empty_input_produces_no_components(spark, rows):
    whitener = Whitener.fit(create_embeddings_df(spark, rows), 4)
    assert (
        not len(whitener.explained)
        and whitener.identity_error(create_embeddings_df(spark, rows)) == 0
    )
    assert [
        row.whitened
        for row in whitener.transform(create_embeddings_df(spark, rows)).collect()
    ] == [row[1] for row in rows]


def test_preserves_conflicting_columns_and_round_trips_saved_model(spark, tmp_path):
    vectors = with_conflicting_columns(
        matrix_to_df(spark, generate_correlated_matrix(50)), "whitened", "part", "width"
    )
    vectors = vectors.withColumnRenamed("embedding", "Embedding")
    whitener = Whitener.fit(vectors, 2)
    assert_conflicting_columns_preserved(whitener.transform(vectors))
    whitener.save(spark, str(tmp_path / "whitener.json"))
    loaded = Whitener.load(spark, str(tmp_path / "whitener.json"))
    np.testing.assert_array_equal(
        collect_whitened_vectors(loaded, vectors),
        collect_whitened_vectors(whitener, vectors),
    )


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="too long"):
        Whitener.fit(matrix_to_df(spark, np.ones((2, whitening.MAX_DIMENSIONS + 1))), 2)


def test_recovers_from_lost_shuffle_output(spark):
    matrix = generate_correlated_matrix(500)
    with losing_shuffle_output(spark, times=4):
        assert_matches_top_eigenpairs(
            Whitener.fit(matrix_to_df(spark, matrix).repartition(20), 4), matrix
        )
