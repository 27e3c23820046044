"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

1. Each partition maintains the eigendecomposition (spectrum) of its scatter matrix using centred rank-one updates.
2. The per-partition spectra are merged in a tree reduction, again using rank-one updates.
3. A second pass projects all vectors onto the leading eigenvectors. The eigenpairs of this reduced covariance
   matrix (the Rayleigh-Ritz pairs) are free of the rounding error that the updates accumulated within that subspace.

Vectors are never shuffled, and are always centred before any multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, spark_partition_id

from starcast.llm.arrays import to_padded_matrix
from starcast.llm.frames import (
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    map_groups,
    choose_partition_count,
    restore_columns,
    extend_schema,
)
from starcast.llm.spectra import EPSILON, Spectrum, group_size
from starcast.sources.filesystem import StoragePath

# A spectrum stores a square matrix, which takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096

# Larger entries could overflow the sum of squares.
_MAX_ABS_VALUE = 1e140
_SPECTRA_PER_MERGE = 8
_EXTRA_COMPONENTS = 8
_SPECTRUM_SCHEMA = "part int, count long, mean binary, values binary, axes binary"


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening model holding the leading principal components of ``n_vectors`` vectors.

    Attributes:
        axes: unit eigenvectors of the covariance matrix as columns, each with its largest-magnitude entry
            positive. For repeated eigenvalues, they are an arbitrary orthonormal basis of the eigenspace.
        variances: the corresponding eigenvalues in descending order, normalized by ``n_vectors``.
        total_variance: the trace of the covariance matrix.
    """

    n_vectors: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int) -> Whitener:
        """Fit up to ``n_components`` principal components on the ``embedding`` column of all rows.

        Null vectors are skipped, as are vectors with an entry that is null, non-finite or above 1e140 in magnitude.
        Shorter vectors are zero-padded, and rows are not deduplicated. Zero-variance directions cannot be
        whitened and are dropped, so empty input or identical vectors yield no components.
        """
        rows = vectors.select(col("embedding").alias("embedding"))
        row_info = rows.select(
            array_size("embedding").alias("width"), spark_partition_id().alias("part")
        )
        width, max_partition_id, n_rows = (
            row_info.agg(F.max("width"), F.max("part"), count("*")).fillna(0).first()
        )
        if width > MAX_DIMENSIONS:
            raise ValueError(
                f"Vectors of {width} dimensions are too long; the limit is {MAX_DIMENSIONS}"
            )
        # A spectrum costs as much for a few vectors as for a full group, so use fewer, larger tasks for wide vectors.
        n_tasks = min(
            max_partition_id + 1,
            choose_partition_count(rows, n_rows, group_size(width)),
        )
        spectrum = _merged(_partition_spectra(rows.coalesce(n_tasks), width), n_tasks)
        if spectrum is None:
            return cls(0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0)

        basis = spectrum.axes[:, ::-1][:, : n_components + _EXTRA_COMPONENTS]
        variances, rotation = np.linalg.eigh(
            _covariance(rows, _make_projection(spectrum.mean, basis), *basis.shape)
        )
        total_variance = float(spectrum.values.sum() / spectrum.count)
        top_idx = np.flatnonzero(variances > width * EPSILON * total_variance)[::-1][
            :n_components
        ]
        return cls(
            spectrum.count,
            spectrum.mean,
            _normalize_signs(basis @ rotation[:, top_idx]),
            variances[top_idx],
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add a ``whitened`` array column with one value per component, or null for invalid vectors.

        All rows and other columns are preserved, regardless of name. Entries beyond the fitted dimensions are ignored.
        """
        rows = isolate_columns(vectors, "embedding")
        whiten = self._whitening()
        width = len(self.mean)

        def whiten_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                matrix, valid_mask = _extract_valid_vectors(batch["embedding"], width)
                whitened = whiten(matrix)
                offsets = np.append(
                    0, np.cumsum(valid_mask) * whitened.shape[1]
                ).astype(np.int32)
                list_array = pa.ListArray.from_arrays(
                    offsets, whitened.ravel(), mask=pa.array(~valid_mask)
                )
                yield {**batch_to_columns(batch), "whitened": list_array}

        return restore_columns(
            map_batches(
                rows, whiten_batches, extend_schema(rows, "whitened array<double>")
            ),
            vectors,
            "whitened",
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity, or 0 with no components.

        On the training vectors this is rounding error. On other vectors it measures drift from the training data.
        """
        rows = vectors.select(col("embedding").alias("embedding"))
        covariance = _covariance(rows, self._whitening(), *self.axes.shape)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        StoragePath(spark, path).create_json(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitener:
        """Load a model written by ``save``."""
        params = StoragePath(spark, path).read_json()
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in params.items()
            }
        )

    def _whitening(self) -> Callable[[np.ndarray], np.ndarray]:
        return _make_projection(self.mean, self.axes / np.sqrt(self.variances))


def _make_projection(
    mean: np.ndarray, basis: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda matrix: (matrix - mean) @ basis


def _extract_valid_vectors(
    embeddings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as a matrix with ``width`` columns, and a validity mask over the input."""
    doubles = embeddings.cast(pa.list_(pa.float64())).fill_null([])
    matrix = to_padded_matrix(
        pa.ListArray.from_arrays(doubles.offsets, doubles.values.fill_null(np.nan))
    )
    valid_mask = (np.abs(matrix) <= _MAX_ABS_VALUE).all(
        axis=1
    ) & embeddings.is_valid().to_numpy(zero_copy_only=False)
    return (
        np.pad(
            matrix[valid_mask, :width], ((0, 0), (0, max(width - matrix.shape[1], 0)))
        ),
        valid_mask,
    )


def _iter_matrices(batches: Batches, width: int) -> Iterator[np.ndarray]:
    """Yield a matrix of valid vectors per batch, skipping batches that have none."""
    return filter(
        len, (_extract_valid_vectors(batch["embedding"], width)[0] for batch in batches)
    )


def _partition_spectra(rows: DataFrame, width: int) -> DataFrame:
    """Compute one spectrum for each partition that contains a valid vector."""

    def compute_spectrum(batches: Batches) -> Iterator[Columns]:
        spectrum = Spectrum.empty(width).with_blocks(_iter_matrices(batches, width))
        if spectrum.count:
            yield _spectrum_to_row(0, spectrum)

    return map_batches(rows, compute_spectrum, _SPECTRUM_SCHEMA).withColumn(
        "part", spark_partition_id()
    )


def _merged(spectra: DataFrame, n_parts: int) -> Spectrum | None:
    """Merge the spectra with a tree reduction, in partition order.

    ``n_parts`` only determines the tree's shape: the last level has one group regardless of the number of spectra.
    """

    def merge_group(group: pa.Table) -> Columns:
        rows = group.sort_by("part").to_pylist()
        return _spectrum_to_row(
            rows[0]["merge"], reduce(Spectrum.merged, map(_spectrum_from_row, rows))
        )

    n_groups = -(-n_parts // _SPECTRA_PER_MERGE)
    merged = map_groups(
        spectra.withColumn("merge", col("part") % n_groups),
        ["merge"],
        merge_group,
        _SPECTRUM_SCHEMA,
        n_groups,
    )
    if n_groups > 1:
        return _merged(merged, n_groups)
    return next((_spectrum_from_row(row.asDict()) for row in merged.collect()), None)


def _spectrum_to_row(part: int, spectrum: Spectrum) -> Columns:
    arrays = {
        name: [getattr(spectrum, name).tobytes()] for name in ("mean", "values", "axes")
    }
    return {"part": [part], "count": [spectrum.count], **arrays}


def _spectrum_from_row(row: dict) -> Spectrum:
    mean, values, axes = (
        np.frombuffer(row[name]) for name in ("mean", "values", "axes")
    )
    return Spectrum(row["count"], mean, values, axes.reshape(len(mean), len(mean)))


def _covariance(
    rows: DataFrame, project: Callable[[np.ndarray], np.ndarray], width: int, size: int
) -> np.ndarray:
    """Compute the covariance of the vectors projected onto ``size`` axes. Assumes approximately centred projections.

    A column of ones is appended so that a single Gram matrix also holds the count and the sums.
    """

    def partial_gram(batches: Batches) -> Iterator[Columns]:
        gram = np.zeros((size + 1, size + 1))
        for matrix in _iter_matrices(batches, width):
            augmented = np.column_stack([project(matrix), np.ones(len(matrix))])
            gram += augmented.T @ augmented
        yield {"cell": np.arange(gram.size), "product": gram.ravel()}

    summed = (
        map_batches(rows, partial_gram, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("sum"))
    )
    cells = summed.toArrow()
    gram = np.bincount(cells["cell"], cells["sum"], (size + 1) ** 2).reshape(
        size + 1, size + 1
    )
    moments = gram / max(gram[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that the largest-magnitude entry of each axis is positive."""
    return axes * np.where(
        axes.max(axis=0, initial=0) < -axes.min(axis=0, initial=0), -1, 1
    )
