"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

The method is that of Bunch, Nielsen and Sorensen (1978), with the stable eigenvectors of Gu and Eisenstat (1994).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Spectrum:
    """Eigendecomposition of the scatter matrix of ``count`` vectors about their ``mean``.

    ``values`` holds the eigenvalues in ascending order, and the columns of ``axes`` are their eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with one or more row vectors."""
        return self.with_blocks([rows])

    def with_blocks(self, blocks: Iterable[np.ndarray]) -> Spectrum:
        """Return the spectrum updated with blocks of row vectors, holding only one block in memory at a time.

        Batches of about ``group_size`` vectors are centred and reduced by QR decomposition to at most one row per
        dimension. This preserves their scatter matrix, and each resulting row is applied as a rank-one update.
        """
        spectrum, pending = self, None
        for group in map(_ScatterGroup.of, blocks):
            pending = pending.joined(group) if pending else group
            if pending.count >= group_size(len(self.mean)):
                spectrum = spectrum._with_group(pending)
                pending = None
        return spectrum._with_group(pending) if pending else spectrum

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the spectrum of both sets of vectors, applying each eigenpair of ``other`` as a rank-one update."""
        return self._with_group(
            _ScatterGroup(
                other.count, other.mean, (other.axes * np.sqrt(other.values)).T
            )
        )

    def _with_group(self, group: _ScatterGroup) -> Spectrum:
        count, mean, mean_correction = _pool_moments(self, group)
        eigenvalues, eigenvectors = self.values, self.axes
        for term in (*group.terms, mean_correction):
            eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, term)
        return Spectrum(count, mean, eigenvalues, eigenvectors)


@dataclass(frozen=True)
class _ScatterGroup:
    """Summary of ``count`` vectors whose scatter matrix about ``mean`` is ``terms.T @ terms``."""

    count: int
    mean: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> _ScatterGroup:
        mean = stable_mean(rows)
        return cls(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def joined(self, other: _ScatterGroup) -> _ScatterGroup:
        count, mean, mean_correction = _pool_moments(self, other)
        return _ScatterGroup(
            count,
            mean,
            np.linalg.qr(
                np.vstack([self.terms, other.terms, mean_correction]), mode="r"
            ),
        )


def group_size(width: int) -> int:
    """Return the number of vectors per batch, chosen so the rank-one updates cost about as much as the QR step."""
    return max(width * width, 1)


def _pool_moments(
    first: Spectrum | _ScatterGroup, second: _ScatterGroup
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the pooled count and mean of two sets, and the scatter correction for the difference in their means."""
    count = first.count + second.count
    delta = second.mean - first.mean
    return (
        count,
        first.mean + delta * (second.count / count),
        delta * np.sqrt(first.count * second.count / count),
    )


def stable_mean(rows: np.ndarray) -> np.ndarray:
    """Return the mean row. Shifting by the first row keeps it exact for identical rows and precise at large offsets."""
    return rows[0] + (rows - rows[0]).mean(axis=0)


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after a rank-one update.

    The updated matrix is ``eigenvectors @ diag(eigenvalues) @ eigenvectors.T + outer(term, term)``.
    """
    scale = max(eigenvalues[-1], term @ term) if term.any() else 0.0
    if not scale:
        return eigenvalues, eigenvectors
    poles = eigenvalues / scale
    coeffs = term @ eigenvectors / np.sqrt(scale)
    eigenvectors = eigenvectors.copy()
    active = _deflate(poles, coeffs, eigenvectors)
    if len(active):
        roots, distances = _secular_roots(poles[active], coeffs[active] ** 2)
        eigenvectors[:, active] = eigenvectors[:, active] @ _eigenvectors(
            poles[active], coeffs[active], distances
        )
        poles[active] = roots
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, eigenvectors[:, order]


def _deflate(
    poles: np.ndarray, coeffs: np.ndarray, eigenvectors: np.ndarray
) -> np.ndarray:
    """Deflate the problem and return the indices of the eigenpairs that the update changes.

    Eigenpairs with a negligible update coefficient are excluded. For two equal eigenvalues, an in-place
    Givens rotation zeroes one of the coefficients.
    """
    tolerance = 8 * EPSILON
    nonzero = np.flatnonzero(np.abs(coeffs) > tolerance)
    tied = np.flatnonzero(np.diff(poles[nonzero]) <= tolerance)
    for i, j in zip(nonzero[tied], nonzero[tied + 1]):
        norm = np.hypot(coeffs[i], coeffs[j])
        sine, cosine = coeffs[i] / norm, coeffs[j] / norm
        eigenvectors[:, [i, j]] = eigenvectors[:, [i, j]] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        coeffs[i], coeffs[j] = 0.0, norm
    return np.delete(nonzero, tied)


def _secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of ``1 + sum(weights / (poles - x))``, one above each pole, and all ``pole - root`` distances.

    Each root is computed as an offset from its nearer pole to preserve the precision of tiny distances. Each iteration
    solves a model with only the two adjacent poles, and falls back to bisection if that leaves the root's bracket.
    """
    indices = np.arange(len(poles))
    next_indices = np.minimum(indices + 1, indices[-1])
    at_or_below = np.tri(len(poles), dtype=bool)
    max_offsets = np.append(np.diff(poles) / 2, 2 * weights.sum())
    use_upper_pole = (
        1 + (weights / (poles - poles[:, None] - max_offsets[:, None])).sum(axis=1) < 0
    )
    origins = poles[indices + use_upper_pole]
    shifted = poles - origins[:, None]
    pole_below = shifted[indices, indices]
    pole_above = shifted[indices, next_indices]
    offsets = np.where(use_upper_pole, -max_offsets, max_offsets)
    low = np.minimum(offsets, 0)
    high = np.maximum(offsets, 0)

    for _ in range(_MAX_ITERATIONS):
        distances = shifted - offsets[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / distances
        below = distances[indices, indices]
        above = distances[indices, next_indices]
        weight_below = slopes.sum(axis=1, where=at_or_below) * below**2
        weight_above = slopes.sum(axis=1, where=~at_or_below) * above**2
        remainder = residual - weight_below / below - weight_above / above
        guess = _solve_two_pole_roots(
            remainder, weight_below, pole_below, weight_above, pole_above
        )
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            offsets,
        )
    return origins + offsets, shifted - offsets[:, None]


def _solve_two_pole_roots(
    remainder: np.ndarray,
    weight_below: np.ndarray,
    below: np.ndarray,
    weight_above: np.ndarray,
    above: np.ndarray,
) -> np.ndarray:
    """Solve ``remainder + weight_below / (below - x) + weight_above / (above - x) = 0`` between the two poles.

    One of the two poles must be 0. The last equation has no upper pole.
    """
    linear = remainder * (below + above) + weight_below + weight_above
    constant = weight_below * above + weight_above * below
    sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * remainder * constant))
    with np.errstate(divide="ignore", invalid="ignore"):
        roots = np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * remainder),
        )
        roots[-1] = weight_below[-1] / remainder[-1]
    return roots


def _eigenvectors(
    poles: np.ndarray, coeffs: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return one eigenvector per root, as columns.

    The update coefficients are recomputed so that the roots are exact, which keeps the eigenvectors orthogonal.
    """
    pole_gaps = poles - poles[:, None] + np.eye(len(poles))
    exact_coeffs = np.copysign(
        np.sqrt(np.abs((distances / pole_gaps).prod(axis=0))), coeffs
    )
    vectors = (exact_coeffs / distances).T
    return vectors / np.linalg.norm(vectors, axis=0)
