"""Compute eigenvectors of a symmetric matrix in single precision and refine them to double using only matrix products.

See Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", 2018, and its second part on
clustered eigenvalues, 2019.
"""

import numpy as np

# Eigenvalues form a cluster if their gap is below this multiple of the single-precision error bound.
CLUSTER_MARGIN = 100

_EPSILON = np.finfo(np.float64).eps


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not matrix.size:
        return np.zeros(0), matrix
    scale = np.abs(matrix).max() or 1.0
    vectors = _solve(matrix / scale, noise=len(matrix) * _EPSILON)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Refine approximate eigenvectors until rounding error prevents further progress. Convergence is quadratic.

    Vectors with the same cluster ID are only orthonormalized, and together span the correct invariant subspace.
    """
    separated = cluster_ids[:, None] != cluster_ids
    prev_norm = np.inf
    while True:
        values, orth_error, projected = _residuals(matrix, vectors)
        correction = np.divide(
            projected + values * orth_error,
            values - values[:, None],
            out=orth_error / 2,
            where=separated,
        )
        vectors = vectors + vectors @ correction
        correction_norm = np.abs(correction).max()
        if not _EPSILON < correction_norm < prev_norm / 2:
            return vectors
        prev_norm = correction_norm


def _solve(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute the eigenvectors, recursing on each cluster shifted to zero so single precision can resolve its gaps."""
    if (scale := np.abs(matrix).max()) <= noise:
        return np.eye(len(matrix))
    initial_vectors = np.linalg.eigh(
        (matrix / scale).astype(np.float32)
    ).eigenvectors.astype(np.float64)
    values, orth_error, projected = _residuals(matrix, initial_vectors)
    error = 2 * (
        np.linalg.norm(projected - np.diag(values), 2)
        + np.abs(values).max() * np.linalg.norm(orth_error, 2)
    )
    gaps = np.diff(values, prepend=values[0])
    # Once the spectrum is centered on zero, its widest gap is never a rounding artifact, so every cluster shrinks.
    cluster_ids = np.cumsum(
        (gaps > CLUSTER_MARGIN * error)
        | (gaps == gaps.max()) & (values[0] * values[-1] < 0)
    )
    vectors = refine_eigenvectors(matrix, initial_vectors, cluster_ids)
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        basis = vectors[:, cluster_ids == cluster_id]
        cluster_matrix = _symmetrize(basis.T @ matrix @ basis)
        shifted = cluster_matrix - np.trace(cluster_matrix) / len(
            cluster_matrix
        ) * np.eye(len(cluster_matrix))
        vectors[:, cluster_ids == cluster_id] = basis @ _solve(shifted, noise)
    return vectors


def _residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors' Rayleigh quotients, their orthonormality error, and the matrix projected onto their basis."""
    orth_error = _symmetrize(np.eye(len(matrix)) - vectors.T @ vectors)
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    return np.diag(projected) / (1 - np.diag(orth_error)), orth_error, projected


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
