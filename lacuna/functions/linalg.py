"""Dense linear algebra on the small summaries that Spark aggregates from a large matrix."""

from collections.abc import Sequence

import numpy as np

# Singular values below this fraction of the largest one are treated as zero.
ZERO_TOLERANCE = 1e-9


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a positive semi-definite matrix in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh((matrix + matrix.T) / 2)
    return np.maximum(eigenvalues[::-1], 0.0), eigenvectors[:, ::-1]


def truncate_singular_values(
    sigma: np.ndarray, rtol: float = ZERO_TOLERANCE
) -> np.ndarray:
    """Truncate descending singular values to those greater than `rtol` times the largest."""
    return sigma[sigma > rtol * sigma.max(initial=0.0)]


def get_canonical_signs(vectors: np.ndarray) -> np.ndarray:
    """Return the sign that makes each column's largest-magnitude element positive. Ties use the first element."""
    if not vectors.size:
        return np.ones(vectors.shape[1])
    max_abs_rows = np.abs(vectors).astype(np.float32).argmax(axis=0)
    return np.where(vectors[max_abs_rows, np.arange(vectors.shape[1])] < 0, -1.0, 1.0)


def pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    """Right-pad the matrix with zeros to `width` columns."""
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def triangle(*parts: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of the stacked `parts`, zero-padded to a common width.

    R has the same singular values and right singular vectors as the input, and R factors can be merged
    by stacking and factorizing again. Unlike a Gram matrix, it keeps tiny singular values accurate.
    """
    width = max(part.shape[1] for part in parts)
    return np.linalg.qr(
        np.vstack([pad_columns(part, width) for part in parts]), mode="r"
    )


def compute_top_components(
    matrix: np.ndarray, rank: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` significant singular values and their sign-normalized right singular vectors as columns."""
    _, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    sigma = truncate_singular_values(sigma)[:rank]
    vectors = vt[: len(sigma)].T
    return sigma, vectors * get_canonical_signs(vectors)


def normal_equation_terms(num_features: int) -> list[tuple[int, int]]:
    """Return the index pairs whose summed products form the normal equations. Index `num_features` is the target."""
    return [(a, b) for a in range(num_features) for b in range(a, num_features + 1)]


def solve_ridge(term_sums: np.ndarray, penalties: Sequence[float]) -> np.ndarray:
    """Return ridge regression coefficients for each row of `term_sums`, ordered as in `normal_equation_terms`."""
    num_features = len(penalties)
    term_indices = np.zeros((num_features + 1, num_features + 1), dtype=np.intp)
    for index, (a, b) in enumerate(normal_equation_terms(num_features)):
        term_indices[a, b] = term_indices[b, a] = index
    systems = np.ascontiguousarray(term_sums).take(term_indices[:num_features], axis=1)
    return np.linalg.solve(
        systems[:, :, :num_features] + np.diag(penalties), systems[:, :, num_features:]
    )[:, :, 0]
