"""Matrix-free iterative solvers for wide matrices.

Each solver maintains a panel of column vectors: a search subspace and its images under S'S. Each
iteration runs one matrix product on Spark. Updates are computed from the panel's small Gram matrix and
applied as one small coefficient matrix, so the same code handles in-memory and distributed vectors.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from lacuna.errors import AccuracyWarning
from lacuna.functions.linalg import ZERO_TOLERANCE, compute_eigenpairs
from lacuna.plans.products import NormalProducts, Products, Vectors

MAX_ITERATIONS = 100

# One solver run finds squared singular values down to this fraction of its largest. Smaller ones would
# be lost to floating-point error, so a later run finds them after the larger ones are deflated.
TIER_RATIO = 1e-6

# Minimum iterations before a value is treated as negligible, since a random start underestimates it.
NEGLIGIBLE_AFTER_STEPS = 3

# A residual below the noise floor counts as converged if the noise is below this fraction of its eigenvalue.
NOISE_TOLERANCE = 1e-6

# A search direction is dropped when less than this fraction of its norm remains after orthogonalization.
INDEPENDENCE_THRESHOLD = 0.03

# Maximum panel width in `solve_shifted`: the right-hand side, three search vectors and their images.
SHIFTED_PANEL_WIDTH = 7


@dataclass(frozen=True)
class PartialSvd:
    """The leading singular values. `vectors` holds their right singular vectors, then oversampling vectors."""

    sigma: np.ndarray
    vectors: Vectors
    accurate: bool


@dataclass(frozen=True)
class EigenvalueTier:
    """Eigenvalues of comparable magnitude. `vectors` holds their eigenvectors, then oversampling vectors.

    If more eigenvalues are needed, `sharpened` holds the eigenvectors after one power iteration. This
    damps their smaller components enough that deflating them does not perturb the later tiers.
    """

    squares: np.ndarray
    vectors: Vectors
    sharpened: Vectors | None
    accurate: bool


def search_width(rank: int) -> int:
    """Return the block size used to find `rank` vectors. Oversampling separates clustered singular values."""
    return rank + max(10, 3 * rank // 5)


def panel_width(rank: int) -> int:
    """Return the maximum panel width: L, plus two retained blocks, one new block and their images."""
    return 2 * rank + 6 * search_width(rank)


def compute_partial_svd(
    products: Products,
    rank: int,
    accuracy: float,
    with_estimate: bool,
    initial_guess: Vectors | None = None,
) -> PartialSvd:
    """Compute the leading right singular vectors of Z, down to a relative singular value of `ZERO_TOLERANCE`.

    Z is S + W V' if `with_estimate`, else S. Since Z'Z = S'S + L K L' with L = [V, S'W], L is stored in
    the leading columns of the panel and only S'S is ever applied. A vector has converged when its residual
    relative to its eigenvalue is within `accuracy`, which also bounds the eigenvalue's relative error.

    Values of very different magnitudes are computed in separate tiers. Each tier's vectors are locked,
    then projected out before and after every later product.
    """
    fixed, core = (
        _build_low_rank_term(products)
        if with_estimate and products.basis.shape[1]
        else ([], np.eye(0))
    )
    locked = None
    eigenvalues = np.zeros(0)
    converged = True
    while True:
        width = min(search_width(rank), products.n_columns) - len(eigenvalues)
        start_block = (
            products.random(width)
            if initial_guess is None or locked is not None
            else initial_guess
        )
        cutoff = ZERO_TOLERANCE**2 * eigenvalues.max(initial=0.0)
        tier = _lanczos(
            products,
            fixed,
            core,
            locked,
            start_block,
            rank - len(eigenvalues),
            accuracy,
            cutoff,
        )
        eigenvalues = np.concatenate([eigenvalues, tier.squares])
        converged = converged and tier.accurate
        previous = [] if locked is None else [locked]
        if tier.sharpened is None:
            break
        combined, gram = products.keep(
            products.beside(*previous, tier.sharpened), "locked"
        )
        locked = combined @ np.linalg.inv(np.linalg.cholesky(gram)).T
        fixed = (
            [_deflate(products, locked, products.beside(*fixed), "fixed")]
            if fixed
            else []
        )

    if not converged:
        _warn_not_converged(f"the singular values missed the accuracy {accuracy}")
    vectors = products.beside(*previous, tier.vectors)
    order = [
        *np.argsort(-eigenvalues, kind="stable"),
        *range(len(eigenvalues), vectors.shape[1]),
    ]
    return PartialSvd(
        np.sqrt(-np.sort(-eigenvalues)),
        vectors @ np.eye(len(order))[:, order],
        converged,
    )


def _lanczos(
    products: Products,
    fixed: list[Vectors],
    core: np.ndarray,
    locked: Vectors | None,
    start_block: Vectors,
    rank: int,
    accuracy: float,
    cutoff: float,
) -> EigenvalueTier:
    """Compute the top tier of up to `rank` eigenvalues above `cutoff`, using thick-restart block Lanczos."""
    panel, gram = _extend_panel(products, fixed, start_block, locked)
    n_fixed = len(core)
    n_retained = 0
    n_new = start_block.shape[1]
    width = n_new
    n_dims = products.n_columns - (0 if locked is None else locked.shape[1])

    for iteration in range(1, MAX_ITERATIONS + 1):
        # These are all coefficient matrices: a matrix C represents the vectors `panel @ C`.
        low_rank, subspace, images = _layout(n_fixed, n_retained, n_new)
        full_images = images + low_rank @ core @ low_rank.T @ gram @ subspace
        whitening = _compute_whitening(subspace.T @ gram @ subspace, n_retained)
        eigenvalues, rotation = compute_eigenpairs(
            whitening.T @ subspace.T @ gram @ full_images @ whitening
        )
        spans_full_space = len(eigenvalues) >= n_dims
        ritz = (whitening @ rotation)[:, : 2 * width]
        eigenvalues = eigenvalues[:width]
        residuals = (
            full_images @ ritz[:, :width] - subspace @ ritz[:, :width] * eigenvalues
        )
        norms = _compute_norms(residuals, gram)
        noise = _estimate_noise_floor(residuals, gram)
        deferred = eigenvalues < TIER_RATIO * eigenvalues.max(initial=0.0)
        negligible = eigenvalues <= cutoff
        done = (
            (norms + noise == 0)
            | deferred
            | negligible & (iteration >= NEGLIGIBLE_AFTER_STEPS)
        )
        converged = spans_full_space or bool(
            (done | _has_converged(eigenvalues, norms, noise, accuracy))[:rank].all()
        )
        if converged or iteration == MAX_ITERATIONS:
            break
        active = ~(done | _has_converged(eigenvalues, norms, noise, accuracy / 10))
        directions = _zero_below_noise_floor(
            residuals[:, active] / (norms + noise)[active], gram
        )
        directions = _zero_below_noise_floor(
            _orthogonalize(directions, subspace @ ritz, gram), gram
        )
        retained = panel @ np.hstack([low_rank, subspace @ ritz, images @ ritz])
        panel, gram = _extend_panel(products, [retained], panel @ directions, locked)
        n_retained = ritz.shape[1]
        n_new = directions.shape[1]

    accepted = eigenvalues[~deferred & ~negligible][:rank]
    refined = (
        panel @ (full_images @ ritz[:, : len(accepted)] / accepted)
        if 0 < len(accepted) < min(rank, n_dims)
        else None
    )
    return EigenvalueTier(
        accepted, panel @ (subspace @ ritz[:, :width]), refined, converged
    )


def solve_shifted(products: NormalProducts, rhs: Vectors, accuracy: float) -> Vectors:
    """Solve (I - S'S) x = rhs by conjugate gradients. S must have a norm below 1.

    Each iteration finds the optimal x in the span of the previous x, the previous update and the residual.
    """
    panel, gram = _extend_panel(products, [rhs], rhs)
    n_retained, scale = 0, 1.0
    for iteration in range(1, MAX_ITERATIONS + 1):
        fixed, subspace, images = _layout(1, n_retained, 1)
        whitening = _compute_whitening(
            subspace.T @ gram @ (subspace - images), n_retained
        )
        solution = whitening @ whitening.T @ subspace.T @ gram @ fixed
        residual = fixed - (subspace - images) @ solution
        rhs_norm = _compute_norms(fixed, gram)
        norm = _compute_norms(residual, gram)
        noise = _estimate_noise_floor(residual, gram)
        # For large x, noise masks the residual. The previous residual is in the panel, so its norm is still known.
        uncertainty = np.minimum(noise, scale * _compute_norms(subspace[:, -1:], gram))
        if (
            norm <= accuracy * rhs_norm + noise
            and uncertainty <= max(accuracy, NOISE_TOLERANCE) * rhs_norm
        ):
            break
        if iteration == MAX_ITERATIONS:
            _warn_not_converged(f"the linear solver missed the accuracy {accuracy}")
            break
        update = solution * (np.arange(len(solution)) > 0)[:, None]
        restart_basis = np.hstack([solution, update]) if n_retained else solution
        retained = panel @ np.hstack(
            [fixed, subspace @ restart_basis, images @ restart_basis]
        )
        scale = np.maximum(norm, noise)
        panel, gram = _extend_panel(products, [retained], panel @ (residual / scale))
        n_retained = restart_basis.shape[1]
    return panel @ (subspace @ solution)


def _extend_panel(
    products: NormalProducts,
    retained: list[Vectors],
    new: Vectors,
    locked: Vectors | None = None,
) -> tuple[Vectors, np.ndarray]:
    """Compute the next panel and its Gram matrix. This is the step that runs on Spark."""
    new = _deflate(products, locked, new, "new", INDEPENDENCE_THRESHOLD)
    return products.keep(
        products.beside(
            *retained, new, _deflate(products, locked, products.normal(new), "images")
        )
    )


def _deflate(
    products: NormalProducts,
    locked: Vectors | None,
    vectors: Vectors,
    name: str,
    min_norm_ratio: float = 0.0,
) -> Vectors:
    """Project out the orthonormal locked vectors, zeroing vectors left with under `min_norm_ratio` of their norm."""
    if locked is None:
        return vectors
    n_vectors, (combined, gram) = vectors.shape[1], products.keep(
        products.beside(vectors, locked), name
    )
    deflated = np.vstack([np.eye(n_vectors), -gram[n_vectors:, :n_vectors]])
    return combined @ (
        deflated
        * (
            _compute_norms(deflated, gram)
            >= min_norm_ratio * np.sqrt(np.diag(gram)[:n_vectors])
        )
    )


def _build_low_rank_term(products: Products) -> tuple[list[Vectors], np.ndarray]:
    """Return the column blocks of L and the core matrix K of the low-rank term L K L'."""
    cross_product, gram = products.coupling()
    identity = np.eye(len(gram))
    return [products.basis, cross_product], np.block(
        [[gram, identity], [identity, 0 * identity]]
    )


def _has_converged(
    eigenvalues: np.ndarray, norms: np.ndarray, noise: np.ndarray, accuracy: float
) -> np.ndarray:
    """Check whether each residual and its noise floor are both small relative to the eigenvalue."""
    return (norms <= accuracy * eigenvalues + noise) & (
        noise <= max(accuracy / 10, NOISE_TOLERANCE) * eigenvalues
    )


def _layout(
    n_fixed: int, n_retained: int, n_new: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return selection matrices for the fixed vectors, the search subspace and its images.

    Panel columns are ordered as: fixed vectors, retained vectors, their images, new vectors, their images.
    """
    offsets = np.cumsum([n_fixed, n_retained, n_retained, n_new, n_new])
    fixed, retained, retained_images, new, new_images = np.split(
        np.eye(offsets[-1]), offsets[:-1], axis=1
    )
    return fixed, np.hstack([retained, new]), np.hstack([retained_images, new_images])


def _orthogonalize(
    vectors: np.ndarray, basis: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Orthogonalize vectors against an orthonormal basis and against each other.

    Doing this before the matrix product, rather than after, avoids amplifying errors in their images.
    """
    vectors = vectors - basis @ (basis.T @ gram @ vectors)
    return vectors @ compute_eigenpairs(vectors.T @ gram @ vectors)[1]


def _compute_whitening(gram: np.ndarray, n_retained: int) -> np.ndarray:
    """Return coefficients that orthonormalize vectors with this Gram matrix, dropping linearly dependent ones.

    The leading `n_retained` vectors are processed first, so a redundant new vector cannot perturb them.
    """
    norms = np.sqrt(np.maximum(np.diag(gram), 0.0))
    normalized = np.diag(
        np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    )
    basis = normalized[:, :0]
    for block in np.split(normalized, [n_retained], axis=1):
        block = _orthogonalize(block, basis, gram)
        block_norms = _compute_norms(block, gram)
        basis = np.hstack(
            [
                basis,
                block[:, block_norms > INDEPENDENCE_THRESHOLD]
                / block_norms[block_norms > INDEPENDENCE_THRESHOLD],
            ]
        )
    return basis


def _compute_norms(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((gram @ coefficients) * coefficients).sum(axis=0), 0.0))


def _estimate_noise_floor(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Estimate the smallest norm distinguishable from zero when computed from a Gram matrix."""
    return 4 * np.sqrt(np.finfo(float).eps * (np.diag(gram) @ coefficients**2))


def _zero_below_noise_floor(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Zero the linear combinations that may be pure rounding error, which is nondeterministic."""
    return coefficients * (
        _compute_norms(coefficients, gram) > _estimate_noise_floor(coefficients, gram)
    )


def _warn_not_converged(message: str) -> None:
    warnings.warn(
        f"{message} after {MAX_ITERATIONS} steps", AccuracyWarning, stacklevel=3
    )
