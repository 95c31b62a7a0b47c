"""Tests for the iterative solvers on numerically difficult spectra, using dense matrix products in place of Spark."""

from types import SimpleNamespace

import numpy as np
import pytest

from lacuna.plans.krylov import compute_partial_svd, solve_shifted

MATRIX_SIZE = 400
SPECTRA = {
    "nearly flat": np.linspace(1.0, 0.9, MATRIX_SIZE),
    "all equal": np.ones(MATRIX_SIZE),
    "repeated values": np.repeat([9.0, 5.0, 4.0, 1.0], [3, 15, 40, MATRIX_SIZE - 58]),
    "low rank": np.pad([5.0, 2.0, 1e-3], (0, MATRIX_SIZE - 3)),
    "steep": 0.55 ** np.arange(MATRIX_SIZE),
    "one giant": np.array([3e5, *np.linspace(2.0, 0.0, MATRIX_SIZE - 1)]),
    "a sentinel": np.array([1e9, *np.linspace(2.0, 0.0, MATRIX_SIZE - 1)]),
    "giants of several sizes": np.array(
        [9e8, 9e8, 1e6, 9e5, 3e3, *np.linspace(2.0, 0.0, MATRIX_SIZE - 5)]
    ),
    "very steep": 0.34 ** np.arange(MATRIX_SIZE),
    "low rank below a giant": np.pad([1e8, 2.0, 0.5], (0, MATRIX_SIZE - 3)),
}


def make_matrix_operator(matrix, seed=0):
    n_columns = matrix.shape[1]
    return SimpleNamespace(
        n_columns=n_columns,
        random=lambda width: np.random.default_rng(seed).normal(
            size=(n_columns, width)
        ),
        beside=lambda *panels: np.hstack(panels),
        keep=lambda vectors, name="panel": (vectors, vectors.T @ vectors),
        normal=lambda vectors: matrix.T @ (matrix @ vectors),
    )


def make_matrix_with_spectrum(sigma, seed):
    left, right = np.linalg.qr(
        np.random.default_rng(seed + 100).normal(size=(2, MATRIX_SIZE, MATRIX_SIZE))
    )[0]
    return left * sigma @ right


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
@pytest.mark.parametrize("name", SPECTRA)
def test_singular_values_meet_requested_accuracy(name, scale):
    sigma = SPECTRA[name] * scale
    for seed in range(3):
        svd = compute_partial_svd(
            make_matrix_operator(make_matrix_with_spectrum(sigma, seed), seed),
            20,
            1e-3,
            with_estimate=False,
        )
        assert svd.accurate
        assert svd.sigma == pytest.approx(sigma[sigma > 0][:20], rel=5e-4, abs=0)
        vectors = svd.vectors[:, : len(svd.sigma)]
        assert np.allclose(vectors.T @ vectors, np.eye(len(svd.sigma)))


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("seed", range(20))
def test_duplicate_sparse_rows_produce_no_spurious_singular_values(seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(5.0, 1.0, (1 + seed, MATRIX_SIZE)) * (
        rng.random((1 + seed, MATRIX_SIZE)) < 0.02
    )
    svd = compute_partial_svd(
        make_matrix_operator(np.tile(rows, (49, 1)), seed),
        20,
        1e-3,
        with_estimate=False,
    )
    assert svd.sigma == pytest.approx(
        7 * np.linalg.svd(rows, compute_uv=False), rel=5e-4
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(
    "target", [np.zeros((MATRIX_SIZE, 1)), np.ones((MATRIX_SIZE, 1))]
)
def test_solves_nearly_singular_shifted_system(target):
    matrix = make_matrix_with_spectrum(
        np.array([0.99999, 0.999, *np.linspace(0.9, 0.0, MATRIX_SIZE - 2)]), seed=0
    )
    expected = np.linalg.solve(np.eye(MATRIX_SIZE) - matrix.T @ matrix, target)
    assert solve_shifted(make_matrix_operator(matrix), target, 1e-6) == pytest.approx(
        expected, abs=1e-3
    )
