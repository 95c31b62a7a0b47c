"""Test each recipe type under every execution plan against a dense brute-force reference."""

import itertools

import numpy as np
import pytest

from lacuna import Holdout, InputError, Matrix, Model, Recipe
from lacuna.functions.arrays import create_vector_df
from tests.dense import DenseMatrix, split
from tests.helpers import (
    assert_rows,
    make_cells_df,
    make_low_rank_cells,
    make_requests_df,
)

TIGHT_TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def cells():
    """Return a noisy rank-3 matrix with edge cases: zeros, an empty column, sparse rows and a held-out last column."""
    cells = {
        (i, j): value
        for (i, j), value in make_low_rank_cells(60, 24, 3).items()
        if j != 7 and i != 11
    }
    cells.update(
        {
            (0, 0): 0.0,
            (1, 2): -0.0,
            (70, 3): 0.0,
            (71, 5): 2.5,
            (80, 0): 1.5,
            (5, 25): 4.0,
        }
    )
    return cells


@pytest.fixture(scope="module")
def requests():
    edge_cases = [(5, 1), (None, 2), (3, None), (-1, 0), (2, -1)]
    return [*itertools.product([0, 1, 5, 11, 30, 70, 71, 80], range(28)), *edge_cases]


def test_refills_all_missing_cells(spark, plan, cells, requests):
    dense = DenseMatrix(cells)
    estimates = dense.estimates(3, 2)
    with Matrix(make_cells_df(spark, cells)) as matrix:
        fit = matrix.fit(Recipe(3, 2, accuracy=TIGHT_TOLERANCE))
        assert_rows(
            fit.predict(make_requests_df(spark, requests)),
            dense.answers(estimates[-1], requests),
            1e-5,
        )
    assert fit.accurate
    assert [errors.sse for errors in fit.errors] == pytest.approx(
        [dense.sse(x) for x in estimates[:-1]], rel=1e-5
    )
    assert {errors.n_cells for errors in fit.errors} == {len(cells)}


def test_refills_requested_missing_cells(spark, plan, cells, requests):
    dense = DenseMatrix(cells)
    final_estimate = dense.estimates(3, 1, refill=dense.mask(requests) & ~dense.listed)[
        -1
    ]
    requests_df = make_requests_df(spark, requests)
    with Matrix(make_cells_df(spark, cells), requests=requests_df) as matrix:
        fit = matrix.fit(Recipe(3, 1, refill="requested", accuracy=TIGHT_TOLERANCE))
        assert_rows(
            fit.predict(requests_df), dense.answers(final_estimate, requests), 1e-5
        )


def test_refills_requested_and_holdout_cells(spark, plan, cells, requests):
    train, holdout = split(cells)
    dense = DenseMatrix(train)
    final_estimate = dense.estimates(
        3, 1, refill=dense.mask([*requests, *holdout]) & ~dense.listed
    )[-1]
    with Matrix(
        make_cells_df(spark, cells), requests=make_requests_df(spark, requests)
    ) as matrix:
        errors = matrix.fit(
            Recipe(
                3, 1, refill="requested", holdout=Holdout(), accuracy=TIGHT_TOLERANCE
            )
        ).errors[-1]
    assert (errors.n_scored, errors.holdout_mse) == pytest.approx(
        dense.score(final_estimate, holdout), rel=1e-5
    )


def test_holdout_with_zeros_as_observed_values(spark, plan, cells, requests):
    train, holdout = split(cells)
    dense = DenseMatrix(train)
    assert (5, 25) in holdout and (80, 0) in holdout
    estimates = dense.estimates(3, 1, refill=~dense.listed)
    with Matrix(make_cells_df(spark, cells)) as matrix:
        fit = matrix.fit(
            Recipe(
                3, 1, zero_is_missing=False, holdout=Holdout(), accuracy=TIGHT_TOLERANCE
            )
        )
        assert_rows(
            fit.predict(make_requests_df(spark, requests)),
            dense.answers(estimates[-1], requests),
            1e-5,
        )
    scores = [(errors.n_scored, errors.holdout_mse) for errors in fit.errors]
    assert_rows(
        scores, [dense.score(estimate, holdout) for estimate in estimates], 1e-5
    )


def test_shrinkage_selects_rank(spark, plan, cells, requests):
    dense = DenseMatrix(cells)
    final_estimate = dense.estimates(None, 1, shrink=0.05)[-1]
    with Matrix(make_cells_df(spark, cells)) as matrix:
        fit = matrix.fit(Recipe(None, 1, shrink=0.05, accuracy=TIGHT_TOLERANCE))
        assert_rows(
            fit.predict(make_requests_df(spark, requests)),
            dense.answers(final_estimate, requests),
            1e-5,
        )
    assert len(fit.weights) == np.linalg.matrix_rank(final_estimate) > 16


def test_warm_start_from_model(spark, plan, cells, requests):
    rng = np.random.default_rng(1)
    row_ids = np.arange(5, 75)
    column_ids = np.arange(2, 30)
    row_factors = rng.normal(size=(70, 2))
    column_factors = rng.normal(size=(28, 2))
    initial_model = Model(
        create_vector_df(spark, "i", row_ids, row_factors),
        (2.0, 0.5),
        create_vector_df(spark, "j", column_ids, column_factors),
    )
    initial_estimate = np.zeros((81, 30))
    initial_estimate[np.ix_(row_ids, column_ids)] = (
        row_factors * initial_model.weights @ column_factors.T
    )
    dense = DenseMatrix(cells)
    final_estimate = dense.estimates(
        3, 1, start=initial_estimate[dense.row_ids, : dense.width]
    )[-1]
    assert final_estimate[:, 7].any()
    with Matrix(make_cells_df(spark, cells), start=initial_model) as matrix:
        fit = matrix.fit(Recipe(3, 1, accuracy=TIGHT_TOLERANCE))
        assert_rows(
            fit.predict(make_requests_df(spark, requests)),
            dense.answers(final_estimate, requests),
            1e-5,
        )


def test_requested_rank_exceeds_matrix_rank(spark, plan):
    cells = make_low_rank_cells(40, 30, 2, fill=1.0, noise=0.0)
    with Matrix(make_cells_df(spark, cells)) as matrix:
        fit = matrix.fit(Recipe(5))
        assert_rows(
            fit.predict(make_requests_df(spark, list(cells))),
            [(*c, v) for c, v in cells.items()],
            1e-6,
        )
    assert fit.accurate


def test_all_zero_matrix(spark, plan):
    with Matrix(make_cells_df(spark, {(0, 0): 0.0, (4, 2): 0.0})) as matrix:
        fit = matrix.fit(Recipe(2, 1))
        assert_rows(
            fit.predict(make_requests_df(spark, [(0, 2), (4, 1), (1, 1)])),
            [(0, 2, 0.0), (4, 1, 0.0)],
        )


def test_empty_matrix(spark):
    with Matrix(make_cells_df(spark, [])) as matrix:
        fit = matrix.fit(Recipe(2, 1, holdout=Holdout()))
        assert_rows(
            fit.predict(make_requests_df(spark, [(0, 0)]), "null"), [(0, 0, None)]
        )
    assert [(errors.mse, errors.holdout_mse) for errors in fit.errors] == [
        (None, None)
    ] * 2


@pytest.mark.parametrize(
    "settings", [{"rank": 0}, {"rank": None}, {"passes": -1}, {"refill": "x"}]
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(InputError):
        Recipe(**{"rank": 1, **settings})
