"""Matrix completion for wide matrices, using an iterative SVD warm-started from the previous pass."""

import numpy as np

from lacuna.operators.model import Model
from lacuna.plans.krylov import PartialSvd, compute_partial_svd
from lacuna.plans.products import Products, Vectors
from lacuna.plans.progress import FitCheckpoint, Refit
from lacuna.plans.recipe import ErrorMetrics, Fit

# Initial number of components when shrinkage is used without an explicit rank.
INITIAL_ADAPTIVE_RANK = 16


def fit_wide(
    products: Products, fit: Fit, checkpoint: FitCheckpoint | None = None
) -> None:
    """Run SVD passes until the fit is finished, updating `fit` in place."""

    def build_model() -> Model:
        row_factors = products.row_factors(fit.weights)
        return Model(
            row_factors, tuple(fit.weights.tolist()), products.to_frame(products.basis)
        )

    rank = fit.recipe.rank or INITIAL_ADAPTIVE_RANK
    warm_start = None
    while not fit.finished:
        errors = (
            products.errors()
            if fit.passes >= 0
            else ErrorMetrics(last_column=fit.last_column)
        )
        rank, svd = _decompose(products, fit, rank, warm_start)
        fit.record_errors(errors)
        gains = fit.record_decomposition(svd.sigma)
        fit.accurate &= svd.accurate
        warm_start = svd.vectors
        selector = np.eye(warm_start.shape[1], len(gains))
        products.project(
            warm_start @ (selector * products.signs(warm_start @ selector)), gains
        )
        if checkpoint and fit.accurate:
            checkpoint.save(
                fit.passes, Refit(errors, svd.sigma, np.zeros((0, 0))), build_model()
            )
    if fit.recipe.holdout:
        fit.record_errors(products.errors())
    fit.build_model = build_model


def _decompose(
    products: Products, fit: Fit, rank: int, warm_start: Vectors | None
) -> tuple[int, PartialSvd]:
    """Compute the next partial SVD. An adaptive rank doubles until shrinkage would drop the last component."""
    recipe = fit.recipe
    svd = compute_partial_svd(
        products, rank, recipe.accuracy, recipe.refill == "gaps", warm_start
    )
    if (
        recipe.rank is None
        and len(svd.sigma) == rank
        and svd.sigma[-1] > fit.shrinkage(svd.sigma)
    ):
        return _decompose(products, fit, 2 * rank, None)
    return rank, svd
