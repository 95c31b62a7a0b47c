"""Configuration, error metrics and runtime state of a fit."""

import logging
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lacuna.errors import AccuracyError, InputError
from lacuna.functions.cells import Holdout
from lacuna.functions.linalg import truncate_singular_values
from lacuna.operators.lookup import OnUnknown
from lacuna.operators.model import Model

log = logging.getLogger(__name__)

# Pass limit for a fit that stops only on its tolerance, patience or time limit.
UNLIMITED = sys.maxsize

# Minimum relative decrease in holdout squared error that counts as an improvement.
MIN_IMPROVEMENT = 0.001


@dataclass(frozen=True)
class Recipe:
    """Configuration for one matrix completion.

    The initial estimate is the best low-rank approximation of the matrix with missing cells set to 0. Each
    pass then keeps the observed cells, imputes the missing ones from the estimate and approximates the result.

    rank: maximum number of components, or None to let `shrink` determine it.
    passes: maximum number of passes.
    tolerance: stop after a pass whose starting estimate had an `ErrorMetrics.mse` below this value.
    refill: impute all missing cells ('gaps'), or only the 'requested' and holdout cells while the rest stay 0.
    zero_is_missing: whether to treat an explicit zero as missing rather than observed.
    shrink: reduce every singular value by this fraction of the first decomposition's largest.
    holdout: cells excluded from training and used to evaluate every estimate.
    time_limit: time budget in seconds; a pass is not started if it is expected to exceed the budget.
    accuracy: for wide matrices, the relative error allowed in each squared singular value.
    patience: stop early once this many passes together fail to reduce the holdout error by `MIN_IMPROVEMENT`.
    best_effort: return a model instead of raising when the accuracy target is missed.
    """

    rank: int | None
    passes: int = 0
    tolerance: float | None = None
    refill: Literal["gaps", "requested"] = "gaps"
    zero_is_missing: bool = True
    shrink: float = 0.0
    holdout: Holdout | None = None
    time_limit: float | None = None
    accuracy: float = 1e-3
    patience: int | None = None
    best_effort: bool = False

    def __post_init__(self) -> None:
        if self.rank is None and not self.shrink:
            raise InputError("a fit needs a rank or a shrinkage")
        if self.rank is not None and self.rank < 1:
            raise InputError(f"the rank must be at least 1, not {self.rank}")
        if self.passes < 0 or self.shrink < 0:
            raise InputError("passes and shrinkage cannot be negative")
        if self.patience is not None and (self.patience < 1 or not self.holdout):
            raise InputError("patience must be positive, and needs a holdout")
        if self.refill not in ("gaps", "requested"):
            raise InputError(
                f"refill must be 'gaps' or 'requested', not {self.refill!r}"
            )


@dataclass(frozen=True)
class ErrorMetrics:
    """Error metrics of one estimate on the training cells and on the holdout cells within the matrix bounds."""

    n_cells: int = 0
    sse: float = 0.0
    n_scored: int = 0
    holdout_sse: float = 0.0
    last_column: int = -1

    @property
    def mse(self) -> float | None:
        """The sum of squared errors on observed cells divided by the number of training cells, including zeros."""
        return self.sse / self.n_cells if self.n_cells else None

    @property
    def holdout_mse(self) -> float | None:
        return self.holdout_sse / self.n_scored if self.n_scored else None

    @property
    def holdout_rmse(self) -> float | None:
        return self.holdout_mse**0.5 if self.n_scored else None


class Fit:
    """Tracks the progress and result of fitting one recipe to one matrix.

    passes: number of completed passes; -1 until the initial estimate exists.
    errors: element t holds the metrics of the estimate after t passes. The final estimate is evaluated only
        if the recipe has a holdout.
    seconds: elapsed time from the start of the fit to the end of each decomposition.
    weights: singular values of the final estimate.
    accurate: False if any decomposition of a wide matrix missed the recipe's accuracy target.
    """

    def __init__(
        self, recipe: Recipe, last_column: int, warm: bool = False, name: str = ""
    ):
        self.name = name or "matrix"
        self.recipe = recipe
        self.last_column = last_column
        self.passes = 0 if warm else -1
        self.errors: list[ErrorMetrics] = []
        self.seconds: list[float] = []
        self.weights = np.zeros(0)
        self.accurate = True
        self.build_model: Callable[[], Model] | None = None
        self._shrinkage: float | None = None
        self._stopped = False
        self._started = time.monotonic()

    @property
    def finished(self) -> bool:
        """Whether a stopping criterion has been met. Evaluating the final estimate does not change the result."""
        self._stopped = self._stopped or self._stalled()
        return (
            self._stopped
            or self.passes >= self.recipe.passes
            or self._converged()
            or self._out_of_time()
        )

    def shrinkage(self, sigma: np.ndarray) -> float:
        """Return the amount subtracted from each singular value, which is fixed by the first decomposition."""
        return (
            self.recipe.shrink * sigma.max(initial=0.0)
            if self._shrinkage is None
            else self._shrinkage
        )

    def record_errors(self, metrics: ErrorMetrics) -> None:
        """Record the current estimate's metrics, skipping the all-zero matrix that precedes the initial estimate."""
        self.last_column = metrics.last_column
        if self.passes >= 0:
            self.errors.append(metrics)
            summary = f"mse {metrics.mse}" + (
                f", held-out rmse {metrics.holdout_rmse}" if self.recipe.holdout else ""
            )
            log.info(
                "%s, rank %s, after %d passes: %s",
                self.name,
                self.recipe.rank,
                self.passes,
                summary,
            )

    def record_decomposition(self, sigma: np.ndarray) -> np.ndarray:
        """Advance to the next estimate and return the scale factor of each retained component."""
        self._shrinkage = self.shrinkage(sigma)
        weights = truncate_singular_values(sigma)[: self.recipe.rank] - self._shrinkage
        self.weights = weights[weights > 0]
        self.passes += 1
        self.seconds.append(time.monotonic() - self._started)
        return self.weights / sigma[: len(self.weights)]

    @cached_property
    def model(self) -> Model:
        """The final estimate, with orthonormal factors for the non-empty rows and columns."""
        self.require_accuracy()
        return replace(self.build_model(), last_column=self.last_column)

    def require_accuracy(self) -> None:
        if not (self.accurate or self.recipe.best_effort):
            raise AccuracyError(
                f"the fit of {self.name} missed the accuracy {self.recipe.accuracy}"
            )

    def predict(
        self, requests: DataFrame, on_unknown: OnUnknown = "drop", column: str = "value"
    ) -> DataFrame:
        """Predict each requested cell from the final estimate, including observed cells.

        Empty columns are predicted as 0. Empty rows and columns beyond `last_column` are treated as unknown.
        """
        return self.model.predict_within(
            requests, lit(self.last_column), on_unknown, column
        )

    def _converged(self) -> bool:
        if self.recipe.tolerance is None or self.passes < 1:
            return False
        previous_metrics = self.errors[self.passes - 1]
        return previous_metrics.sse < self.recipe.tolerance * previous_metrics.n_cells

    def _stalled(self) -> bool:
        patience = self.recipe.patience
        losses = [metrics.holdout_sse for metrics in self.errors]
        if patience is None or len(losses) <= patience:
            return False
        return min(losses[-patience:]) >= (1 - MIN_IMPROVEMENT) * min(
            losses[:-patience]
        )

    def _out_of_time(self) -> bool:
        if self.recipe.time_limit is None or not self.seconds:
            return False
        last_pass_seconds = (
            self.seconds[-1] - self.seconds[-2] if len(self.seconds) > 1 else 0.0
        )
        return self.seconds[-1] + last_pass_seconds > self.recipe.time_limit
