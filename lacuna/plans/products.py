"""Matrix product interfaces that the iterative solvers use for wide matrices."""

from abc import ABC, abstractmethod
from typing import Protocol, Self

import numpy as np
from pyspark.sql import DataFrame

from lacuna.functions.hashing import hash_to_uniform
from lacuna.plans.recipe import ErrorMetrics


def init_random_vectors(
    column_ids: np.ndarray, cell_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return a random row per column. The result is deterministic, so all plans share the same initialization."""
    return hash_to_uniform(column_ids, width) * np.sqrt(cell_counts + 1)[:, None]


class Vectors(Protocol):
    """A tall matrix with one row per used column. `shape[1]` is the number of vectors."""

    shape: tuple[int, int]

    def __matmul__(self, small: np.ndarray) -> Self: ...


class NormalProducts(ABC):
    """Operations on a sparse matrix S that are needed to solve a linear system in S'S."""

    @abstractmethod
    def beside(self, *operands: Vectors) -> Vectors:
        """Concatenate the operands horizontally, in order."""

    @abstractmethod
    def keep(self, vectors: Vectors, name: str = "panel") -> tuple[Vectors, np.ndarray]:
        """Materialize the vectors, replacing any stored under `name`, and return them with their Gram matrix."""

    @abstractmethod
    def normal(self, vectors: Vectors) -> Vectors:
        """Return S'S times the vectors."""


class Products(NormalProducts):
    """An imputed matrix that is accessed only through products and never materialized.

    Given the estimate W V', imputing all missing cells gives Z = S + W V', where the sparse S holds the
    residuals of the observed cells (Mazumder, Hastie and Tibshirani, 2010). Imputing only requested
    cells gives Z = S, where S holds the observed values and the estimates of the requested cells.

    n_columns: the number of used columns.
    basis: V, the column vectors of the current estimate.
    """

    n_columns: int
    basis: Vectors

    @abstractmethod
    def random(self, width: int) -> Vectors:
        """Initialize vectors for all columns with `init_random_vectors`."""

    @abstractmethod
    def from_frame(self, df: DataFrame, width: int) -> Vectors:
        """Load vectors from a `j, vec` DataFrame, filling missing columns with zeros."""

    @abstractmethod
    def to_frame(self, vectors: Vectors) -> DataFrame:
        """Convert the vectors to a `j, vec` DataFrame."""

    @abstractmethod
    def signs(self, vectors: Vectors) -> np.ndarray:
        """Return the sign of each vector's largest-magnitude element, breaking ties by lowest column index."""

    @abstractmethod
    def coupling(self) -> tuple[Vectors, np.ndarray]:
        """Return S'W and W'W."""

    @abstractmethod
    def errors(self) -> ErrorMetrics:
        """Return the error metrics of the current estimate."""

    @abstractmethod
    def project(self, basis: Vectors, gains: np.ndarray) -> None:
        """Update the estimate to V = basis and W = Z V diag(gains)."""

    @abstractmethod
    def row_factors(self, weights: np.ndarray) -> DataFrame:
        """Return W divided by the weights as an `i, vec` DataFrame."""
