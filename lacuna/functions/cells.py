"""Predicates on cells, which are rows with the columns `i`, `j` and `value`."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when

# A cell's fold is (31 i + 17 j) modulo the number of folds.
ROW_STRIDE = 31
COLUMN_STRIDE = 17


def is_finite(value: Column) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so two comparisons suffice and allow pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def has_valid_indices() -> Column:
    """Return true where `i` and `j` are both non-null and non-negative. Never null, so it is safe to negate."""
    return expr("i IS NOT NULL AND j IS NOT NULL AND i >= 0 AND j >= 0")


def is_valid_cell() -> Column:
    return has_valid_indices() & is_finite(col("value"))


@dataclass(frozen=True)
class Holdout:
    """One fold of the cells, held out from training for evaluation.

    The fold depends only on the indices, so the split is deterministic across runs and task retries.
    Indices are reduced modulo `folds` before multiplication to avoid overflow with 64-bit ids.
    """

    folds: int = 10
    fold: int = 0

    def condition(self) -> Column:
        """Return a predicate that selects the held-out cells."""
        i, j = (pmod(col_name, lit(self.folds)) for col_name in ("i", "j"))
        return (i * ROW_STRIDE + j * COLUMN_STRIDE) % self.folds == self.fold

    def split(self, cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the cells into training and holdout sets."""
        return cells_df.filter(~self.condition()), cells_df.filter(self.condition())

    def mask(
        self,
        i: np.ndarray,
        row_indices: np.ndarray,
        j: np.ndarray,
        col_indices: np.ndarray,
    ) -> np.ndarray:
        """Evaluate `condition` in NumPy for the cells `(i[row_indices], j[col_indices])`."""
        target_remainders = (self.fold - i % self.folds * ROW_STRIDE) % self.folds
        return (
            target_remainders[row_indices]
            == (j % self.folds * COLUMN_STRIDE % self.folds)[col_indices]
        )


DEFAULT_HOLDOUT = Holdout()
