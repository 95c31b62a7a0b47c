"""Matrix multiplication and least squares implemented as joins and aggregations.

All sums use partial aggregation before the shuffle, so very large rows or columns do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count

from lacuna.functions.arrays import map_vectors
from lacuna.functions.linalg import normal_equation_terms, solve_ridge
from lacuna.functions.vectors import scale_vector, build_vector, weighted_sum
from lacuna.operators.joins import skew_join
from lacuna.operators.reshape import to_dense_rows, to_entries


def max_vector_length(rows: DataFrame) -> int:
    """Return the length of the longest `vec`, or 0 if there is none."""
    return rows.select(F.max(array_size("vec"))).first()[0] or 0


def scale_columns(rows: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Multiply dense rows by a diagonal matrix."""
    return rows.withColumn("vec", scale_vector("vec", weights))


def sparse_dense_product(
    cells: DataFrame,
    vectors: DataFrame,
    length: int,
    join_key: str = "j",
    group_key: str = "i",
) -> DataFrame:
    """Join cells to vectors on `join_key` and sum `value * vec` per `group_key`."""
    joined = skew_join(cells, vectors.select(join_key, "vec"), join_key, "left")
    return joined.groupBy(group_key).agg(
        weighted_sum("value", "vec", length).alias("vec")
    )


def multiply(
    matrix: DataFrame, factor: DataFrame, transposed: bool = False
) -> DataFrame:
    """Multiply a matrix, given as cells or dense rows, by a tall-and-skinny factor and return dense rows.

    The factor has one row `(j, vec)` per matrix column; cells with no matching row contribute nothing. If
    `transposed`, it has one row `(component, vec)` per output column, with `vec` indexed by `j`.
    """
    cells = matrix if "value" in matrix.columns else to_entries(matrix)
    if transposed:
        factor_entries = to_entries(
            factor.selectExpr("CAST(component AS BIGINT) AS i", "vec")
        )
        factor = to_dense_rows(
            factor_entries.selectExpr("j AS i", "i AS j", "value")
        ).withColumnRenamed("i", "j")
    return sparse_dense_product(cells, factor, max_vector_length(factor))


def fit_ridge_by_key(
    samples: DataFrame, key: str, penalties: Sequence[float]
) -> DataFrame:
    """Fit a ridge regression per key, minimising sum((value - x . vec)^2) + sum(penalties * x^2).

    Returns the key, its sample count as `n_cells`, and the coefficients x as `vec`. Spark aggregates the
    normal equations; Python only solves the resulting small systems in batches.
    """
    n_features = len(penalties)
    variables = [*(f"vec[{c}]" for c in range(n_features)), "value"]
    sum_exprs = [
        f"sum({variables[a]} * {variables[b]})"
        for a, b in normal_equation_terms(n_features)
    ]
    equations = samples.groupBy(key).agg(
        count("*").alias("n_cells"), build_vector(sum_exprs).alias("vec")
    )
    return map_vectors(
        equations,
        lambda totals: solve_ridge(totals, penalties),
        len(sum_exprs),
        n_features,
    )
