"""Individual imputation and scoring steps that take estimates as dense rows `(i, vec)`.

The estimate of a cell is element `j` of row `i`, if that element exists and is finite.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from lacuna.functions.cells import has_valid_indices
from lacuna.functions.vectors import densify, get_finite_element
from lacuna.operators.cleaning import filter_observed_cells
from lacuna.operators.lookup import lookup_rows
from lacuna.operators.reshape import dense_width, to_dense_rows


def fill_gaps(
    cells: DataFrame, estimates: DataFrame, zero_is_missing: bool = True
) -> DataFrame:
    """Return dense rows with missing values imputed from the estimates, falling back to 0.

    Only rows present in both inputs are returned.
    """

    def impute(value: Column, j: Column) -> Column:
        observed = when(value != 0, value) if zero_is_missing else value
        return coalesce(observed, get_finite_element(col("estimate"), j), lit(0.0))

    rows = to_dense_rows(cells, gap=None).join(
        estimates.select("i", col("vec").alias("estimate")), "i"
    )
    return rows.select("i", transform("vec", impute).alias("vec"))


def fill_masked(
    cells: DataFrame, estimates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return dense rows with only the requested cells, observed or not, overwritten by their estimates."""
    valid_requests = (
        requests.filter(has_valid_indices() & (col("j") < dense_width(cells)))
        .select("i", "j")
        .distinct()
    )
    patches = lookup_rows(estimates, valid_requests, "drop").groupBy("i")
    patches = patches.agg(expr("sort_array(collect_list(struct(j, value))) AS patches"))
    patched = zip_with(
        densify(col("patches"), size("vec"), None),
        "vec",
        lambda new, old: coalesce(new, old),
    )
    return (
        to_dense_rows(cells)
        .join(patches, "i", "left")
        .select("i", coalesce(patched, "vec").alias("vec"))
    )


def append_estimates(
    cells: DataFrame, estimates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Append each requested cell that is missing and has an estimate, flagged as `estimated`."""
    missing = (
        requests.filter(has_valid_indices())
        .select("i", "j")
        .distinct()
        .join(cells, ["i", "j"], "left_anti")
    )
    imputed = lookup_rows(estimates, missing, "drop").withColumn("estimated", lit(True))
    return cells.withColumn("estimated", lit(False)).unionByName(imputed)


def compute_residuals(
    cells: DataFrame, estimates: DataFrame, zero_is_missing: bool = True
) -> DataFrame:
    """Compute `value - estimate` for each observed cell that has an estimate."""
    joined = lookup_rows(
        estimates, filter_observed_cells(cells, zero_is_missing), "drop", "estimate"
    )
    return joined.selectExpr("i", "j", "value - estimate AS residual")


def compute_fit_error(
    cells: DataFrame, estimates: DataFrame, zero_is_missing: bool = True
) -> DataFrame:
    """Compute the error used in the convergence check, as one row: `n_entries, n_scored, sse, mse`.

    `sse` is the sum of squared residuals. `mse` divides it by the count of all input cells, scored or not.
    """
    residual = col("value") - col("estimate")
    if zero_is_missing:
        residual = when(col("value") != 0, residual)
    totals = lookup_rows(estimates, cells, "null", "estimate").agg(
        count("*").alias("n_entries"),
        count(residual).alias("n_scored"),
        coalesce(F.sum(residual * residual), lit(0.0)).alias("sse"),
    )
    return totals.withColumn("mse", try_divide("sse", "n_entries"))
