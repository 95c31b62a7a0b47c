"""Jobs that each run a single matrix completion step, using the external estimates in `prior_rows`."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs.inputs import (
    NARROW_CELLS_SQL,
    NARROW_GRID_SQL,
    PRIORS_SQL,
    WIDE_CELLS_SQL,
    read_narrow_cells,
    read_narrow_requests,
    wide_cells,
)
from lacuna.operators import fill, lookup
from lacuna.sources.tables import read_table


def _read_priors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "prior_rows")


def lookup_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the requested cells in the wide matrix."""
    return lookup.lookup_cells(
        wide_cells(spark, tables), read_table(spark, tables, "wide_requests")
    )


REQUESTED_CELLS_SQL = (
    f"SELECT i, j, value FROM wide_requests JOIN {WIDE_CELLS_SQL} USING (i, j)"
)


def lookup_rows(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Look up the requested cells in dense rows. Unmatched requests return null, or fail the job in strict mode."""
    return lookup.lookup_rows(
        _read_priors(spark, tables),
        read_narrow_requests(spark, tables),
        "error" if strict else "null",
    )


REQUESTED_PRIORS_SQL = f"""
SELECT request_id, i, j, estimate AS value
FROM cell_requests LEFT JOIN (FROM {PRIORS_SQL} WHERE i >= 0) USING (i, j)"""


def append_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Append estimates of the requested missing cells to the known cells, as input for a refit."""
    return fill.append_estimates(
        read_narrow_cells(spark, tables),
        _read_priors(spark, tables),
        read_narrow_requests(spark, tables),
    )


CELLS_AND_ESTIMATES_SQL = f"""
WITH cells AS {NARROW_CELLS_SQL}
SELECT i, j, value, false AS estimated FROM cells
UNION ALL
SELECT i, j, estimate, true FROM {PRIORS_SQL} SEMI JOIN cell_requests USING (i, j) ANTI JOIN cells USING (i, j)
WHERE i >= 0"""


def fill_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Run one imputation step: keep the observed values and fill all other cells with estimates."""
    return fill.fill_gaps(read_narrow_cells(spark, tables), _read_priors(spark, tables))


IMPUTED_ROWS_SQL = f"""
SELECT i, list(coalesce(nullif(value, 0), estimate, 0) ORDER BY j) AS vec
FROM {NARROW_GRID_SQL} LEFT JOIN {PRIORS_SQL} USING (i, j)
WHERE i IN (SELECT i FROM prior_rows) GROUP BY i"""


def fill_masked(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the requested cells with estimates, leaving all other cells unchanged."""
    return fill.fill_masked(
        read_narrow_cells(spark, tables),
        _read_priors(spark, tables),
        read_narrow_requests(spark, tables),
    )


PATCHED_ROWS_SQL = f"""
SELECT i, list(coalesce(estimate, value, 0) ORDER BY j) AS vec
FROM {NARROW_GRID_SQL} LEFT JOIN (FROM {PRIORS_SQL} SEMI JOIN cell_requests USING (i, j)) USING (i, j) GROUP BY i"""


def residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the residual (value minus estimate) of each observed cell."""
    return fill.compute_residuals(
        read_narrow_cells(spark, tables), _read_priors(spark, tables)
    )


RESIDUALS_SQL = f"""
SELECT i, j, value - estimate AS residual FROM {NARROW_CELLS_SQL} JOIN {PRIORS_SQL} USING (i, j) WHERE value <> 0"""


def fit_error(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the estimates' squared error on the observed cells, as used by the stopping criterion."""
    return fill.compute_fit_error(
        read_narrow_cells(spark, tables), _read_priors(spark, tables)
    )


FIT_ERROR_SQL = f"""
SELECT count(*) AS n_entries, count(square) AS n_scored, coalesce(sum(square), 0) AS sse,
    sse / nullif(n_entries, 0) AS mse
FROM (
    SELECT (nullif(value, 0) - estimate) ** 2 AS square FROM {NARROW_CELLS_SQL} LEFT JOIN {PRIORS_SQL} USING (i, j)
)"""
