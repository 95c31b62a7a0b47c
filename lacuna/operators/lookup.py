"""Look up requested `(i, j)` positions in a matrix stored as cells or rows."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from lacuna.errors import InputError
from lacuna.functions.cells import has_valid_indices
from lacuna.functions.vectors import get_finite_element
from lacuna.operators.joins import skew_join

OnUnknown = Literal["drop", "null", "error"]


def handle_unknown(
    results: DataFrame, on_unknown: OnUnknown, column: str = "value"
) -> DataFrame:
    """Handle nulls in `column`: 'drop' removes those rows, 'null' keeps them, and 'error' fails the query."""
    if on_unknown == "drop":
        return results.filter(col(column).isNotNull())
    if on_unknown == "null":
        return results
    if on_unknown == "error":
        error_expr = raise_error(
            format_string("no value for the requested cell (%s, %s)", "i", "j")
        )
        return results.filter(when(col(column).isNull(), error_expr).otherwise(True))
    raise InputError(
        f"on_unknown must be 'drop', 'null' or 'error', not {on_unknown!r}"
    )


def lookup_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request that matches a cell, with the cell's `value`. Duplicate requests are preserved."""
    return skew_join(requests, cells, ["i", "j"]).select(*requests.columns, "value")


def lookup_rows(
    rows: DataFrame,
    requests: DataFrame,
    on_unknown: OnUnknown = "error",
    column: str = "value",
) -> DataFrame:
    """Look up element `j` of dense row `i`. Negative indices and missing or non-finite elements are unknown."""
    joined = skew_join(
        requests,
        rows.filter("i >= 0").select("i", "vec"),
        "i",
        "inner" if on_unknown == "drop" else "left",
    )
    results = joined.select(
        *requests.columns, get_finite_element(col("vec"), col("j")).alias(column)
    )
    return handle_unknown(results, on_unknown, column)


def filter_in_bounds_requests(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep requests whose row has cells and whose column index is within the matrix width."""
    within_width = has_valid_indices() & (col("j") <= cells.select(F.max("j")).scalar())
    in_bounds = skew_join(
        requests.filter(within_width), cells.select("i").distinct(), "i", "left_semi"
    )
    return in_bounds.select(*requests.columns)
