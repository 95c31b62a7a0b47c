"""Conversions between cells, sparse rows `(i, cols, vals)` and dense rows `(i, vec)`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    posexplode,
    raise_error,
    sort_array,
    when,
)

from lacuna.functions.cells import has_valid_indices, is_finite
from lacuna.functions.vectors import densify

# Full-width row operations are split into ranges of this many columns.
COLUMNS_PER_RANGE = 2**12

# Number of doubles that fit in Spark's 2 GiB limit for a single value.
MAX_ARRAY_LENGTH = 2**31 // 8


def to_rows(cells: DataFrame) -> DataFrame:
    """Build one sparse vector per non-empty row, with `cols` ascending and `vals` in the same order.

    Each row becomes a single value, so it must fit in one task. Model fitting uses cells and has no such limit.
    """
    return _collect_row_pairs(cells).selectExpr(
        "i", "pairs.j AS cols", "pairs.value AS vals"
    )


def dense_width(cells: DataFrame) -> Column:
    """Return `max(j) + 1` as a scalar subquery that fails if a dense row would exceed Spark's size limit."""
    error_message = "dense rows would exceed the 2 GiB of one Spark value; compact the indices or keep rows sparse"
    max_j = F.max("j")
    return cells.select(
        when(max_j >= MAX_ARRAY_LENGTH, raise_error(lit(error_message))).otherwise(
            max_j + 1
        )
    ).scalar()


def explode_column_ranges(rows: DataFrame, width: Column) -> DataFrame:
    """Explode each row into one row per column range, adding the range's `first` column and `length`."""
    ranged = rows.withColumn("width", width).filter("width > 0")
    ranged = ranged.withColumn(
        "first", expr(f"explode(sequence(0L, width - 1L, {COLUMNS_PER_RANGE}L))")
    )
    return ranged.withColumn(
        "length", expr(f"least(width - first, {COLUMNS_PER_RANGE})")
    ).drop("width")


def to_dense_rows(cells: DataFrame, gap: float | None = 0.0) -> DataFrame:
    """Build one full-width vector per non-empty row, filling missing cells with `gap`."""
    rows = _collect_row_pairs(cells).withColumn("width", dense_width(cells))
    return rows.select("i", densify(col("pairs"), col("width"), gap).alias("vec"))


def to_entries(rows: DataFrame) -> DataFrame:
    """Explode dense or sparse rows into one cell per finite element. Zeros are kept."""
    if "vec" in rows.columns:
        elements = posexplode("vec")
    else:
        elements = inline(arrays_zip("cols", "vals"))
    cells = rows.select("i", elements.alias("j", "value")).filter(
        is_finite(col("value"))
    )
    return cells.withColumn("j", col("j").cast("bigint"))


def build_request_mask(requests: DataFrame) -> DataFrame:
    """Collect each row's distinct requested columns, ascending. Duplicates are combined before the shuffle."""
    return (
        requests.filter(has_valid_indices())
        .groupBy("i")
        .agg(sort_array(collect_set("j")).alias("cols"))
    )


def list_gaps(cells: DataFrame, width: int | None = None) -> DataFrame:
    """Return the missing `(i, j)` positions of each non-empty row. `width` defaults to `max(j) + 1`."""
    range_start = expr(f"j - j % {COLUMNS_PER_RANGE} AS first")
    present_columns = cells.groupBy("i", range_start).agg(
        collect_list("j").alias("cols")
    )
    width = cells.select(F.max("j") + 1).scalar() if width is None else lit(width)
    ranges = explode_column_ranges(cells.select("i").distinct(), width)
    gaps = "explode(array_except(sequence(first, first + length - 1), coalesce(cols, array()))) AS j"
    return ranges.join(
        present_columns.hint("merge"), ["i", "first"], "left"
    ).selectExpr("i", gaps)


def _collect_row_pairs(cells: DataFrame) -> DataFrame:
    return cells.groupBy("i").agg(
        expr("sort_array(collect_list(struct(j, value))) AS pairs")
    )
