"""Summary statistics for a matrix and its requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    when,
)

from lacuna.functions.cells import has_valid_indices
from lacuna.operators.joins import skew_join


def matrix_shape(cells: DataFrame) -> DataFrame:
    """Return one row with the shape implied by the largest indices and counts of cells and used rows and columns.

    A dimension is null if there are no cells or if it overflows BIGINT.
    """
    return cells.selectExpr(
        "try_add(max(i), 1) AS n_rows",
        "try_add(max(j), 1) AS n_cols",
        "count(*) AS n_entries",
        "count(DISTINCT i) AS used_rows",
        "count(DISTINCT j) AS used_cols",
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute each column's fill rate and summary statistics of its non-zero values."""
    nonzero_value = when(col("value") != 0, col("value"))
    statistics = {
        "mean_value": avg,
        "stddev_value": stddev_pop,
        "min_value": F.min,
        "max_value": F.max,
    }
    column_stats = cells.groupBy("j").agg(
        count("*").alias("n_cells"),
        count_if(col("value") == 0).alias("n_zeros"),
        *(
            statistic(nonzero_value).alias(name)
            for name, statistic in statistics.items()
        ),
    )
    fill_rate = col("n_cells") / cells.select(count_distinct("i")).scalar()
    return column_stats.select(
        "j", "n_cells", "n_zeros", fill_rate.alias("fill"), *statistics
    )


def compute_column_means(cells: DataFrame) -> DataFrame:
    """Compute the `mean` of each non-empty column."""
    return cells.groupBy("j").agg(avg("value").alias("mean"))


def summarize_request_coverage(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Count requests and distinct requested cells by coverage status.

    The statuses, in order of precedence, are 'invalid', 'unknown_row', 'beyond_width', 'empty_column',
    'known_cell' and 'gap'. A fit only gives a useful estimate for 'gap'.
    """
    requested = requests.groupBy("i", "j").agg(count("*").alias("n"))
    requested = requested.join(
        cells.selectExpr("i", "j", "true AS listed"), ["i", "j"], "left"
    )
    for index in ("i", "j"):
        used_indices = (
            cells.select(index).distinct().withColumn(f"used_{index}", lit(True))
        )
        requested = skew_join(requested, used_indices, index, "left")
    status = (
        when(~has_valid_indices(), "invalid")
        .when(col("used_i").isNull(), "unknown_row")
        .when(col("j") > cells.select(F.max("j")).scalar(), "beyond_width")
        .when(col("used_j").isNull(), "empty_column")
        .when(col("listed"), "known_cell")
        .otherwise("gap")
    )
    by_status = requested.withColumn("status", status).groupBy("status")
    return by_status.agg(F.sum("n").alias("n_requests"), count("*").alias("n_distinct"))
