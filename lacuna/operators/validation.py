"""Validation checks that compare parsed lines with the other lines of the same data file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lacuna.operators.cleaning import get_consistent_cells, aggregate_cells
from lacuna.operators.joins import skew_join
from lacuna.sources.text import filter_invalid_lines

CELL_KEY = ("i", "j", "data_file")


def tally_lines(entries: DataFrame) -> DataFrame:
    """Aggregate parsed entry lines by data file and cell, recording each cell's `first_line`.

    Each malformed line forms its own group and keeps its `reason` and `line`, so one pass over
    the text yields both the cells and the lines to quarantine.
    """
    keyed_entries = entries.withColumns(
        {
            "line": expr("if(reason IS NULL, NULL, line)"),
            "own": expr("if(reason IS NULL, NULL, line_id)"),
        }
    )
    extra_aggs = F.min("line_id").alias("first_line"), F.max("value").alias("highest")
    return aggregate_cells(
        keyed_entries, ["data_file", "reason", "line", "own"], *extra_aggs
    ).drop("own")


def get_clean_file_cells(cell_stats: DataFrame) -> DataFrame:
    """Return the valid, non-conflicting cells of each data file."""
    return get_consistent_cells(cell_stats.filter("reason IS NULL"), ["data_file"])


def find_rejected_entries(
    cell_stats: DataFrame, with_repeats: bool = False
) -> DataFrame:
    """Return malformed lines and one row per 'conflict' cell, plus 'repeat' cells if `with_repeats` is set.

    Each such cell includes its first line, its number of `copies`, and its `lowest` and `highest` value.
    """
    reason = "coalesce(reason, if(conflict, 'conflict', 'repeat')) AS reason"
    details = (
        f"if(reason IS NULL, {name}, NULL) AS {name}"
        for name in ("copies", "lowest", "highest")
    )
    rejected = cell_stats.filter(
        col("reason").isNotNull() | expr("copies > 1" if with_repeats else "conflict")
    )
    rejected = rejected.withColumnsRenamed({"first_line": "line_id", "value": "lowest"})
    return rejected.selectExpr(
        "line_id", "data_file", reason, "line", "i", "j", *details
    )


def find_duplicate_cells(cell_stats: DataFrame) -> DataFrame:
    """Return duplicated cells, each with its first line and whether its values conflict."""
    return cell_stats.filter("copies > 1").select(
        *CELL_KEY, "first_line", "copies", "conflict"
    )


def find_entry_errors(entries: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return malformed lines, all lines of conflicting cells ('conflict'), and later duplicates ('repeat')."""
    reason = expr(
        "coalesce(reason, CASE WHEN conflict THEN 'conflict' WHEN line_id > first_line THEN 'repeat' END)"
    )
    return filter_invalid_lines(
        skew_join(entries, duplicates, CELL_KEY, "left").withColumn("reason", reason)
    )


def find_request_errors(requests: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Return malformed lines and out-of-bounds requests ('unknown_row' or 'beyond_width')."""
    cells = get_clean_file_cells(cell_stats)
    rows = cells.select("i", "data_file").distinct().withColumn("has_row", lit(True))
    widths = cells.groupBy("data_file").agg(F.max("j").alias("last_column"))
    reason = expr(
        "coalesce(reason, CASE WHEN has_row IS NULL THEN 'unknown_row' WHEN j > last_column THEN 'beyond_width' END)"
    )
    joined = skew_join(
        requests, rows.join(widths, "data_file"), ["i", "data_file"], "left"
    )
    return filter_invalid_lines(joined.withColumn("reason", reason))


def union_errors_by_source(
    entry_errors: DataFrame, request_errors: DataFrame
) -> DataFrame:
    """Union entry and request errors, adding a `source` column to distinguish them."""
    return entry_errors.select(lit("entries").alias("source"), "*").unionByName(
        request_errors.select(lit("requests").alias("source"), "*"),
        allowMissingColumns=True,
    )
