"""Clean raw entries and merge change feeds into cells, with at most one finite value per `(i, j)`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, row_number, when

from lacuna.errors import InputError
from lacuna.functions.cells import has_valid_indices, is_finite, is_valid_cell

CHANGES_SCHEMA = "i BIGINT, j BIGINT, update_id BIGINT, deleted BOOLEAN, value DOUBLE, changed_at TIMESTAMP"

# Target number of entries per partition in `repartition_entries`.
TASK_ENTRIES = 2**19


def repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition materialized entries by `(i, j)`, choosing the partition count from the row count.

    A deduplication task holds all its cells in a hash table, and Spark sizes partitions by compressed bytes,
    so one can hold millions of cells. This shuffle replaces the one that deduplication would trigger.
    """
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(parallelism, math.ceil(entries.count() / TASK_ENTRIES)), "i", "j"
    )


def aggregate_cells(
    entries: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute each cell's minimum `value`, entry count (`copies`), `conflict` flag and any `extra_aggs`.

    All of these use partial aggregation before the shuffle, so heavily duplicated cells are cheap.
    """
    return entries.groupBy("i", "j", *by).agg(
        expr("min(value) AS value"),
        expr("count(*) AS copies"),
        expr("min(value) != max(value) AS conflict"),
        *extra_aggs,
    )


def get_consistent_cells(cell_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the aggregated cells that have no conflicting values."""
    return cell_stats.filter("NOT conflict").select(*by, "i", "j", "value")


def clean_cells(
    entries: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Validate and deduplicate cells within each group of the `by` columns.

    Rows with a null, a negative index or a non-finite value are dropped. Exact duplicates are kept once,
    and cells with conflicting values are dropped. With `strict`, any duplicate raises `InputError`.
    """
    cell_stats = aggregate_cells(entries.filter(is_valid_cell()), by)
    duplicate = cell_stats.filter("copies > 1").first() if strict else None
    if duplicate:
        raise InputError(
            f"cell ({duplicate.i}, {duplicate.j}) is listed {duplicate.copies} times"
        )
    return get_consistent_cells(cell_stats, by)


def filter_observed_cells(cells: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Return the cells that a fit treats as observed. By default, explicit zeros count as missing."""
    return cells.filter("value != 0") if zero_is_missing else cells


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order`. Each task keeps one row per key before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order))
    return (
        frame.withColumn("age", row_number().over(window)).filter("age = 1").drop("age")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates. Deletes do not use `value`, so it is set to null for them."""
    is_valid = (
        has_valid_indices()
        & col("changed_at").isNotNull()
        & (col("deleted") | is_finite(col("value")))
    )
    value = when(~col("deleted"), col("value")).alias("value")
    return updates.filter(is_valid).select(
        "i", "j", "update_id", "deleted", value, "changed_at"
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per cell, breaking ties by the highest `update_id`."""
    return latest(changes, ["i", "j"], ["changed_at", "update_id"])


def apply_changes(cells: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to cells. `update_id` identifies the change that set a value, if any."""
    changes = latest_changes.select(
        "i", "j", "update_id", "deleted", col("value").alias("new_value")
    )
    return (
        cells.select("i", "j", "value")
        .join(changes, ["i", "j"], "full")
        .filter("deleted IS NOT TRUE")
        .select("i", "j", coalesce("new_value", "value").alias("value"), "update_id")
    )


def merge_updates(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a change feed into cells. Out-of-order and redelivered updates do not affect the result."""
    return apply_changes(cells, winning_changes(filter_valid_updates(updates)))
