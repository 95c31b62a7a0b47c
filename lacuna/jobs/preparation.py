"""Jobs that preprocess a matrix for fitting."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs.inputs import (
    HELD_OUT_SQL,
    NARROW_CELLS_SQL,
    NARROW_GRID_SQL,
    PRIORS_SQL,
    WIDE_CELLS_SQL,
    LATEST_UPDATES_SQL,
    read_narrow_cells,
    wide_cells,
)
from lacuna.operators import cleaning, graph, indexing, reshape, scoring
from lacuna.sources import text
from lacuna.sources.storage import cached, durable, resolve_output_path, write_table
from lacuna.sources.tables import CELL_SCHEMA, read_table
from lacuna.sources.versions import VersionedTable

# Minimum number of observed cells in every row and column for a rank-5 fit.
MIN_CORE_CELLS = 5

MERGED_CELLS_SCHEMA = f"{CELL_SCHEMA}, update_id BIGINT"


def observed_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells that a fit treats as observed: valid, non-conflicting and non-zero."""
    return cleaning.filter_observed_cells(wide_cells(spark, tables))


OBSERVED_CELLS_SQL = f"SELECT i, j, value FROM {WIDE_CELLS_SQL} WHERE value <> 0"


def to_rows(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Group the wide matrix into one sparse vector per row. Duplicate cells fail the job in strict mode."""
    return reshape.to_rows(
        cleaning.clean_cells(read_table(spark, tables, "wide_cells"), strict=strict)
    )


SPARSE_ROWS_SQL = f"""
SELECT i, list(j ORDER BY j) AS cols, list(value ORDER BY j) AS vals FROM {WIDE_CELLS_SQL} GROUP BY i"""


def to_dense_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the narrow matrix to one dense vector per row, filling missing cells with zero."""
    return reshape.to_dense_rows(read_narrow_cells(spark, tables))


DENSE_ROWS_SQL = f"SELECT i, list(coalesce(value, 0) ORDER BY j) AS vec FROM {NARROW_GRID_SQL} GROUP BY i"


def to_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Explode dense rows into cells, dropping non-finite elements."""
    return reshape.to_entries(read_table(spark, tables, "prior_rows"))


FLATTENED_ROWS_SQL = f"SELECT i, j, estimate AS value FROM {PRIORS_SQL}"


def request_mask(spark: SparkSession, tables: str) -> DataFrame:
    """List the requested columns of each row."""
    return reshape.build_request_mask(read_table(spark, tables, "wide_requests"))


REQUEST_MASK_SQL = """
SELECT i, list(DISTINCT j ORDER BY j) AS cols FROM wide_requests WHERE i >= 0 AND j >= 0 GROUP BY i"""


def list_gaps(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write a request file that lists every missing cell of the narrow matrix."""
    return text.write_requests(
        reshape.list_gaps(read_narrow_cells(spark, tables)),
        resolve_output_path(spark, output, "gaps"),
    )


MISSING_CELLS_SQL = f"SELECT i, j FROM {NARROW_GRID_SQL} WHERE value IS NULL"


def compact_indices(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map ids to contiguous zero-based indices, and write the mapping tables for restoring the original ids."""
    output_dir = resolve_output_path(spark, output, "index_maps")
    cells_df = durable(wide_cells(spark, tables))
    row_map_df = write_table(
        indexing.build_index_map(cells_df, "i", "row_index"),
        f"{output_dir}/row_map.parquet",
    )
    column_map_df = write_table(
        indexing.build_index_map(cells_df, "j", "col_index"),
        f"{output_dir}/column_map.parquet",
    )
    return indexing.add_dense_indices(cells_df, row_map_df, column_map_df)


COMPACT_INDICES_SQL = f"""
SELECT i, j, dense_rank() OVER (ORDER BY i) - 1 AS row_index, dense_rank() OVER (ORDER BY j) - 1 AS col_index, value
FROM {WIDE_CELLS_SQL}"""


def holdout_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split the wide matrix into training, request and ground-truth files for evaluating any completion method."""
    output_dir = resolve_output_path(spark, output, "holdout")
    with cached(wide_cells(spark, tables)) as cells_df:
        split_df = write_table(
            scoring.holdout_split(cells_df), f"{output_dir}/split.parquet"
        )
    test_df = split_df.filter("part_of = 'test'")
    text.write_predictions(split_df.filter("part_of = 'train'"), f"{output_dir}/data")
    text.write_requests(test_df, f"{output_dir}/requests")
    text.write_predictions(test_df, f"{output_dir}/truth")
    return split_df


HOLDOUT_SPLIT_SQL = f"""
WITH cells AS {WIDE_CELLS_SQL}, train AS (FROM cells WHERE NOT {HELD_OUT_SQL})
SELECT i, j, value, CASE WHEN NOT {HELD_OUT_SQL} THEN 'train'
    WHEN i IN (SELECT i FROM train) AND j IN (SELECT j FROM train) THEN 'test' ELSE 'cold' END AS part_of
FROM cells"""


def merge_cell_updates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the narrow matrix and write a new version of the table at `output`.

    Readers use the latest committed version, so an interrupted merge leaves the previous version intact.
    """
    table = VersionedTable(
        spark, resolve_output_path(spark, output, "merged_cells"), MERGED_CELLS_SCHEMA
    )
    merged_df = cleaning.merge_updates(
        read_narrow_cells(spark, tables), read_table(spark, tables, "cell_updates")
    )
    table.write(merged_df, table.next_number())
    return table.read_newest()


MERGED_CELLS_SQL = f"""
WITH winners AS {LATEST_UPDATES_SQL}
SELECT i, j, value, update_id FROM winners WHERE NOT deleted
UNION ALL SELECT i, j, value, NULL FROM {NARROW_CELLS_SQL} ANTI JOIN winners USING (i, j)"""


def dense_core(spark: SparkSession, tables: str) -> DataFrame:
    """Find the k-core by iteratively dropping rows and columns with too few observed cells for a rank-5 fit."""
    return graph.find_k_core(observed_cells(spark, tables), MIN_CORE_CELLS)
