"""Jobs that profile a matrix before fitting."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs.inputs import WIDE_CELLS_SQL, read_narrow_cells, wide_cells
from lacuna.methods import decomposition
from lacuna.operators import graph, profile, similarity
from lacuna.operators.cleaning import (
    clean_cells,
    filter_observed_cells,
    repartition_entries,
)
from lacuna.sources.tables import read_table

# Minimum cosine similarity for two columns to be considered partly redundant.
SIMILARITY_THRESHOLD = 0.3


def matrix_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the wide matrix's shape and count its entries and non-empty rows and columns."""
    return profile.matrix_shape(
        clean_cells(repartition_entries(read_table(spark, tables, "wide_cells")))
    )


MATRIX_SHAPE_SQL = f"""
SELECT try_cast(max(i)::HUGEINT + 1 AS BIGINT) AS n_rows, try_cast(max(j)::HUGEINT + 1 AS BIGINT) AS n_cols,
    count(*) AS n_entries, count(DISTINCT i) AS used_rows, count(DISTINCT j) AS used_cols
FROM {WIDE_CELLS_SQL}"""


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each column's coverage and scale, since dense, high-magnitude columns dominate an uncentered fit."""
    return profile.profile_columns(wide_cells(spark, tables))


COLUMN_PROFILE_SQL = f"""
WITH cells AS (SELECT *, nullif(value, 0) AS known FROM {WIDE_CELLS_SQL})
SELECT j, count(*) AS n_cells, count(*) - count(known) AS n_zeros,
    count(*) / (SELECT count(DISTINCT i) FROM cells) AS fill, avg(known) AS mean_value,
    stddev_pop(known) AS stddev_value, min(known) AS min_value, max(known) AS max_value
FROM cells GROUP BY j"""


def request_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests by status, showing how many can get a useful prediction and why the rest cannot."""
    return profile.summarize_request_coverage(
        wide_cells(spark, tables), read_table(spark, tables, "wide_requests")
    )


REQUEST_COVERAGE_SQL = f"""
WITH cells AS {WIDE_CELLS_SQL}
SELECT CASE WHEN (i >= 0 AND j >= 0) IS NOT TRUE THEN 'invalid'
        WHEN i NOT IN (SELECT i FROM cells) THEN 'unknown_row'
        WHEN j > (SELECT max(j) FROM cells) THEN 'beyond_width'
        WHEN j NOT IN (SELECT j FROM cells) THEN 'empty_column'
        WHEN value IS NOT NULL THEN 'known_cell' ELSE 'gap' END AS status,
    count(*) AS n_requests, count(DISTINCT [i, j]) AS n_distinct
FROM wide_requests LEFT JOIN cells USING (i, j) GROUP BY status"""


def connected_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the row-column graph, since no fit can estimate the cells between them."""
    return graph.find_connected_blocks(filter_observed_cells(wide_cells(spark, tables)))


def rank_spectrum(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of the narrow matrix each additional component explains, to choose candidate ranks."""
    return decomposition.rank_spectrum(read_narrow_cells(spark, tables))


def similar_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Find the column pairs of the wide matrix whose cosine similarity meets the threshold."""
    return similarity.find_similar_columns(
        wide_cells(spark, tables), SIMILARITY_THRESHOLD
    )


SIMILAR_COLUMNS_SQL = f"""
WITH unit AS (
    SELECT i, j, value / sqrt(sum(value * value) OVER (PARTITION BY j)) AS x FROM {WIDE_CELLS_SQL} WHERE value <> 0
)
SELECT a.j AS j_a, b.j AS j_b, sum(a.x * b.x) AS cosine FROM unit a JOIN unit b ON a.i = b.i AND a.j < b.j
GROUP BY j_a, j_b HAVING cosine >= {SIMILARITY_THRESHOLD}"""
