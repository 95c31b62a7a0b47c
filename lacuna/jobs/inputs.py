"""Input readers shared across jobs, and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators.cleaning import clean_cells
from lacuna.sources.tables import read_table


def read_narrow_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Read and clean the cells of the narrow (tall-and-skinny) matrix."""
    return clean_cells(read_table(spark, tables, "known_cells"))


def wide_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Read and clean the cells of the wide sparse matrix, whose row and column ids are non-contiguous."""
    return clean_cells(read_table(spark, tables, "wide_cells"))


def read_narrow_requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cell_requests").select("request_id", "i", "j")


VALID_CELL_SQL = "i >= 0 AND j >= 0 AND isfinite(value)"

HELD_OUT_SQL = "(31 * i::HUGEINT + 17 * j::HUGEINT) % 10 = 0"


def clean_cells_sql(table: str, keys: str = "i, j") -> str:
    return f"""(
    SELECT {keys}, min(value) AS value FROM {table}
    WHERE {VALID_CELL_SQL} GROUP BY {keys} HAVING min(value) = max(value)
)"""


NARROW_CELLS_SQL = clean_cells_sql("known_cells")
WIDE_CELLS_SQL = clean_cells_sql("wide_cells")

# Every (i, j) position of the narrow matrix, with a null value for missing cells.
NARROW_GRID_SQL = f"""(
    WITH cells AS {NARROW_CELLS_SQL}
    SELECT i, j, value
    FROM (SELECT i, unnest(range((SELECT max(j) + 1 FROM cells))) AS j FROM (SELECT DISTINCT i FROM cells))
    LEFT JOIN cells USING (i, j)
)"""

PRIORS_SQL = """(
    SELECT * FROM (SELECT i, generate_subscripts(vec, 1) - 1 AS j, unnest(vec) AS estimate FROM prior_rows)
    WHERE isfinite(estimate)
)"""

MODEL_ESTIMATES_SQL = """(
    SELECT i, j, sum(r.vec[component + 1] * sigma * c.vec[component + 1]) AS estimate
    FROM row_factors r, column_factors c, factor_weights GROUP BY i, j
)"""

LATEST_UPDATES_SQL = """(
    SELECT i, j, update_id, deleted, CASE WHEN NOT deleted THEN value END AS value FROM cell_updates
    WHERE i >= 0 AND j >= 0 AND changed_at IS NOT NULL AND (deleted OR isfinite(value))
    QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY changed_at DESC, update_id DESC) = 1
)"""
