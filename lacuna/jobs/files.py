"""Jobs that process raw text lines from the landing tables `entry_lines` and `request_lines`.

To process text files directly, use `sources.text.read_entries`, `sources.text.read_requests` and
`methods.files.complete_files`, which take paths and run the same code.
"""

from pyspark.sql import DataFrame, SparkSession

from lacuna.functions.cells import is_valid_cell
from lacuna.jobs.inputs import VALID_CELL_SQL
from lacuna.methods import files, tuning
from lacuna.sources import text
from lacuna.sources.storage import resolve_output_path
from lacuna.sources.tables import read_table

_INDICES_SQL = r"""
    CASE WHEN regexp_full_match(parts[1], '\+?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS i,
    CASE WHEN regexp_full_match(parts[2], '\+?[0-9]+') THEN try_cast(parts[2] AS BIGINT) END AS j"""

PARSED_ENTRIES_SQL = rf"""(
    SELECT line_id, data_file, {_INDICES_SQL},
        CASE WHEN regexp_full_match(parts[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(parts[3] AS DOUBLE) END AS value,
        CASE WHEN len(parts) < 3 THEN 'short' WHEN i IS NULL OR j IS NULL THEN 'bad_index'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason
    FROM (SELECT *, string_split(line, ',') AS parts FROM entry_lines)
)"""

PARSED_REQUESTS_SQL = f"""(
    SELECT line_id, data_file, {_INDICES_SQL},
        CASE WHEN len(parts) < 2 THEN 'short' WHEN i IS NULL OR j IS NULL THEN 'bad_index' END AS reason
    FROM (SELECT *, string_split(line, ',') AS parts FROM request_lines)
)"""


def _read_line_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "entry_lines"), read_table(
        spark, tables, "request_lines"
    )


def read_entries(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse `i,j,value` lines. Invalid lines are quarantined, and fail the job in strict mode."""
    parsed_df = text.parse_entries(read_table(spark, tables, "entry_lines"))
    return text.validate_lines(
        parsed_df, resolve_output_path(spark, output, "entry_quarantine"), strict
    )


VALID_ENTRIES_SQL = f"SELECT line_id, data_file, i, j, value FROM {PARSED_ENTRIES_SQL} WHERE reason IS NULL"


def read_requests(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse `i,j` lines, keeping duplicates. Invalid lines are quarantined, and fail the job in strict mode."""
    parsed_df = text.parse_requests(read_table(spark, tables, "request_lines"))
    return text.validate_lines(
        parsed_df, resolve_output_path(spark, output, "request_quarantine"), strict
    )


VALID_REQUESTS_SQL = (
    f"SELECT line_id, data_file, i, j FROM {PARSED_REQUESTS_SQL} WHERE reason IS NULL"
)


def validate_inputs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List every line that would fail in strict mode or get no prediction, and quarantine its raw text."""
    return files.validate_lines(
        *_read_line_tables(spark, tables),
        resolve_output_path(spark, output, "quarantine"),
    ).drop("line")


INVALID_LINES_SQL = f"""
WITH entries AS (
    SELECT line_id, data_file, i, j, coalesce(reason, CASE
        WHEN min(value) OVER cell <> max(value) OVER cell THEN 'conflict'
        WHEN line_id > min(line_id) OVER cell THEN 'repeat' END) AS fault
    FROM {PARSED_ENTRIES_SQL} WINDOW cell AS (PARTITION BY data_file, i, j, reason)
), requests AS (
    SELECT line_id, data_file, coalesce(reason, CASE
        WHEN NOT EXISTS (FROM entries e WHERE e.fault IS NULL AND e.data_file = r.data_file AND e.i = r.i)
            THEN 'unknown_row'
        WHEN j > (SELECT max(j) FROM entries e WHERE e.fault IS NULL AND e.data_file = r.data_file)
            THEN 'beyond_width' END) AS fault
    FROM {PARSED_REQUESTS_SQL} r
)
SELECT 'entries' AS source, line_id, data_file, fault AS reason FROM entries WHERE fault IS NOT NULL
UNION ALL SELECT 'requests', line_id, data_file, fault FROM requests WHERE fault IS NOT NULL"""


def write_predictions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the valid estimates as text, partitioned by submission, and read them back."""
    estimates_df = read_table(spark, tables, "submitted_cells").filter(is_valid_cell())
    path = resolve_output_path(spark, output, "submissions")
    return text.write_predictions(
        estimates_df, path, folder_per="submission_id", single_file=single_file
    )


WRITTEN_ESTIMATES_SQL = (
    f"SELECT submission_id, i, j, value FROM submitted_cells WHERE {VALID_CELL_SQL}"
)


def complete_once(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Predict each data file's requested cells from a single rank-20 decomposition."""
    path = resolve_output_path(spark, output, "complete_once")
    return files.complete_lines(
        *_read_line_tables(spark, tables), path, files.ONCE, strict
    ).answers.drop("line_id")


def complete_requested(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Refit each data file once with its requested gaps filled, and write the answers in request order."""
    path = resolve_output_path(spark, output, "complete_requested")
    return files.complete_lines(
        *_read_line_tables(spark, tables), path, files.REQUESTED, strict
    ).answers


def complete_converged(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the main job: impute each data file's missing cells and refit until convergence or the iteration limit."""
    path = resolve_output_path(spark, output, "complete_converged")
    return files.complete_lines(
        *_read_line_tables(spark, tables), path, files.CONVERGED, strict
    ).answers.drop("line_id")


def convergence_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Report the main job's fit error per iteration for each data file."""
    return files.trace_convergence_by_file(read_table(spark, tables, "entry_lines"))


def tune_file_presets(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate every preset of the main job on every data file, to select by holdout error instead of by name."""
    method = files.CONVERGED
    presets = [(method.recipe.rank, method.recipe.passes), *method.presets.values()]
    return tuning.tune_per_matrix(
        files.parse_clean_cells(read_table(spark, tables, "entry_lines")),
        "data_file",
        presets,
    )
