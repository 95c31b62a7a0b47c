"""Jobs that read tables as streams, process all available data and return the resulting state.

Rerunning a job with the same `output` processes only new files. To run a job continuously,
call `start` with a trigger interval on its class in `lacuna.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs.files import PARSED_ENTRIES_SQL
from lacuna.jobs.inputs import MODEL_ESTIMATES_SQL, LATEST_UPDATES_SQL
from lacuna.operators.model import Model, load_weights
from lacuna.plans.recipe import Recipe
from lacuna.sources.storage import resolve_output_path
from lacuna.sources.tables import read_table, stream_table
from lacuna.streaming.factors import ModelRefresher, RowFoldInJob, RunningSvd
from lacuna.streaming.ingest import CellUpsertJob, EntryIngest
from lacuna.streaming.monitoring import ErrorMonitor, OutcomeMonitor
from lacuna.streaming.serving import LatestModelServer, RequestServer


def stream_ingest_entries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest lines incrementally, storing the valid entries and updating each matrix's shape."""
    job = EntryIngest(spark, resolve_output_path(spark, output, "ingest"))
    job.catch_up(stream_table(spark, tables, "entry_lines"))
    return job.shapes()


FILE_SHAPES_SQL = f"""
SELECT data_file, count(*) - count(reason) AS n_entries, count(reason) AS n_rejected,
    max(i) FILTER (reason IS NULL) AS max_i, max(j) FILTER (reason IS NULL) AS max_j
FROM {PARSED_ENTRIES_SQL} GROUP BY data_file"""


def stream_upsert_cells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed cell, handling late and redelivered updates."""
    job = CellUpsertJob(spark, resolve_output_path(spark, output, "cell_changes"))
    job.catch_up(stream_table(spark, tables, "cell_updates"))
    return job.changes.read().drop("changed_at")


CHANGED_CELLS_SQL = f"SELECT * FROM {LATEST_UPDATES_SQL}"


def stream_serve_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve each incoming request exactly once from the saved model, with a status explaining any missing estimate."""
    job = RequestServer(
        spark, resolve_output_path(spark, output, "served"), Model.load(spark, tables)
    )
    job.catch_up(stream_table(spark, tables, "cell_requests"))
    return job.answers()


SERVED_ANSWERS_SQL = f"""
SELECT request_id, i, j, status, CASE WHEN status = 'ok' THEN estimate END AS value
FROM (
    SELECT *, CASE WHEN (i >= 0 AND j >= 0) IS NOT TRUE THEN 'invalid'
        WHEN i NOT IN (SELECT i FROM row_factors) THEN 'unknown_row'
        WHEN j NOT IN (SELECT j FROM column_factors) THEN 'unknown_column' ELSE 'ok' END AS status
    FROM cell_requests
) LEFT JOIN {MODEL_ESTIMATES_SQL} USING (i, j)"""


def stream_model_error(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Monitor the saved model's error on new measurements, by day and column, to detect when to refit."""
    job = ErrorMonitor(
        spark,
        resolve_output_path(spark, output, "model_error"),
        Model.load(spark, tables),
    )
    job.catch_up(stream_table(spark, tables, "cell_updates"))
    return job.errors()


DAILY_ERRORS_SQL = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, j, count(*) AS n_scored,
    avg(estimate - value) AS bias, sqrt(avg((estimate - value) ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM cell_updates) JOIN {MODEL_ESTIMATES_SQL} USING (i, j)
WHERE NOT deleted AND changed_at IS NOT NULL AND isfinite(value) AND value <> 0 GROUP BY change_date, j"""


def stream_request_outcomes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate served estimates by joining each request to the first measurement of its cell in the next hour."""
    job = OutcomeMonitor(
        spark, resolve_output_path(spark, output, "outcomes"), Model.load(spark, tables)
    )
    job.catch_up(
        stream_table(spark, tables, "cell_requests"),
        stream_table(spark, tables, "cell_updates"),
    )
    return job.outcomes()


REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, update_id, value AS measured, estimate
FROM cell_requests JOIN cell_updates USING (i, j) JOIN {MODEL_ESTIMATES_SQL} USING (i, j)
WHERE NOT deleted AND isfinite(value) AND epoch_us(changed_at) - epoch_us(asked_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id) = 1"""


def stream_fold_in(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update each row's factors as its cells change, without refitting the whole model."""
    entries_df = read_table(spark, tables, "known_cells")
    column_factors_df = read_table(spark, tables, "column_factors")
    job = RowFoldInJob(
        spark,
        resolve_output_path(spark, output, "folded_rows"),
        entries_df,
        load_weights(spark, tables),
        column_factors_df,
    )
    job.catch_up(stream_table(spark, tables, "cell_updates"))
    return job.factors()


def stream_svd(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top five singular values and their column factors as dense rows arrive."""
    job = RunningSvd(spark, resolve_output_path(spark, output, "running_svd"), rank=5)
    job.catch_up(stream_table(spark, tables, "prior_rows"))
    return job.components()


def stream_refit_and_serve(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refit a rank-10 model as cells change, and serve incoming requests from the latest committed model.

    Refitting and serving are separate streaming queries that can run concurrently. This job processes
    pending updates first, so that pending requests are served from the most recent model.
    """
    output_dir = resolve_output_path(spark, output, "refit_and_serve")
    refresher = ModelRefresher(
        spark,
        f"{output_dir}/refit",
        read_table(spark, tables, "known_cells"),
        Recipe(10, passes=3),
    )
    server = LatestModelServer(spark, f"{output_dir}/serve", refresher.models)
    refresher.catch_up(stream_table(spark, tables, "cell_updates"))
    server.catch_up(stream_table(spark, tables, "cell_requests"))
    return server.answers()
