"""Schemas and readers for the input tables of the built-in jobs, stored at `<input_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "i BIGINT, j BIGINT, value DOUBLE"
REQUEST_SCHEMA = "i BIGINT, j BIGINT"
LINE_SCHEMA = "line_id BIGINT, data_file STRING, line STRING"
ROW_VECTOR_SCHEMA = "i BIGINT, vec ARRAY<DOUBLE>"
COLUMN_VECTOR_SCHEMA = "j BIGINT, vec ARRAY<DOUBLE>"
WEIGHT_SCHEMA = "component INT, sigma DOUBLE"

SCHEMAS = {
    "entry_lines": LINE_SCHEMA,
    "request_lines": LINE_SCHEMA,
    "known_cells": CELL_SCHEMA,
    "cell_requests": f"request_id BIGINT, {REQUEST_SCHEMA}, asked_at TIMESTAMP",
    "cell_updates": f"update_id BIGINT, {CELL_SCHEMA}, deleted BOOLEAN, changed_at TIMESTAMP",
    "prior_rows": ROW_VECTOR_SCHEMA,
    "submitted_cells": f"submission_id BIGINT, {CELL_SCHEMA}",
    "row_factors": ROW_VECTOR_SCHEMA,
    "column_factors": COLUMN_VECTOR_SCHEMA,
    "factor_weights": WEIGHT_SCHEMA,
    "wide_cells": CELL_SCHEMA,
    "wide_requests": REQUEST_SCHEMA,
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, using its declared schema if there is one to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The braces make the path a glob, so the table can be either a single file or a directory.
    path = f"{input_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
