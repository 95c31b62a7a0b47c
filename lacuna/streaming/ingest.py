"""Streaming ingestion of raw data file lines and cell updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from lacuna.operators.cleaning import (
    CHANGES_SCHEMA,
    filter_valid_updates,
    winning_changes,
)
from lacuna.sources.storage import cached
from lacuna.sources.tables import CELL_SCHEMA
from lacuna.sources.text import filter_invalid_lines, parse_entries, filter_valid_lines
from lacuna.sources.versions import UpsertTable, VersionedTable
from lacuna.streaming.job import StreamJob

ENTRY_SCHEMA = f"line_id BIGINT, data_file STRING, {CELL_SCHEMA}"
ERROR_SCHEMA = "line_id BIGINT, data_file STRING, reason STRING, line STRING"
SHAPE_SCHEMA = (
    "data_file STRING, n_entries BIGINT, n_rejected BIGINT, max_i BIGINT, max_j BIGINT"
)


class EntryIngest(StreamJob):
    """Ingests a stream of `line_id, data_file, line` and tracks the matrix shape of each data file."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._entries = VersionedTable(spark, f"{job_dir}/entries", ENTRY_SCHEMA)
        self._quarantine = VersionedTable(spark, f"{job_dir}/quarantine", ERROR_SCHEMA)
        self._shapes = VersionedTable(spark, f"{job_dir}/shapes", SHAPE_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        parsed = parse_entries(lines).withColumn(
            "line", expr("if(reason IS NULL, NULL, line)")
        )
        return parsed.writeStream.foreachBatch(self.process)

    def process(self, parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            self._entries.write(filter_valid_lines(parsed), batch_id)
            self._quarantine.write(filter_invalid_lines(parsed), batch_id)
            line_stats = parsed.selectExpr(
                "data_file",
                "bigint(reason IS NULL) AS n_entries",
                "bigint(reason IS NOT NULL) AS n_rejected",
                "if(reason IS NULL, i, NULL) AS max_i",
                "if(reason IS NULL, j, NULL) AS max_j",
            )
            agg_exprs = [
                F.sum(name).alias(name) for name in ("n_entries", "n_rejected")
            ]
            agg_exprs += [F.max(name).alias(name) for name in ("max_i", "max_j")]
            shapes = (
                self._shapes.read_newest(before=batch_id)
                .unionByName(line_stats)
                .groupBy("data_file")
                .agg(*agg_exprs)
            )
            self._shapes.write(shapes, batch_id)

    def entries(self) -> DataFrame:
        """Return all valid lines ingested so far as typed entries, including zeros and duplicate cells."""
        return self._entries.read_all()

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their rejection reasons."""
        return self._quarantine.read_all()

    def shapes(self) -> DataFrame:
        """Return the valid and rejected line counts and the maximum valid indices for each data file."""
        return self._shapes.read_newest()


class CellUpsertJob(StreamJob):
    """Upserts a stream of updates, keeping the latest change for each cell.

    Changes are ordered by event time and ID rather than arrival, and deletes are kept as tombstones.
    Late or redelivered changes therefore need no special handling, and the query holds no state in memory.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.changes = UpsertTable(
            spark, f"{job_dir}/changes", CHANGES_SCHEMA, winning_changes
        )

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return filter_valid_updates(updates).writeStream.foreachBatch(self.process)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self.changes.upsert(winning_changes(changes), batch_id)
