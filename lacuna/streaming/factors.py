"""Streaming jobs that update model factors as the matrix changes."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from lacuna.functions.arrays import create_local_df, create_vector_df
from lacuna.functions.linalg import compute_top_components, triangle
from lacuna.functions.vectors import zeros
from lacuna.methods.decomposition import PRECISE, direct_width, summarize_rows
from lacuna.operators.algebra import max_vector_length
from lacuna.operators.cleaning import (
    CHANGES_SCHEMA,
    apply_changes,
    clean_cells,
    latest,
    filter_valid_updates,
    winning_changes,
)
from lacuna.operators.joins import size_aware_join
from lacuna.operators.model import Model, fold_in
from lacuna.operators.reshape import to_entries
from lacuna.plans.matrix import Matrix
from lacuna.plans.recipe import Recipe
from lacuna.sources.storage import Location, ScratchTables, durable
from lacuna.sources.tables import CELL_SCHEMA
from lacuna.sources.versions import PartedTable, VersionedTable, Versions
from lacuna.streaming.ingest import CellUpsertJob
from lacuna.streaming.job import StreamJob

ROW_FACTOR_SCHEMA = "i BIGINT, n_cells BIGINT, vec ARRAY<DOUBLE>, batch BIGINT"
COMPONENT_SCHEMA = "component INT, sigma DOUBLE, vec ARRAY<DOUBLE>"

# Target cells per partition and maximum partition count for the matrix change log.
PART_CELLS = 2**16
MAX_PARTITIONS = 2**16

# A row is folded in by a single task only if the model has at most this many columns.
LONGEST_ROW = 2**16


class RowFoldInJob(StreamJob):
    """Recomputes the factors of each updated row by fold-in, keeping the column factors fixed.

    `entries` is the initial matrix. The first batch copies it into a change log that is hash-partitioned
    by row index, so later batches read only the partitions containing their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        entries: DataFrame,
        weights: Sequence[float],
        column_factors: DataFrame,
    ):
        super().__init__(spark, job_dir)
        self._entries = entries
        self._weights = weights
        self._column_factors = column_factors

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return filter_valid_updates(updates).writeStream.foreachBatch(self.process)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        with ScratchTables(self.spark) as scratch:
            latest_changes = scratch.table("batch", winning_changes(changes))
            updated_row_ids = latest_changes.select("i").distinct()
            history = size_aware_join(
                self._cells.read(self._cells.add(latest_changes, batch_id + 1)),
                updated_row_ids,
                "i",
                "left_semi",
            )
            cells = winning_changes(self._gather_rows(history)).filter("NOT deleted")
            fitted_factors = fold_in(cells, self._weights, self._column_factors)
            row_factors = updated_row_ids.join(fitted_factors, "i", "left").fillna(
                0, ["n_cells"]
            )
            output_cols = {
                "vec": coalesce("vec", zeros(len(self._weights))),
                "batch": lit(batch_id).cast("bigint"),
            }
            self._factors.add(row_factors.withColumns(output_cols), batch_id)

    def factors(self) -> DataFrame:
        """Return the latest `i, n_cells, vec` for every row updated so far."""
        return _get_latest_factors(self._factors.read()).drop("batch")

    def _gather_rows(self, history: DataFrame) -> DataFrame:
        """Repartition changes by row, so that deduplication and summing each row's equations share one shuffle.

        If partitioned by cell, every task holding part of a row emits a full partial aggregate, far larger than a
        cell. Filtering to the model's columns bounds the row length. Very wide models skip the repartition.
        """
        if self._n_columns > LONGEST_ROW:
            return history
        return history.join(
            broadcast(self._column_factors.select("j")), "j", "left_semi"
        ).repartition("i")

    @cached_property
    def _n_columns(self) -> int:
        return self._column_factors.count()

    @cached_property
    def _part(self) -> Column:
        """The row partition expression. The partition count is derived from the entry count once, then persisted."""
        layout = VersionedTable(self.spark, f"{self.folder}/layout", "n_parts BIGINT")
        layout.write(
            self._entries.selectExpr(
                f"least(count(*) DIV {PART_CELLS} + 1, {MAX_PARTITIONS}) AS n_parts"
            ),
            0,
        )
        return pmod(xxhash64("i"), layout.read_newest().first()[0])

    @cached_property
    def _cells(self) -> PartedTable:
        """The cell change log, seeded with the initial entries. These have no timestamp, so any update overrides them."""
        table = PartedTable(
            self.spark,
            f"{self.folder}/cells",
            CHANGES_SCHEMA,
            self._part,
            "i",
            winning_changes,
        )
        table.add(clean_cells(self._entries).withColumn("deleted", lit(False)), 0)
        return table

    @cached_property
    def _factors(self) -> PartedTable:
        return PartedTable(
            self.spark,
            f"{self.folder}/factors",
            ROW_FACTOR_SCHEMA,
            self._part,
            "i",
            _get_latest_factors,
        )


class ModelRefresher(CellUpsertJob):
    """Refits a model every `batches_per_refit` batches of updates, warm-starting from the previous version.

    Version n of `models` reflects n batches; version 0 is fitted on `entries` before the stream starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        entries: DataFrame,
        recipe: Recipe,
        refit_passes: int = 3,
        batches_per_refit: int = 1,
    ):
        super().__init__(spark, job_dir)
        self._cells = clean_cells(entries)
        self._recipe = recipe
        self._refit_passes = refit_passes
        self._batches_per_refit = batches_per_refit
        self.models = Versions(spark, f"{job_dir}/models")

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        self.models.publish(0, self._fit_first)
        return super().writer(updates)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        super().process(changes, batch_id)
        if (batch_id + 1) % self._batches_per_refit == 0:
            self.models.publish(batch_id + 1, self._refit)

    def _fit_first(self, model_dir: str) -> None:
        with Matrix(self._cells) as matrix:
            matrix.fit(self._recipe).model.save(model_dir)

    def _refit(self, model_dir: str) -> None:
        previous_model = Model.load(self.spark, self.models.newest())
        with Matrix(
            apply_changes(self._cells, self.changes.read()).drop("update_id"),
            start=previous_model,
        ) as matrix:
            matrix.fit(replace(self._recipe, passes=self._refit_passes)).model.save(
                model_dir
            )


class RunningSvd(StreamJob):
    """Publishes the exact truncated SVD of all dense rows seen so far in a stream with a `vec` column.

    The state between batches is a triangular factor whose size depends on the row length, not the row count.
    Rows too wide for that factor are stored as sparse entries and decomposed together with the factor's rows.
    """

    def __init__(self, spark: SparkSession, job_dir: str, rank: int):
        super().__init__(spark, job_dir)
        self._rank = rank
        self._components = VersionedTable(
            spark, f"{job_dir}/components", COMPONENT_SCHEMA
        )
        self._long_rows = VersionedTable(spark, f"{job_dir}/long_rows", CELL_SCHEMA)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.select("vec").writeStream.foreachBatch(self.process)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        def write_version(version_dir: str) -> None:
            max_direct_width = direct_width(self.spark)
            width = max_vector_length(rows)
            short_rows = rows.filter(size("vec") <= max_direct_width)
            r_factor = summarize_rows(
                short_rows,
                width if width <= max_direct_width else max_vector_length(short_rows),
            )
            if width > max_direct_width:
                # Negative IDs are reserved for the rows of the triangular factor.
                row_id = xxhash64(
                    lit(batch_id), monotonically_increasing_id()
                ).bitwiseAND(2**63 - 1)
                long_rows = durable(
                    rows.filter(size("vec") > max_direct_width).withColumn("i", row_id)
                )
                self._long_rows.write(
                    to_entries(long_rows).filter("value != 0"), batch_id
                )
            if previous_dir := self._components.newest(before=batch_id):
                state = self._state(previous_dir).read_arrays()
                r_factor = triangle(r_factor, state["summary"])
                width = max(width, int(state["width"]))
            if self._long_rows.folders():
                self._decompose_with_long_rows(r_factor, width).write.parquet(
                    version_dir
                )
            else:
                sigma, vectors = compute_top_components(r_factor, self._rank)
                records = zip(range(len(sigma)), sigma.tolist(), vectors.T.tolist())
                create_local_df(self.spark, records, COMPONENT_SCHEMA).coalesce(
                    1
                ).write.parquet(version_dir)
            self._state(version_dir).write_arrays(
                summary=r_factor, width=np.array(width)
            )

        self._components.publish(batch_id, write_version)

    def components(self) -> DataFrame:
        """Return `component, sigma, vec`: descending singular values and sign-normalized right singular vectors."""
        return self._components.read_newest()

    def _decompose_with_long_rows(self, r_factor: np.ndarray, width: int) -> DataFrame:
        r_entries = to_entries(
            create_vector_df(self.spark, "i", ~np.arange(len(r_factor)), r_factor)
        ).filter("value != 0")
        with Matrix(r_entries.union(self._long_rows.read_all())) as matrix:
            model = matrix.fit(Recipe(self._rank, accuracy=PRECISE)).model
            unit_vectors = create_vector_df(
                self.spark, "i", np.arange(model.rank), np.eye(model.rank)
            )
            vectors = Model(
                unit_vectors, (1.0,) * model.rank, model.column_factors, width - 1
            ).reconstruct()
            return durable(
                model.weight_table().join(
                    vectors.selectExpr("INT(i) AS component", "vec"), "component"
                )
            )

    def _state(self, version_dir: str) -> Location:
        return Location(self.spark, f"{version_dir}/_summary.npz")


def _get_latest_factors(rows: DataFrame) -> DataFrame:
    return latest(rows, ["i"], ["batch"])
