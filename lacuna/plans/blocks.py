"""Matrix storage as blocks of complete rows, which every pass scans without a shuffle.

A block stores each row's coordinates with its cells, so no pass needs to join a model to the data. It is
transferred from the JVM to Python as one binary value, which costs a copy instead of per-cell conversion.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit

from lacuna.functions.arrays import group_indices_by_label, to_list_array
from lacuna.operators.model import Model
from lacuna.operators.reshape import to_entries
from lacuna.plans.partials import MergeFunctions, KeyedArrays, aggregate_arrays
from lacuna.plans.recipe import ErrorMetrics, Recipe
from lacuna.sources.storage import durable
from lacuna.sources.tables import ROW_VECTOR_SCHEMA

BLOCK_SCHEMA = "matrix STRING, block BINARY"

# Cells per partition: enough to justify the task overhead, few enough to keep retries cheap.
MIN_PARTITION_CELLS = 2**16
MOST_CELLS = 2**24

# A task buffers about this many cells before splitting them into blocks, or fewer if that can fill its blocks.
RUN_CELLS = 2**20

# Block state key for the coordinates of the initial estimate.
START_KEY = "start"


@dataclass(frozen=True)
class Block:
    """A subset of one matrix's rows in compressed sparse form. NaN marks a missing cell requested for imputation.

    ids, lengths: each row's index `i` and cell count.
    positions, values: one entry per cell, grouped by row. A position indexes into the matrix's used columns.
    state: named arrays stored by fits, such as their coordinates with one row per id.
    """

    matrix: str
    ids: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    state: dict[str, np.ndarray]

    def rows(self) -> np.ndarray:
        """Return each cell's row as an index into `ids`."""
        return np.repeat(np.arange(len(self.ids)), self.lengths)

    def to_batch(self) -> pa.RecordBatch:
        payload = pickle.dumps(
            (self.ids, self.lengths, self.positions, self.values, self.state)
        )
        return pa.record_batch({"matrix": [self.matrix], "block": [payload]})

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> Iterator[Self]:
        for matrix, payload in zip(*batch.columns):
            yield cls(matrix.as_py(), *pickle.loads(payload.as_buffer()))


class Roles:
    """The training/holdout split of a block's cells for a recipe.

    listed: mask of cells in the training matrix. known: mask of training cells whose values constrain the fit.
    scored: indices of holdout cells in training rows. trains: mask of rows with at least one training cell.
    """

    def __init__(self, block: Block, columns: np.ndarray, recipe: Recipe):
        self.block = block
        self.width = len(columns)
        self.rows = block.rows()
        self.positions = block.positions.astype(np.intp)
        observed = ~np.isnan(block.values)
        self.listed = observed
        if recipe.holdout:
            self.listed = observed & ~recipe.holdout.mask(
                block.ids, self.rows, columns, self.positions
            )
        self.known = (
            self.listed & (block.values != 0) if recipe.zero_is_missing else self.listed
        )
        self.trains = np.logical_or.reduceat(
            self.listed, np.cumsum(block.lengths) - block.lengths
        )
        self.scored = np.flatnonzero(observed & ~self.listed & self.trains[self.rows])

    def coordinates(self, fit_key: str) -> np.ndarray:
        """Return a fit's stored coordinates, falling back to its initial coordinates."""
        state = self.block.state
        return (
            state[fit_key]
            if fit_key in state
            else state[START_KEY] * self.trains[:, None]
        )

    def tally(self, estimates: np.ndarray) -> np.ndarray:
        """Return per-column error statistics: training cell count, training SSE, holdout cell count, holdout SSE."""
        squared_errors = (self.block.values - estimates) ** 2
        holdout_positions = self.positions[self.scored]
        sums = [
            np.bincount(self.positions, self.listed, self.width),
            np.bincount(
                self.positions, np.where(self.known, squared_errors, 0.0), self.width
            ),
            np.bincount(holdout_positions, None, self.width),
            np.bincount(holdout_positions, squared_errors[self.scored], self.width),
        ]
        return np.stack(sums)


def read_tally(error_stats: np.ndarray | None, columns: np.ndarray) -> ErrorMetrics:
    """Sum the per-column statistics aggregated from all blocks, through the last column with a training cell."""
    if error_stats is None or not error_stats[0].any():
        return ErrorMetrics()
    last_position = np.flatnonzero(error_stats[0])[-1]
    n_cells, sse, n_scored, holdout_sse = (
        error_stats[:, : last_position + 1].sum(axis=1).tolist()
    )
    return ErrorMetrics(
        int(n_cells), sse, int(n_scored), holdout_sse, int(columns[last_position])
    )


class RowBlocks:
    """The cached blocks of one or more matrices."""

    def __init__(
        self,
        cells: DataFrame,
        columns: Mapping[str, np.ndarray],
        n_cells: int,
        block_rows: int,
        start: Model | None = None,
    ):
        """Partition and sort `matrix, i, j, value` cells into blocks of up to `block_rows` rows.

        `columns` maps each matrix to its used columns in ascending order. The caller must have checked the
        column count, which bounds the cells per row, so that no single row can overload a task.
        """
        cores = cells.sparkSession.sparkContext.defaultParallelism
        self.partitions = max(
            1,
            math.ceil(n_cells / MOST_CELLS),
            min(cores, math.ceil(n_cells / MIN_PARTITION_CELLS)),
        )
        cells = cells.filter(col("matrix").isin(*columns))
        if start:
            # Encode coordinate c as the negative column ~c so it is shuffled with its row's cells, avoiding a join.
            (matrix,) = columns
            coordinates_df = to_entries(start.coordinates())
            cells = cells.union(
                coordinates_df.select(lit(matrix), "i", bitwise_not("j"), "value")
            )
        sorted_df = cells.repartition(
            self.partitions, "i", "matrix"
        ).sortWithinPartitions("i")
        pack = partial(
            _pack_blocks, dict(columns), block_rows, start.rank if start else 0
        )
        self.frame = sorted_df.mapInArrow(pack, BLOCK_SCHEMA).persist()

    def close(self) -> None:
        self.frame.unpersist()

    def total(
        self,
        block_fn: Callable[[Block], KeyedArrays],
        size: int,
        merges: MergeFunctions | None = None,
    ) -> dict[str, np.ndarray]:
        """Apply `block_fn` to each block and combine the results with `aggregate_arrays`."""

        def process_batch(batch: pa.RecordBatch) -> KeyedArrays:
            return (
                keyed_array
                for block in Block.from_batch(batch)
                for keyed_array in block_fn(block)
            )

        return aggregate_arrays(
            self.frame, process_batch, size, self.partitions, merges
        )

    def store(
        self,
        block_fn: Callable[[Block], dict[str, np.ndarray]],
        checkpoint: bool = True,
    ) -> None:
        """Upsert named arrays into each block's state.

        If `checkpoint` is False, nothing is written and a lost block is recomputed by rerunning `block_fn`.
        """

        def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in Block.from_batch(batch):
                    block.state.update(block_fn(block))
                    yield block.to_batch()

        updated_df = self.frame.mapInArrow(update_state, BLOCK_SCHEMA)
        updated_df = (durable(updated_df) if checkpoint else updated_df).persist()
        if not checkpoint:
            # Materialize the new cache before unpersisting the one it is derived from.
            updated_df.write.format("noop").mode("append").save()
        self.close()
        self.frame = updated_df

    def row_vectors(
        self, matrices: Iterable[str], block_fn: Callable[[Block], tuple]
    ) -> DataFrame:
        """Build a `matrix, i, vec` DataFrame from the ids and vectors `block_fn` returns for each block of `matrices`."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in Block.from_batch(batch):
                    ids, vectors = block_fn(block)
                    matrix_names = pa.repeat(block.matrix, len(ids))
                    yield pa.record_batch(
                        {
                            "matrix": matrix_names,
                            "i": ids,
                            "vec": to_list_array(vectors),
                        }
                    )

        return self.frame.filter(col("matrix").isin(*matrices)).mapInArrow(
            unpack, f"matrix STRING, {ROW_VECTOR_SCHEMA}"
        )


def _pack_blocks(
    columns: dict[str, np.ndarray],
    block_rows: int,
    start_rank: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _rebatch_on_row_boundaries(
        batches, min(RUN_CELLS, block_rows * sum(map(len, columns.values())))
    ):
        matrix_names = chunk["matrix"].combine_chunks().dictionary_encode()
        cells = [chunk[name].to_numpy() for name in ("i", "j", "value")]
        for code, cell_indices in group_indices_by_label(
            matrix_names.indices.to_numpy()
        ):
            matrix = matrix_names.dictionary[code].as_py()
            _, row_starts = np.unique(cells[0][cell_indices], return_index=True)
            for block_indices in np.split(
                cell_indices, row_starts[block_rows::block_rows]
            ):
                block = _to_block(
                    matrix,
                    columns[matrix],
                    start_rank,
                    *(field[block_indices] for field in cells),
                )
                if len(block.ids):
                    yield block.to_batch()


def _rebatch_on_row_boundaries(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `i` into chunks of about `n_cells` cells without splitting a matrix row."""
    buffer, n_buffered = [], 0
    for batch in batches:
        i = batch["i"].to_numpy()
        last_row_start = int(np.searchsorted(i, i[-1]))
        if n_buffered >= n_cells and last_row_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_row_start)])
            buffer = []
            n_buffered = 0
            batch = batch.slice(last_row_start)
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _to_block(
    matrix: str,
    columns: np.ndarray,
    rank: int,
    i: np.ndarray,
    j: np.ndarray,
    values: np.ndarray,
) -> Block:
    cell_indices = np.flatnonzero(j >= 0)
    coord_indices = np.flatnonzero(j < 0)
    if np.isnan(values).any():
        # A cell that is both observed and requested appears twice. Deduplicate, keeping the non-NaN entry.
        cell_indices = cell_indices[
            np.lexsort(
                (np.isnan(values[cell_indices]), j[cell_indices], i[cell_indices])
            )
        ]
        cell_indices = np.delete(
            cell_indices,
            1
            + np.flatnonzero(
                (np.diff(i[cell_indices]) == 0) & (np.diff(j[cell_indices]) == 0)
            ),
        )
    ids, lengths = np.unique(i[cell_indices], return_counts=True)
    positions = np.searchsorted(columns, j[cell_indices]).astype(
        np.min_scalar_type(len(columns))
    )
    coord_indices = coord_indices[np.isin(i[coord_indices], ids)]
    initial_coords = np.zeros((len(ids), rank))
    initial_coords[np.searchsorted(ids, i[coord_indices]), ~j[coord_indices]] = values[
        coord_indices
    ]
    return Block(
        matrix,
        ids,
        lengths,
        positions,
        values[cell_indices],
        {START_KEY: initial_coords},
    )
