"""Products with a wide matrix whose column vectors are small enough to broadcast.

The rows are cached in blocks and never reshuffled, so each product takes one scan and a sum.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lacuna.functions.arrays import to_list_array, to_matrix
from lacuna.functions.linalg import get_canonical_signs
from lacuna.operators.model import Model
from lacuna.plans.blocks import Block, Roles, RowBlocks, read_tally
from lacuna.plans.partials import KeyedArrays
from lacuna.plans.products import Products, init_random_vectors
from lacuna.plans.recipe import ErrorMetrics, Recipe
from lacuna.sources.tables import COLUMN_VECTOR_SCHEMA

BLOCK_ROWS = 2**16

# Checkpoint on the first state update, then at this interval. A lost block replays the updates since its checkpoint.
STATES_PER_CHECKPOINT = 8

# Block state keys for W and for the estimates of the block's cells.
COORDINATES_KEY = "coordinates"
ESTIMATES_KEY = "estimates"


class SparseRows:
    """Holds one matrix's row blocks, broadcasts column vectors to them and aggregates the results.

    Column vectors are NumPy arrays with one row per used column. The caller must have checked their size.
    A task function receives a block, the column ids and the transposed vectors.
    """

    def __init__(
        self,
        cells: DataFrame,
        matrix: str,
        columns: np.ndarray,
        counts: np.ndarray,
        start: Model | None,
    ):
        self.columns = columns
        self.counts = counts
        self._spark = cells.sparkSession
        self._matrix = matrix
        self._blocks = RowBlocks(
            cells, {matrix: columns}, int(counts.sum()), BLOCK_ROWS, start
        )
        self._shared_columns = self._spark.sparkContext.broadcast(columns)
        self._states = count()

    def close(self) -> None:
        self._blocks.close()

    def total(
        self,
        work: Callable[..., KeyedArrays],
        width: int,
        vectors: np.ndarray | None = None,
    ) -> dict[str, np.ndarray]:
        """Sum the arrays from `work` by key. Keys '0', '1', ... below `width` are stacked into the matrix 'vectors'."""
        with self._task(work, vectors) as block_fn:
            totals = self._blocks.total(block_fn, width * len(self.columns))
        stacked = np.zeros((width, len(self.columns)))
        for index in range(width):
            stacked[index] = totals.pop(str(index), 0.0)
        return {**totals, "vectors": stacked.T}

    def store(
        self, work: Callable[..., dict[str, np.ndarray]], vectors: np.ndarray
    ) -> None:
        """Update the blocks' state. The broadcast is kept alive while it may be needed to recompute a lost block."""
        block_fn = partial(
            _apply_to_block, work, self._shared_columns, self._share(vectors)
        )
        self._blocks.store(
            block_fn, checkpoint=next(self._states) % STATES_PER_CHECKPOINT == 0
        )

    def row_frame(
        self, work: Callable[..., tuple], vectors: np.ndarray | None = None
    ) -> DataFrame:
        """Build an `i, vec` DataFrame from the ids and vectors that `work` returns."""
        broadcast_vectors = None if vectors is None else self._share(vectors)
        block_fn = partial(
            _apply_to_block, work, self._shared_columns, broadcast_vectors
        )
        return self._blocks.row_vectors([self._matrix], block_fn).drop("matrix")

    def column_frame(self, vectors: np.ndarray) -> DataFrame:
        """Build a `j, vec` DataFrame. Tasks slice it from a broadcast to keep the values out of the query plan."""
        to_batches = partial(
            _to_column_vector_batches, self._shared_columns, self._share(vectors)
        )
        indices_df = self._spark.range(
            len(self.columns), numPartitions=1 + len(self.columns) // BLOCK_ROWS
        )
        return indices_df.mapInArrow(to_batches, COLUMN_VECTOR_SCHEMA)

    def collect(self, df: DataFrame, width: int) -> np.ndarray:
        """Collect the used columns' vectors from a `j, vec` DataFrame, filling missing columns with zeros."""
        vectors = np.zeros((len(self.columns), width))
        matched = df.join(self.column_frame(vectors[:, :0]), "j", "left_semi").toArrow()
        vectors[np.searchsorted(self.columns, matched["j"].to_numpy())] = to_matrix(
            matched["vec"], width
        )
        return vectors

    def _share(self, vectors: np.ndarray) -> Broadcast:
        return self._spark.sparkContext.broadcast(np.ascontiguousarray(vectors.T))

    @contextmanager
    def _task(self, work: Callable, vectors: np.ndarray | None) -> Iterator[Callable]:
        """Wrap `work` as a per-block function, broadcasting the vectors for the duration of the job."""
        broadcast_vectors = None if vectors is None else self._share(vectors)
        try:
            yield partial(
                _apply_to_block, work, self._shared_columns, broadcast_vectors
            )
        finally:
            if broadcast_vectors:
                broadcast_vectors.destroy()


class SparsePart:
    """The rows of S and of W that belong to one block."""

    def __init__(self, block: Block, columns: np.ndarray, recipe: Recipe):
        self.roles = roles = Roles(block, columns, recipe)
        self.coordinates = roles.coordinates(COORDINATES_KEY)
        self.estimates = block.state.get(ESTIMATES_KEY, 0.0)
        if recipe.refill == "gaps":
            self._values = np.where(roles.known, block.values - self.estimates, 0.0)
        else:
            self._values = np.where(roles.listed, block.values, self.estimates)

    def times(self, vector: np.ndarray) -> np.ndarray:
        roles = self.roles
        return np.bincount(
            roles.rows, self._values * vector[roles.positions], len(roles.trains)
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        roles = self.roles
        return np.bincount(
            roles.positions, self._values * vector[roles.rows], roles.width
        )


class BroadcastProducts(Products):
    """A `Products` implementation that holds column vectors as NumPy arrays and broadcasts them."""

    def __init__(self, rows: SparseRows, recipe: Recipe, start: Model | None):
        self._rows = rows
        self._recipe = recipe
        self.n_columns = len(rows.columns)
        self.basis = np.zeros((self.n_columns, 0))
        if start:
            self.basis = rows.collect(start.column_factors, start.rank)
            rows.store(self._work(_start), self.basis)

    def random(self, width: int) -> np.ndarray:
        return init_random_vectors(self._rows.columns, self._rows.counts, width)

    def from_frame(self, df: DataFrame, width: int) -> np.ndarray:
        return self._rows.collect(df, width)

    def to_frame(self, vectors: np.ndarray) -> DataFrame:
        return self._rows.column_frame(vectors)

    def beside(self, *parts: np.ndarray) -> np.ndarray:
        return np.hstack(parts)

    def keep(
        self, vectors: np.ndarray, name: str = "panel"
    ) -> tuple[np.ndarray, np.ndarray]:
        return vectors, vectors.T @ vectors

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        return get_canonical_signs(vectors)

    def normal(self, vectors: np.ndarray) -> np.ndarray:
        return self._rows.total(
            self._work(_compute_normal_products), vectors.shape[1], vectors
        )["vectors"]

    def coupling(self) -> tuple[np.ndarray, np.ndarray]:
        totals = self._rows.total(self._work(_compute_coupling), self.basis.shape[1])
        return totals["vectors"], totals["squared"]

    def errors(self) -> ErrorMetrics:
        return read_tally(
            self._rows.total(self._work(_tally), 4)["vectors"].T, self._rows.columns
        )

    def project(self, basis: np.ndarray, gains: np.ndarray) -> None:
        change_of_basis = self.basis.T @ basis * (self._recipe.refill == "gaps")
        self._rows.store(self._work(partial(_project, change_of_basis, gains)), basis)
        self.basis = basis

    def row_factors(self, weights: np.ndarray) -> DataFrame:
        return self._rows.row_frame(self._work(partial(_compute_row_factors, weights)))

    def _work(self, work: Callable) -> Callable:
        return partial(_apply_to_part, work, self._recipe)


def _apply_to_block(
    work: Callable, columns: Broadcast, vectors: Broadcast | None, block: Block
) -> object:
    return (
        work(block, columns.value, vectors.value)
        if vectors
        else work(block, columns.value)
    )


def _apply_to_part(
    work: Callable,
    recipe: Recipe,
    block: Block,
    columns: np.ndarray,
    *vectors: np.ndarray
) -> object:
    return work(SparsePart(block, columns, recipe), *vectors)


def _to_column_vector_batches(
    columns: Broadcast, vectors: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices = batch["id"].to_numpy()
        yield pa.record_batch(
            {
                "j": columns.value[indices],
                "vec": to_list_array(vectors.value.T[indices]),
            }
        )


def _compute_normal_products(part: SparsePart, vectors: np.ndarray) -> KeyedArrays:
    for index, vector in enumerate(vectors):
        yield str(index), part.transposed_times(part.times(vector))


def _compute_coupling(part: SparsePart) -> KeyedArrays:
    yield "squared", part.coordinates.T @ part.coordinates
    for index, vector in enumerate(np.ascontiguousarray(part.coordinates.T)):
        yield str(index), part.transposed_times(vector)


def _tally(part: SparsePart) -> KeyedArrays:
    for index, sums in enumerate(part.roles.tally(part.estimates)):
        yield str(index), sums


def _start(part: SparsePart, basis: np.ndarray) -> dict[str, np.ndarray]:
    return _state(part.roles, part.coordinates.T, basis)


def _project(
    turn: np.ndarray, gains: np.ndarray, part: SparsePart, basis: np.ndarray
) -> dict[str, np.ndarray]:
    components = turn.T @ part.coordinates.T
    for component, vector in zip(components, basis):
        component += part.times(vector)
    return _state(part.roles, components * gains[:, None], basis)


def _state(
    roles: Roles, components: np.ndarray, basis: np.ndarray
) -> dict[str, np.ndarray]:
    estimates = np.zeros(len(roles.rows))
    for component, vector in zip(components, basis):
        estimates += component[roles.rows] * vector[roles.positions]
    return {COORDINATES_KEY: components.T, ESTIMATES_KEY: estimates}


def _compute_row_factors(
    weights: np.ndarray, part: SparsePart
) -> tuple[np.ndarray, np.ndarray]:
    train_mask = part.roles.trains
    return part.roles.block.ids[train_mask], part.coordinates[train_mask] / weights
