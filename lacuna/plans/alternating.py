"""Alternating least squares (ALS) on the observed cells.

The terms of a row or column are its model parameters: an offset (bias) followed by latent factors. A
cell's estimate is the sum of both offsets plus the dot product of both factor vectors. With one side
fixed, solving for the other is a ridge regression per index. Each sweep (ALS iteration) refits the rows
in the partitions that hold their cells, so neither the cells nor a table of rows is shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lacuna.functions.arrays import group_indices_by_label, to_matrix
from lacuna.functions.hashing import hash_to_buckets
from lacuna.functions.linalg import normal_equation_terms, solve_ridge
from lacuna.plans import parcels, tiles
from lacuna.plans.blocks import Block
from lacuna.plans.broadcast import SparseRows
from lacuna.plans.krylov import SHIFTED_PANEL_WIDTH, solve_shifted
from lacuna.plans.matrix import CELL_CAST_EXPRS, Matrix, Shape
from lacuna.plans.parcels import MESSAGE_SCHEMA, Inbox, Messages
from lacuna.plans.partials import KeyedArrays
from lacuna.plans.products import NormalProducts, Vectors
from lacuna.plans.recipe import Recipe
from lacuna.plans.routing import (
    ColumnBlock,
    Layout,
    RowTile,
    pack_payloads,
    concat_payloads,
)
from lacuna.plans.tiled import Combination, VectorSource, address
from lacuna.sources.storage import ScratchTables, durable


@dataclass(frozen=True)
class Step:
    """Defines how a sweep interprets its column vectors and updates them from the normal equations."""

    penalties: Sequence[float]

    def values(self, observed: np.ndarray) -> np.ndarray:
        return observed

    def terms(self, vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return vectors

    def result(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the updated vectors. `sums` omits the first of the `normal_equation_terms`, the column's cell count."""
        return solve_ridge(np.column_stack([counts, sums]), self.penalties)


@dataclass(frozen=True)
class OffsetStep(Step):
    """Maps scaled column offsets x to b + S'S x, or to S'S x if `with_values` is False. See `solve_offsets`."""

    with_values: bool = True

    def values(self, observed: np.ndarray) -> np.ndarray:
        return observed if self.with_values else np.zeros(len(observed))

    def terms(self, vectors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return vectors / np.sqrt(counts + self.penalties[0])[:, None]

    def result(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.terms(sums, counts)


class Sweeps(ABC):
    """An ALS execution plan that moves column vectors instead of cells. Vectors behave as in `Products`."""

    @abstractmethod
    def zeros(self, width: int) -> Vectors:
        """Return `width` zero vectors."""

    @abstractmethod
    def beside(self, *parts: Vectors) -> Vectors:
        """Concatenate the vectors of all parts horizontally, in order."""

    @abstractmethod
    def gram(self, vectors: Vectors) -> np.ndarray:
        """Compute the Gram matrix of vectors returned by `store`."""

    @abstractmethod
    def from_frame(self, df: DataFrame, width: int) -> Vectors:
        """Load vectors from a `j, vec` DataFrame of the used columns."""

    @abstractmethod
    def store(self, vectors: Vectors, name: str) -> Vectors:
        """Materialize the vectors for reuse, overwriting any stored under the same name."""

    @abstractmethod
    def sweep(self, step: Step, vectors: Vectors) -> Vectors:
        """Refit the rows to the column terms, then return the step's result for the columns' normal equations."""

    @abstractmethod
    def tables(self, step: Step, vectors: Vectors) -> tuple[DataFrame, DataFrame]:
        """Return materialized DataFrames of the refitted row terms (`i, vec`) and the column terms (`j, vec`)."""


class BroadcastSweeps(Sweeps):
    """Runs a sweep in one scan: each block refits its own rows and adds to the columns' normal equations."""

    def __init__(self, rows: SparseRows):
        self._rows = rows

    def zeros(self, width: int) -> np.ndarray:
        return np.zeros((len(self._rows.columns), width))

    def beside(self, *parts: np.ndarray) -> np.ndarray:
        return np.hstack(parts)

    def gram(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.T @ vectors

    def from_frame(self, df: DataFrame, width: int) -> np.ndarray:
        return self._rows.collect(df, width)

    def store(self, vectors: np.ndarray, name: str) -> np.ndarray:
        return vectors

    def sweep(self, step: Step, vectors: np.ndarray) -> np.ndarray:
        terms = step.terms(vectors, self._rows.counts)
        totals = self._rows.total(
            partial(_compute_column_sums, step), _n_sums(step), terms
        )
        return step.result(totals["vectors"], self._rows.counts)

    def tables(self, step: Step, vectors: np.ndarray) -> tuple[DataFrame, DataFrame]:
        terms = step.terms(vectors, self._rows.counts)
        return durable(
            self._rows.row_frame(partial(_solve_row_terms, step), terms)
        ), durable(self._rows.column_frame(terms))


class TiledSweeps(Sweeps):
    """Scales to any number of columns by sending each tile only the terms of the columns it references.

    For each column, a tile returns partial sums, or one sample per cell if that is smaller. This bounds
    the payload a column receives from each tile, even when the data is heavily skewed.
    """

    def __init__(self, cells: DataFrame, shape: Shape, scratch: ScratchTables):
        cores = cells.sparkSession.sparkContext.defaultParallelism
        self._n_columns = shape.used_columns
        self._scratch = scratch
        self._n_parts = tiles.count_parts(shape.n_cells, self._n_columns, cores)
        assigned_df, self._has_cut_rows = tiles.assign_cell_partitions(
            cells, self._n_columns, Recipe(1), self._n_parts, scratch
        )
        self._layout = Layout.of(assigned_df, self._n_parts)

    def close(self) -> None:
        self._layout.close()

    def zeros(self, width: int) -> Combination:
        return self._vectors(
            self._layout.map_blocks(partial(_init_zero_vectors, width)), width
        )

    def beside(self, *parts: Combination) -> Combination:
        return Combination.beside(*parts)

    def gram(self, vectors: Combination) -> np.ndarray:
        (source,) = vectors.terms
        return parcels.total(
            source.parcels, _compute_gram, vectors.shape[1] ** 2, self._n_parts
        )["gram"]

    def from_frame(self, df: DataFrame, width: int) -> Combination:
        messages_df = df.mapInArrow(
            partial(
                address, lambda batch: to_matrix(batch["vec"], width), self._n_parts
            ),
            MESSAGE_SCHEMA,
        )
        return self._vectors(
            self._layout.on_blocks(messages_df, _sort_vectors_by_id), width
        )

    def store(self, vectors: Combination, name: str) -> Combination:
        (source, coefficients), *others = vectors.terms.items()
        is_identity = not others and np.array_equal(
            coefficients, np.eye(len(coefficients))
        )
        combined_df = (
            source.parcels if is_identity else self._on_blocks(vectors, _emit_vectors)
        )
        return self._vectors(self._scratch.table(name, combined_df), vectors.shape[1])

    def sweep(self, step: Step, vectors: Combination) -> Combination:
        contributions_df = self._layout.on_tiles(
            self._mail(step, vectors), partial(_send_column_contributions, step)
        )
        return self._vectors(
            self._layout.on_blocks(contributions_df, partial(_refit_columns, step)),
            vectors.shape[1],
        )

    def tables(self, step: Step, vectors: Combination) -> tuple[DataFrame, DataFrame]:
        rows_df = self._layout.on_tiles(
            self._mail(step, vectors), partial(_emit_owned_row_terms, step)
        )
        columns_df = self._on_blocks(vectors, partial(_emit_terms_with_ids, step))
        return durable(parcels.to_vector_table(rows_df, "i", tuple)), durable(
            parcels.to_vector_table(columns_df, "j", tuple)
        )

    def _mail(self, step: Step, vectors: Combination) -> DataFrame:
        """Build the messages that tiles need to refit their rows: column terms and any split-row totals."""
        messages_df = self._on_blocks(vectors, partial(_scatter_terms, step))
        if not self._has_cut_rows:
            return messages_df
        partial_sums_df = self._layout.on_tiles(
            messages_df, partial(_send_split_row_equations, step, self._n_parts)
        )
        return messages_df.union(
            self._layout.on_blocks(partial_sums_df, tiles.add_cut_rows)
        )

    def _on_blocks(
        self,
        vectors: Combination,
        work: Callable[[int, ColumnBlock, np.ndarray], Messages],
    ) -> DataFrame:
        tagged_dfs = (
            source.parcels.withColumn("kind", lit(str(index)))
            for index, source in enumerate(vectors.terms)
        )
        combine = partial(_apply_to_combination, work, list(vectors.terms.values()))
        return self._layout.on_blocks(reduce(DataFrame.union, tagged_dfs), combine)

    def _vectors(self, blocks_df: DataFrame, width: int) -> Combination:
        """Wrap a DataFrame with one matrix per block as a `Combination`."""
        return Combination(
            {VectorSource(blocks_df): np.eye(width)}, (self._n_columns, width)
        )


class OffsetProducts(NormalProducts):
    """Matrix-free products with S from `solve_offsets`. Each product is a sweep with the cell values set to zero."""

    def __init__(self, sweeps: Sweeps, step: OffsetStep):
        self._sweeps = sweeps
        self._step = replace(step, with_values=False)

    def beside(self, *parts: Vectors) -> Vectors:
        return self._sweeps.beside(*parts)

    def keep(self, vectors: Vectors, name: str = "panel") -> tuple[Vectors, np.ndarray]:
        stored = self._sweeps.store(vectors, name)
        return stored, self._sweeps.gram(stored)

    def normal(self, vectors: Vectors) -> Vectors:
        return self._sweeps.sweep(self._step, vectors)


def run_als(
    cells: DataFrame,
    initial_terms_df: DataFrame,
    penalties: Sequence[float],
    sweeps: int,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS on cached cells from the given column terms. Return the row (`i, vec`) and column (`j, vec`) terms."""
    step = Step(penalties)
    with _plan_sweeps(cells, len(normal_equation_terms(len(penalties)))) as plan:
        terms = plan.from_frame(initial_terms_df, len(penalties))
        for _ in range(sweeps):
            terms = plan.store(plan.sweep(step, terms), "terms")
        return plan.tables(step, terms)


def solve_offsets(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Solve for the offsets (`i, vec` and `j, vec`) that ALS on cached cells would converge to without factors.

    Given the column offsets, each row's offset is a regularized mean. Substituting it leaves a system
    (I - S'S) x = b in the scaled column offsets alone, where S holds 1 / sqrt(row weight * column
    weight) at each cell, and a weight is the cell count plus the penalty.
    """
    step = OffsetStep([penalty])
    with _plan_sweeps(cells, SHIFTED_PANEL_WIDTH) as plan:
        rhs = plan.store(plan.sweep(step, plan.zeros(1)), "target")
        return plan.tables(
            step, solve_shifted(OffsetProducts(plan, step), rhs, tolerance)
        )


@contextmanager
def _plan_sweeps(cells: DataFrame, n_vectors: int) -> Iterator[Sweeps]:
    """Yield a broadcast plan if `n_vectors` column vectors are small enough to broadcast, otherwise a tiled plan."""
    with Matrix(cells, cache=False) as matrix:
        shape = matrix.shape
        if rows := matrix.sparse_rows(n_vectors):
            yield BroadcastSweeps(rows)
            return
    typed_df = cells.selectExpr(*CELL_CAST_EXPRS)
    with ScratchTables(cells.sparkSession) as scratch, closing(
        TiledSweeps(typed_df, shape, scratch)
    ) as tiled:
        yield tiled


def _n_sums(step: Step) -> int:
    return len(normal_equation_terms(len(step.penalties))) - 1


def _build_samples(values: np.ndarray, fixed_terms: np.ndarray) -> list[np.ndarray]:
    """Return each cell's regression features (factors) followed by its target, given the fixed side's terms per cell."""
    return [*fixed_terms[1:], values - fixed_terms[0]]


def _build_normal_equations(
    keys: np.ndarray, n_keys: int, samples: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the `normal_equation_terms` by key, returning one row per key."""
    variables = [np.ones(len(keys)), *samples]
    pairs = normal_equation_terms(len(samples))
    keys = keys.astype(np.intp, copy=False)
    equations = np.empty((len(pairs), n_keys))
    for sums, (a, b) in zip(equations, pairs):
        sums[:] = np.bincount(keys, variables[a] * variables[b], n_keys)
    return equations.T


def _solve_row_terms(
    step: Step, block: Block, _: np.ndarray, terms: np.ndarray
) -> tuple:
    samples = _build_samples(
        step.values(block.values), terms.take(block.positions, axis=1)
    )
    return block.ids, solve_ridge(
        _build_normal_equations(block.rows(), len(block.ids), samples), step.penalties
    )


def _compute_column_sums(
    step: Step, block: Block, columns: np.ndarray, terms: np.ndarray
) -> KeyedArrays:
    _, row_terms = _solve_row_terms(step, block, columns, terms)
    samples = _build_samples(
        step.values(block.values), np.repeat(row_terms.T, block.lengths, axis=1)
    )
    for index, sums in enumerate(
        _build_normal_equations(block.positions, len(columns), samples).T[1:]
    ):
        yield str(index), sums


def _init_zero_vectors(width: int, part: int, block: ColumnBlock) -> Messages:
    return [(part, "vectors", np.zeros((len(block.ids), width)))]


def _compute_gram(part: int, vectors: np.ndarray) -> Messages:
    return [(part, "gram", vectors.T @ vectors)]


def _sort_vectors_by_id(part: int, inbox: Inbox) -> Messages:
    ids, vectors = map(np.concatenate, zip(*inbox["columns"]))
    return [(part, "vectors", vectors[np.argsort(ids)])]


def _apply_to_combination(
    work: Callable, smalls: list[np.ndarray], part: int, inbox: Inbox
) -> Messages:
    return work(
        part,
        *inbox["block"],
        sum(
            inbox[str(index)][0] @ coefficients
            for index, coefficients in enumerate(smalls)
        ),
    )


def _emit_vectors(part: int, _: ColumnBlock, vectors: np.ndarray) -> Messages:
    return [(part, "vectors", vectors)]


def _emit_terms_with_ids(
    step: Step, part: int, block: ColumnBlock, vectors: np.ndarray
) -> Messages:
    return [(part, "terms", (block.ids, step.terms(vectors, block.counts)))]


def _scatter_terms(
    step: Step, part: int, block: ColumnBlock, vectors: np.ndarray
) -> Messages:
    return block.scatter(part, step.terms(vectors, block.counts))


def _build_row_equations(step: Step, tile: RowTile, inbox: Inbox) -> np.ndarray:
    (terms,) = concat_payloads(inbox["letter"])
    samples = _build_samples(
        step.values(tile.values), np.repeat(terms.T, tile.lengths, axis=1)
    )
    return _build_normal_equations(tile.rows, len(tile.ids), samples)


def _send_split_row_equations(
    step: Step, n_parts: int, part: int, inbox: Inbox
) -> Messages:
    """Send this tile's partial normal equations for split rows to the partitions that aggregate them."""
    (tile,) = inbox["tile"]
    if tile.cut.any():
        ids = tile.ids[tile.cut]
        partial_sums = _build_row_equations(step, tile, inbox)[tile.cut]
        for reducer, indices in group_indices_by_label(hash_to_buckets(ids, n_parts)):
            yield reducer, "terms", (part, ids[indices], partial_sums[indices])


def _refit_rows(
    step: Step, tile: RowTile, inbox: Inbox
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's refitted row terms and an ownership mask that excludes split rows owned by another tile."""
    equations = _build_row_equations(step, tile, inbox)
    owned = np.ones(len(tile.ids), bool)
    for ids, totals, is_owner in inbox["totals"]:
        indices = np.searchsorted(tile.ids, ids)
        equations[indices], owned[indices] = totals, is_owner
    return solve_ridge(equations, step.penalties), owned


def _emit_owned_row_terms(step: Step, part: int, inbox: Inbox) -> Messages:
    (tile,) = inbox["tile"]
    terms, owned = _refit_rows(step, tile, inbox)
    return [(part, "terms", (tile.ids[owned], terms[owned]))]


def _should_preaggregate(step: Step, cell_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the columns whose partial sums take no more space than their raw samples in a tile."""
    return cell_counts * len(step.penalties) >= _n_sums(step)


def _send_column_contributions(step: Step, part: int, inbox: Inbox) -> Messages:
    (tile,) = inbox["tile"]
    terms = np.ascontiguousarray(_refit_rows(step, tile, inbox)[0].T)
    preaggregated = _should_preaggregate(step, tile.lengths)

    def build_column_samples(columns: np.ndarray) -> list[np.ndarray]:
        cell_mask = np.repeat(columns, tile.lengths)
        return _build_samples(
            step.values(tile.values[cell_mask]),
            terms.take(tile.rows[cell_mask], axis=1),
        )

    sums = _build_normal_equations(
        np.repeat(np.arange(preaggregated.sum()), tile.lengths[preaggregated]),
        preaggregated.sum(),
        build_column_samples(preaggregated),
    )
    raw_samples = np.repeat(
        tile.blocks[~preaggregated], tile.lengths[~preaggregated]
    ), np.column_stack(build_column_samples(~preaggregated))
    return pack_payloads(part, (tile.blocks[preaggregated], sums[:, 1:]), raw_samples)


def _refit_columns(step: Step, part: int, inbox: Inbox) -> Messages:
    (block,), (sums, samples) = inbox["block"], concat_payloads(inbox["letter"])
    preaggregated = _should_preaggregate(step, block.lengths)
    column_indices = np.repeat(
        block.places[~preaggregated], block.lengths[~preaggregated]
    )
    totals = _build_normal_equations(
        column_indices, len(block.ids), np.ascontiguousarray(samples.T)
    )[:, 1:]
    for total, partial_sums in zip(totals.T, sums.T):
        total += np.bincount(block.places[preaggregated], partial_sums, len(block.ids))
    return [(part, "vectors", step.result(totals, block.counts))]
