"""Completion of matrices with few columns: one scan per pass, shared by any number of fits.

The right singular vectors of the imputed matrix Z are the eigenvectors of Z'Z, which is summed over
row blocks and whose size depends only on the column count. A row's estimate depends only on its own
cells and on the vectors from previous passes. Tasks therefore replay the last few passes, which is
cheaper than rewriting every row's coordinates after each pass.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from lacuna.functions.arrays import create_local_df
from lacuna.functions.linalg import (
    compute_eigenpairs,
    compute_top_components,
    get_canonical_signs,
    triangle,
    pad_columns,
)
from lacuna.operators.algebra import scale_columns
from lacuna.operators.model import Model
from lacuna.plans.blocks import Block, Roles, RowBlocks, read_tally
from lacuna.plans.partials import KeyedArrays
from lacuna.plans.progress import FitCheckpoint, Refit
from lacuna.plans.recipe import Fit, Recipe
from lacuna.sources.tables import COLUMN_VECTOR_SCHEMA

# Coordinates are stored in the blocks once a scan would have to replay more passes than this.
MAX_REPLAY_STEPS = 12

# Number of elements per dense block, chosen to fit in a CPU core's cache.
MAX_DENSE_ELEMENTS = 2**16

# Maximum total number of elements across the Gram matrices of one scan.
MAX_SCAN_ELEMENTS = 2**22

# A Gram matrix loses precision for components whose eigenvalue is below this fraction of the largest. A fit
# that needs such a component repeats the scan with the more expensive QR factorization and uses it from then on.
PRECISION_LOSS_THRESHOLD = 1e-8


@dataclass(frozen=True)
class ReplayState:
    """The state a task needs to recompute a fit's current estimate from a block's stored coordinates.

    basis: the column vectors corresponding to the stored coordinates.
    steps: the column vectors and shrinkage factors of each later decomposition.
    precise: whether to summarise the imputed rows by their QR factor R instead of their Gram matrix.
    """

    name: str
    matrix: str
    columns: np.ndarray
    recipe: Recipe
    basis: np.ndarray
    steps: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    precise: bool = False

    @property
    def newest_basis(self) -> np.ndarray:
        return self.steps[-1][0] if self.steps else self.basis

    def after_storing(self) -> Self:
        return replace(self, basis=self.newest_basis, steps=())


class DenseBlock:
    """One block in dense form, reused sequentially by fits that assign the same roles to its cells."""

    def __init__(self, block: Block, columns: np.ndarray, recipe: Recipe):
        self.roles = roles = Roles(block, columns, recipe)
        flat_indices = roles.rows * roles.width + roles.positions
        self._known = self._spread(
            flat_indices, np.where(roles.known, block.values, 0.0)
        )
        self._is_known = self._spread(flat_indices, roles.known)
        self._open = (
            1.0 - self._is_known
            if recipe.refill == "gaps"
            else self._spread(flat_indices, ~roles.listed)
        )
        self._scored = flat_indices[roles.scored]
        self._truth = block.values[roles.scored]
        self._scored_columns = roles.positions[roles.scored]
        self._n_listed = np.bincount(roles.positions, roles.listed, roles.width)
        self._n_scored = np.bincount(self._scored_columns, None, roles.width)
        self._estimate, self._misses = np.empty_like(self._known), np.empty_like(
            self._known
        )

    def coordinates(self, replay: ReplayState) -> np.ndarray:
        """Compute the coordinates of a fit's current estimate."""
        coordinates = self.roles.coordinates(replay.name)
        previous_basis = replay.basis
        for basis, shrinkage in replay.steps:
            self._expand(coordinates, previous_basis)
            coordinates = self._refill() @ np.ascontiguousarray(basis * shrinkage)
            previous_basis = basis
        return coordinates

    def sums(self, replay: ReplayState) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix or R factor of the imputed rows, and the current estimate's `Roles.tally`."""
        self._expand(self.coordinates(replay), replay.newest_basis)
        error_stats = self._tally()
        imputed = self._refill()
        return triangle(imputed) if replay.precise else imputed.T @ imputed, error_stats

    def _expand(self, coordinates: np.ndarray, basis: np.ndarray) -> None:
        np.matmul(coordinates, np.ascontiguousarray(basis.T), out=self._estimate)

    def _refill(self) -> np.ndarray:
        """Overwrite the estimate with the imputed rows, in place."""
        self._estimate *= self._open
        self._estimate += self._known
        return self._estimate

    def _tally(self) -> np.ndarray:
        residuals = np.subtract(self._known, self._estimate, out=self._misses)
        residuals *= self._is_known
        holdout_errors = (self._truth - self._estimate.ravel()[self._scored]) ** 2
        holdout_errors = np.bincount(
            self._scored_columns, holdout_errors, self.roles.width
        )
        return np.stack(
            [
                self._n_listed,
                np.einsum("ij,ij->j", residuals, residuals),
                self._n_scored,
                holdout_errors,
            ]
        )

    def _spread(self, flat_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(self.roles.trains), self.roles.width))
        dense.ravel()[flat_indices] = values
        return dense


class NarrowRun:
    """The state of one fit across the shared scans."""

    def __init__(
        self, fit: Fit, replay: ReplayState, progress: FitCheckpoint | None = None
    ):
        self.fit = fit
        self.replay = replay
        self._progress = progress
        for refit in progress.refits() if progress else ():
            self._advance(refit)

    @property
    def needs_scan(self) -> bool:
        needs_scoring = (
            self.fit.recipe.holdout is not None
            and len(self.fit.errors) <= self.fit.passes
        )
        return needs_scoring or not self.fit.finished

    def take(self, totals: dict[str, np.ndarray]) -> None:
        """Process this fit's aggregates from a scan: record the errors, and refit unless it has finished."""
        name = self.replay.name
        columns = self.replay.columns
        errors = read_tally(totals.get(f"tally {name}"), columns)
        if self.fit.finished:
            self.fit.record_errors(errors)
        elif components := self._decompose(
            totals.get(f"summary {name}", np.zeros((len(columns), len(columns))))
        ):
            refit = Refit(errors, *components)
            self._advance(refit)
            if self._progress:
                self._progress.save(self.fit.passes, refit)
        else:
            self.replay = replace(self.replay, precise=True)

    def _decompose(self, summary: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the leading singular values and vectors, or None if the Gram matrix is not precise enough."""
        rank = self.fit.recipe.rank
        if self.replay.precise:
            return compute_top_components(summary, rank)
        eigenvalues, basis = compute_eigenpairs(summary)
        if (
            eigenvalues[:rank] < PRECISION_LOSS_THRESHOLD * eigenvalues.max(initial=0.0)
        ).any():
            return None
        return (
            np.sqrt(eigenvalues[:rank]),
            (basis * get_canonical_signs(basis))[:, :rank],
        )

    def _advance(self, refit: Refit) -> None:
        self.fit.record_errors(refit.errors)
        shrinkage = self.fit.record_decomposition(refit.sigma)
        self.replay = replace(
            self.replay,
            steps=(*self.replay.steps, (refit.basis[:, : len(shrinkage)], shrinkage)),
        )


def fit_narrow(blocks: RowBlocks, runs: Sequence[NarrowRun]) -> None:
    """Run all fits to completion using shared scans."""
    while active_runs := [run for run in runs if run.needs_scan]:
        if any(
            len(run.replay.steps) > MAX_REPLAY_STEPS and not _is_nearly_done(run.fit)
            for run in active_runs
        ):
            blocks.store(
                partial(_replay_coordinates, [run.replay for run in active_runs])
            )
            for run in active_runs:
                run.replay = run.replay.after_storing()
        for group, size in _group_runs_by_scan(active_runs):
            replays = [run.replay for run in group]
            merges = {
                f"summary {replay.name}": triangle
                for replay in replays
                if replay.precise
            }
            totals = blocks.total(partial(_sums, replays), size, merges)
            for run in group:
                run.take(totals)
    for run in runs:
        run.fit.build_model = partial(_model, blocks, run.replay, run.fit.weights)


def build_factor_tables(
    blocks: RowBlocks, replays: Sequence[ReplayState], rank: int
) -> tuple[DataFrame, DataFrame]:
    """Build the coordinates `matrix, i, vec` and bases `matrix, j, vec` for one fit per matrix, padded to `rank`."""
    by_matrix = {replay.matrix: replay for replay in replays}
    coordinates_df = blocks.row_vectors(
        by_matrix, partial(_get_row_coordinates, by_matrix, rank)
    )
    basis_rows = (
        (replay.matrix, j, vec)
        for replay in replays
        for j, vec in zip(
            replay.columns.tolist(), pad_columns(replay.newest_basis, rank).tolist()
        )
    )
    return coordinates_df, create_local_df(
        coordinates_df.sparkSession,
        basis_rows,
        f"matrix STRING, {COLUMN_VECTOR_SCHEMA}",
    )


def _is_nearly_done(fit: Fit) -> bool:
    """Check whether too few passes remain to amortize the cost of storing the coordinates."""
    return fit.recipe.passes - fit.passes <= MAX_REPLAY_STEPS // 2


def _group_runs_by_scan(
    runs: Sequence[NarrowRun],
) -> Iterator[tuple[Sequence[NarrowRun], int]]:
    max_gram_size = max(1, *(len(run.replay.columns) ** 2 for run in runs))
    runs_per_scan = max(1, MAX_SCAN_ELEMENTS // max_gram_size)
    for offset in range(0, len(runs), runs_per_scan):
        group = runs[offset : offset + runs_per_scan]
        yield group, max_gram_size * len(group)


def _iter_dense_blocks(
    replays: Sequence[ReplayState], block: Block
) -> Iterator[tuple[ReplayState, DenseBlock]]:
    """Yield each replay state for the block's matrix with a dense block, shared by fits with the same cell roles."""
    replays_by_roles = defaultdict(list)
    for replay in replays:
        if replay.matrix == block.matrix:
            replays_by_roles[
                replay.recipe.holdout,
                replay.recipe.zero_is_missing,
                replay.recipe.refill,
            ].append(replay)
    for group in replays_by_roles.values():
        dense_block = DenseBlock(block, group[0].columns, group[0].recipe)
        yield from ((replay, dense_block) for replay in group)


def _sums(replays: Sequence[ReplayState], block: Block) -> KeyedArrays:
    for replay, dense_block in _iter_dense_blocks(replays, block):
        yield from zip(
            (f"summary {replay.name}", f"tally {replay.name}"), dense_block.sums(replay)
        )


def _replay_coordinates(
    replays: Sequence[ReplayState], block: Block
) -> dict[str, np.ndarray]:
    return {
        replay.name: dense_block.coordinates(replay)
        for replay, dense_block in _iter_dense_blocks(replays, block)
    }


def _get_row_coordinates(
    replays: Mapping[str, ReplayState], rank: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    replay = replays[block.matrix]
    dense_block = DenseBlock(block, replay.columns, replay.recipe)
    return block.ids[dense_block.roles.trains], pad_columns(
        dense_block.coordinates(replay)[dense_block.roles.trains], rank
    )


def _model(blocks: RowBlocks, replay: ReplayState, weights: np.ndarray) -> Model:
    coordinates_df, basis_df = (
        df.drop("matrix") for df in build_factor_tables(blocks, [replay], len(weights))
    )
    return Model(
        scale_columns(coordinates_df, 1 / weights), tuple(weights.tolist()), basis_df
    )
