"""Distributed products with a matrix of any size, shuffling the vectors rather than the cells.

The cells are partitioned into tiles once. In a product, each column block sends a tile only the vectors
of the columns that it references, and receives partial sums for those columns. Nothing is broadcast,
and only rank-sized matrices are collected to the driver. Every step's result is written to
shared storage, so lineage stays one step deep.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lacuna.functions.arrays import group_indices_by_label, to_matrix
from lacuna.functions.hashing import hash_to_buckets
from lacuna.operators.model import Model
from lacuna.plans import parcels, tiles
from lacuna.plans.parcels import MESSAGE_SCHEMA, Inbox, Messages
from lacuna.plans.products import Products, init_random_vectors
from lacuna.plans.recipe import ErrorMetrics, Recipe
from lacuna.plans.routing import regroup_rows
from lacuna.plans.tiles import Tile
from lacuna.session import enable_shuffle_cleanup
from lacuna.sources.storage import ScratchTables

# Takes a block id, its sorted column ids, their vectors, and the positions that each tile needs.
BlockFunction = Callable[[int, np.ndarray, np.ndarray, dict[int, np.ndarray]], Messages]


@dataclass(frozen=True, eq=False)
class VectorSource:
    """Messages of ids and rows that sum to a tall matrix. If `whole`, each is a complete block with its routes."""

    parcels: DataFrame
    whole: bool = False


@dataclass(frozen=True)
class Combination:
    """Column vectors as a lazy sum of sources times small coefficient matrices. Combining them reads no data."""

    terms: dict[VectorSource, np.ndarray]
    shape: tuple[int, int]

    @property
    def is_stored(self) -> bool:
        """Whether the only source is one table of complete blocks, so that no shuffle is needed."""
        return [source.whole for source in self.terms] == [True]

    def __matmul__(self, small: np.ndarray) -> "Combination":
        return Combination(
            {source: coeffs @ small for source, coeffs in self.terms.items()},
            (self.shape[0], small.shape[1]),
        )

    def beside(self, *others: "Combination") -> "Combination":
        """Concatenate these vectors horizontally with `others`, in order."""
        operands = (self, *others)
        offsets = [0, *accumulate(operand.shape[1] for operand in operands)]
        terms = {}
        for operand, start, end in zip(operands, offsets, offsets[1:]):
            for source, coeffs in operand.terms.items():
                terms.setdefault(source, np.zeros((len(coeffs), offsets[-1])))[
                    :, start:end
                ] = coeffs
        return Combination(terms, (self.shape[0], offsets[-1]))


class TiledProducts(Products):
    """Tiled implementation of `Products` that represents column vectors as `Combination`s.

    `column_counts` has `j, n_cells` for each used column. `size` counts the cells, used columns and vectors per panel.
    """

    def __init__(
        self,
        cells: DataFrame,
        column_counts: DataFrame,
        size: tuple[int, int, int],
        recipe: Recipe,
        start: Model | None,
        scratch: ScratchTables,
    ):
        n_cells, self.n_columns, n_vectors = size
        self._recipe = recipe
        self._scratch = scratch
        self._census = column_counts
        self._n_parts = tiles.count_parts(
            n_cells, self.n_columns, cells.sparkSession.sparkContext.defaultParallelism
        )
        self._n_blocks = tiles.count_blocks(self.n_columns, n_vectors, self._n_parts)
        assigned_cells, self._has_cut_rows = tiles.assign_cell_partitions(
            cells, self.n_columns, recipe, self._n_parts, scratch
        )
        with enable_shuffle_cleanup(cells.sparkSession):
            assigned_cells = regroup_rows(assigned_cells, self._n_parts, scratch)
        self._tiles = parcels.partition_and_cache(
            tiles.pack_tiles(assigned_cells, self._n_parts), self._n_parts
        )
        self._state: DataFrame | None = None

        subscriptions = parcels.map_messages(
            self._tiles, partial(tiles.subscribe, self._n_blocks)
        )
        columns = self._to_blocks(
            column_counts.select("j"), lambda batch: np.zeros((len(batch), 0))
        )
        self._routes = parcels.partition_and_cache(
            parcels.deliver(columns, subscriptions, self._n_blocks, _routes),
            self._n_blocks,
        )

        self.basis = Combination({}, (self.n_columns, 0))
        if start:
            coordinates = tiles.pack_coordinates(
                assigned_cells, start.coordinates(), start.rank
            )
            self._adopt(
                self.from_frame(start.column_factors, start.rank),
                Tile.start,
                coordinates,
            )

    def close(self) -> None:
        for df in filter(None, (self._state, self._routes, self._tiles)):
            df.unpersist()

    def random(self, width: int) -> Combination:
        def init_batch(batch: pa.RecordBatch) -> np.ndarray:
            return init_random_vectors(
                batch["j"].to_numpy(), batch["n_cells"].to_numpy(), width
            )

        return self._vectors(
            VectorSource(self._to_blocks(self._census, init_batch)), width
        )

    def from_frame(self, df: DataFrame, width: int) -> Combination:
        matched_df = df.join(self._census, "j", "left_semi")
        return self._vectors(
            VectorSource(
                self._to_blocks(
                    matched_df, lambda batch: to_matrix(batch["vec"], width)
                )
            ),
            width,
        )

    def to_frame(self, vectors: Combination) -> DataFrame:
        blocks, coeffs = self._blocks(vectors)
        return parcels.to_vector_table(
            blocks, "j", lambda block: (block[0], block[1] @ coeffs)
        )

    def beside(self, *operands: Combination) -> Combination:
        return Combination.beside(*operands)

    def keep(
        self, vectors: Combination, name: str = "panel"
    ) -> tuple[Combination, np.ndarray]:
        stored = self._store(vectors, name)
        return stored, self._gram(stored)

    def signs(self, vectors: Combination) -> np.ndarray:
        blocks, coeffs = self._blocks(vectors)
        maxima = self._total(
            blocks,
            partial(_apply_to_whole_block, _find_max_magnitudes, coeffs),
            3 * vectors.shape[1],
            peaks=_merge_max_magnitudes,
        )
        return (
            maxima["peaks"][:, 2].astype(float) if maxima else np.ones(vectors.shape[1])
        )

    def normal(self, vectors: Combination) -> Combination:
        return self._vectors(
            VectorSource(self._on_tiles(Tile.normal, self._mail(vectors))),
            vectors.shape[1],
        )

    def coupling(self) -> tuple[Combination, np.ndarray]:
        rank = self.basis.shape[1]
        totals = self._total(self._state, _compute_coordinate_gram, rank * rank)
        return self._vectors(
            VectorSource(self._on_tiles(Tile.coupling)), rank
        ), totals.get("gram", np.zeros((rank, rank)))

    def errors(self) -> ErrorMetrics:
        if not (
            totals := self._total(
                self._on_tiles(Tile.tally), _emit_named_sums, 5, last=np.maximum
            )
        ):
            return ErrorMetrics()
        n_cells, sse, n_scored, holdout_sse = totals["sums"].tolist()
        return ErrorMetrics(
            int(n_cells), sse, int(n_scored), holdout_sse, int(totals["last"])
        )

    def project(self, basis: Combination, gains: np.ndarray) -> None:
        basis_change = np.zeros((previous_rank := self.basis.shape[1], len(gains)))
        if self._recipe.refill == "gaps" and previous_rank:
            basis_change = self._gram(self.beside(self.basis, basis))[
                :previous_rank, previous_rank:
            ]
        self._adopt(basis, partial(Tile.project, turn=basis_change, gains=gains))

    def row_factors(self, weights: np.ndarray) -> DataFrame:
        def get_owned_factors(state: tuple) -> tuple[np.ndarray, np.ndarray]:
            ids, coordinates, owned, _ = state
            return ids[owned], coordinates[owned] / weights

        return parcels.to_vector_table(self._state, "i", get_owned_factors)

    def _adopt(
        self,
        basis: Combination,
        update_state: Callable[[Tile], Messages],
        *messages: DataFrame,
    ) -> None:
        """Persist V, W and the cell estimates. The cells themselves are not rewritten."""
        self.basis = self._store(basis, "basis")
        state = self._write(
            "state", self._on_tiles(update_state, self._mail(self.basis), *messages)
        )
        if self._state:
            self._state.unpersist()
        self._state = parcels.partition_and_cache(state, self._n_parts)

    def _mail(self, vectors: Combination) -> DataFrame:
        """Build the messages that the tiles need to compute S times the vectors."""
        messages = self._on_blocks(vectors, _scatter_vectors)
        if not self._has_cut_rows:
            return messages
        partial_sums = self._on_tiles(Tile.share_cut_rows, messages)
        return messages.union(
            parcels.deliver(
                self._routes, partial_sums, self._n_blocks, tiles.add_cut_rows
            )
        )

    def _on_tiles(
        self, work: Callable[[Tile], Messages], *messages: DataFrame
    ) -> DataFrame:
        tiles_df = self._tiles
        if self._state and messages:
            joined_df = tiles_df.join(
                self._state.selectExpr("part", "content AS state").hint("merge"), "part"
            )
            tiles_df = joined_df.selectExpr(
                "part", "stack(2, 'tile', content, 'state', state) AS (kind, content)"
            )
        received = reduce(DataFrame.union, messages) if messages else self._state
        process_tile = partial(_apply_to_tile, work, self._recipe, self._n_blocks)
        return parcels.deliver(tiles_df, received, self._n_parts, process_tile)

    def _on_blocks(self, vectors: Combination, work: BlockFunction) -> DataFrame:
        """Run `work` on each block of the vectors, applying all coefficient matrices in the same step."""
        sources = list(vectors.terms)
        coeff_matrices = list(vectors.terms.values())
        if vectors.is_stored:
            return parcels.map_messages(
                sources[0].parcels,
                partial(_apply_to_whole_block, work, *coeff_matrices),
            )
        tagged_dfs = (
            source.parcels.withColumn("kind", lit(str(index)))
            for index, source in enumerate(sources)
        )
        gather = partial(_gather, work, coeff_matrices)
        return parcels.deliver(
            self._routes, reduce(DataFrame.union, tagged_dfs), self._n_blocks, gather
        )

    def _blocks(self, vectors: Combination) -> tuple[DataFrame, np.ndarray]:
        """Return complete blocks and the coefficient matrix that transforms them into the vectors."""
        if not vectors.is_stored:
            return self._on_blocks(vectors, _emit_block), np.eye(vectors.shape[1])
        ((source, coeffs),) = vectors.terms.items()
        return source.parcels, coeffs

    def _to_blocks(
        self, df: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        return df.mapInArrow(partial(address, rows_of, self._n_blocks), MESSAGE_SCHEMA)

    def _store(self, vectors: Combination, name: str) -> Combination:
        stored = self._write(name, self._on_blocks(vectors, _emit_block))
        return self._vectors(VectorSource(stored, whole=True), vectors.shape[1])

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step's result with shuffle cleanup enabled, as its shuffle data is never read again."""
        with enable_shuffle_cleanup(df.sparkSession):
            return self._scratch.table(name, df, **parcels.PLAIN_PARQUET_OPTIONS)

    def _gram(self, vectors: Combination) -> np.ndarray:
        width, (blocks, coeffs) = vectors.shape[1], self._blocks(vectors)
        totals = self._total(
            blocks, partial(_apply_to_whole_block, _compute_gram, coeffs), width**2
        )
        return totals.get("gram", np.zeros((width, width)))

    def _total(
        self,
        df: DataFrame,
        work: Callable[[int, object], Messages],
        size: int,
        **reducers: Callable,
    ) -> dict:
        return parcels.total(df, work, size, self._n_blocks, reducers)

    def _vectors(self, source: VectorSource, width: int) -> Combination:
        return Combination({source: np.eye(width)}, (self.n_columns, width))


def _apply_to_tile(
    work: Callable[[Tile], Messages],
    recipe: Recipe,
    n_blocks: int,
    part: int,
    inbox: Inbox,
) -> Messages:
    return work(Tile(part, inbox, recipe, n_blocks))


def address(
    rows_of: Callable, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield 'columns' messages that route each `j` and its row of `rows_of(batch)` to its block."""
    for batch in batches:
        ids, rows = batch["j"].to_numpy(), rows_of(batch)
        blocks = group_indices_by_label(hash_to_buckets(ids, n_parts))
        yield from parcels.serialize_messages(
            (block, "columns", (ids[indices], rows[indices]))
            for block, indices in blocks
        ).to_batches()


def _routes(part: int, inbox: Inbox) -> Messages:
    ids = np.sort(np.concatenate([column_ids for column_ids, _ in inbox["columns"]]))
    yield part, "routes", (
        ids,
        {
            tile: np.searchsorted(ids, column_ids).astype(np.int32)
            for tile, column_ids in inbox["subscriber"]
        },
    )


def _apply_to_whole_block(
    work: BlockFunction, small: np.ndarray, part: int, block: tuple
) -> Messages:
    ids, rows, routes = block
    return work(part, ids, rows @ small, routes)


def _gather(
    work: BlockFunction, smalls: list[np.ndarray], part: int, inbox: Inbox
) -> Messages:
    ((ids, routes),) = inbox["routes"]
    combined = np.zeros((len(ids), smalls[0].shape[1]))
    for index, coeffs in enumerate(smalls):
        sums = np.zeros((len(ids), len(coeffs)))
        for column_ids, rows, *_ in inbox[str(index)]:
            sums[np.searchsorted(ids, column_ids)] += rows
        combined += sums @ coeffs
    return work(part, ids, combined, routes)


def _emit_block(part: int, *block: object) -> Messages:
    return [(part, "block", block)]


def _emit_named_sums(part: int, sums: dict) -> Messages:
    return ((part, name, value) for name, value in sums.items())


def _scatter_vectors(
    _: int, ids: np.ndarray, rows: np.ndarray, routes: dict[int, np.ndarray]
) -> Messages:
    return (
        (tile, "vectors", (ids[positions], rows[positions]))
        for tile, positions in routes.items()
    )


def _compute_gram(part: int, _: np.ndarray, rows: np.ndarray, __: dict) -> Messages:
    return [(part, "gram", rows.T @ rows)]


def _compute_coordinate_gram(part: int, state: tuple) -> Messages:
    _, coordinates, owned, _ = state
    return [(part, "gram", coordinates[owned].T @ coordinates[owned])]


def _find_max_magnitudes(
    part: int, ids: np.ndarray, rows: np.ndarray, _: dict
) -> Messages:
    """Emit one row per vector: its largest magnitude, the lowest column id with it (negated), and its sign.

    Rows are integers to keep 64-bit ids exact. Reinterpreting a magnitude's bits preserves its sort order.
    """
    magnitudes = np.abs(rows).astype(np.float32)
    max_indices = magnitudes.argmax(axis=0)
    vector_indices = np.arange(rows.shape[1])
    signs = np.where(rows[max_indices, vector_indices] < 0, -1, 1)
    return [
        (
            part,
            "peaks",
            np.column_stack(
                [
                    magnitudes[max_indices, vector_indices].view(np.int32),
                    -ids[max_indices],
                    signs,
                ]
            ),
        )
    ]


def _merge_max_magnitudes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    first_is_greater = np.where(
        first[:, 0] == second[:, 0],
        first[:, 1] > second[:, 1],
        first[:, 0] > second[:, 0],
    )
    return np.where(first_is_greater[:, None], first, second)
