"""Partitioning of a matrix into tiles of bounded size, and the per-tile operations.

A tile holds complete rows, plus chunks of the few rows that are too long for one tile. It stores only the
columns that it references. Column vectors are stored separately, in blocks hash-partitioned by column.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from lacuna.functions.arrays import group_indices_by_label, to_matrix
from lacuna.functions.hashing import hash_to_buckets
from lacuna.operators.joins import skew_join, size_aware_join
from lacuna.operators.lookup import filter_in_bounds_requests
from lacuna.plans.parcels import MESSAGE_SCHEMA, Inbox, Messages, serialize_messages
from lacuna.plans.recipe import Recipe
from lacuna.sources.storage import ScratchTables

# Size limits for cells per tile and columns per block. The minimum applies when splitting to use idle cores.
MOST_CELLS = 2**20
MIN_TILE_CELLS = 2**16
MOST_COLUMNS = 2**15

# Target number of elements per block of a solver's panel, subject to a minimum number of columns per block.
BLOCK_ELEMENTS = 2**19
MIN_BLOCK_COLUMNS = 2**10

# Rows with more cells than this are split into chunks of about this size.
LONG_ROW = 2**16


def count_parts(n_cells: int, n_columns: int, n_cores: int) -> int:
    """Return the number of tiles, which is also the minimum number of column blocks."""
    return max(
        1,
        *map(
            math.ceil,
            (
                n_cells / MOST_CELLS,
                n_columns / MOST_COLUMNS,
                min(n_cores, n_cells / MIN_TILE_CELLS),
            ),
        ),
    )


def count_blocks(n_columns: int, n_vectors: int, n_parts: int) -> int:
    """Return the number of column blocks for `n_vectors`. Each block is a single value, copied in full on transfer."""
    return max(
        n_parts,
        math.ceil(n_columns / max(MIN_BLOCK_COLUMNS, BLOCK_ELEMENTS // n_vectors)),
    )


def assign_cell_partitions(
    cells: DataFrame,
    n_columns: int,
    recipe: Recipe,
    n_parts: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, bool]:
    """Add role flags, a partition id `part` and a split-row flag `cut`. Also return whether any row was split."""
    cells = _with_roles(cells, recipe)
    if n_columns > LONG_ROW:
        long_rows = scratch.table(
            "long-rows", cells.groupBy("i").count().filter(col("count") > LONG_ROW)
        )
        if not long_rows.isEmpty():
            salt = f"pmod(xxhash64(j), count DIV {LONG_ROW} + 1)"
            partition_cols = {
                "part": expr(f"INT(pmod(xxhash64(i, {salt}), {n_parts}))"),
                "cut": isnotnull("count"),
            }
            return (
                size_aware_join(cells, long_rows, "i", "left")
                .withColumns(partition_cols)
                .drop("count"),
                True,
            )
    return (
        cells.withColumns(
            {"part": expr(f"INT(pmod(xxhash64(i), {n_parts}))"), "cut": lit(False)}
        ),
        False,
    )


def pack_tiles(placed: DataFrame, n_parts: int) -> DataFrame:
    """Serialize each non-empty partition into one 'tile' message."""

    def serialize_tile(cells: pa.Table) -> pa.Table:
        tile = {name: cells[name].to_numpy() for name in ("value", "listed", "known")}
        tile["ids"], first_indices, rows = np.unique(
            cells["i"].to_numpy(), return_index=True, return_inverse=True
        )
        tile["columns"], positions = np.unique(
            cells["j"].to_numpy(), return_inverse=True
        )
        tile |= {"rows": rows.astype(np.int32), "positions": positions.astype(np.int32)}
        tile["cut"] = np.flatnonzero(cells["cut"].to_numpy()[first_indices])
        return serialize_messages([(cells["part"][0].as_py(), "tile", tile)])

    return (
        placed.repartition(n_parts, "part")
        .groupBy("part")
        .applyInArrow(serialize_tile, MESSAGE_SCHEMA)
    )


def pack_coordinates(placed: DataFrame, coordinates: DataFrame, rank: int) -> DataFrame:
    """Build 'start' messages with the ids and vectors of each tile's rows found in an `i, vec` DataFrame."""

    def serialize_rows(rows: pa.Table) -> pa.Table:
        return serialize_messages(
            [
                (
                    rows["part"][0].as_py(),
                    "start",
                    (rows["i"].to_numpy(), to_matrix(rows["vec"], rank)),
                )
            ]
        )

    return (
        skew_join(placed.select("part", "i").distinct(), coordinates, "i")
        .groupBy("part")
        .applyInArrow(serialize_rows, MESSAGE_SCHEMA)
    )


class Tile:
    """One tile and its received messages: its rows of S and W, and the vectors of its columns."""

    def __init__(self, part: int, inbox: Inbox, recipe: Recipe, n_blocks: int):
        (self._cells,) = inbox["tile"]
        self.part = part
        self._inbox = inbox
        self._n_blocks = n_blocks
        self.ids, self.columns = self._cells["ids"], self._cells["columns"]
        self._rows, self._positions = (
            self._cells[name].astype(np.intp) for name in ("rows", "positions")
        )
        initial_state = (
            self.ids,
            np.zeros((len(self.ids), 0)),
            np.ones(len(self.ids), bool),
            0.0,
        )
        ((_, self.coordinates, self.owned, self._estimates),) = inbox["state"] or [
            initial_state
        ]
        if recipe.refill == "gaps":
            self._values = np.where(
                self._cells["known"], self._cells["value"] - self._estimates, 0.0
            )
        else:
            self._values = np.where(
                self._cells["listed"], self._cells["value"], self._estimates
            )

    def share_cut_rows(self) -> Messages:
        """Send this tile's partial sums of S X for split rows to the partitions that aggregate them."""
        if len(split_rows := self._cells["cut"]):
            ids = self.ids[split_rows]
            partial_sums = self._own_product().T[split_rows]
            for part, indices in group_indices_by_label(
                hash_to_buckets(ids, self._n_blocks)
            ):
                yield part, "terms", (self.part, ids[indices], partial_sums[indices])

    def normal(self) -> Messages:
        """Emit this tile's partial sums of S'S X. X is overwritten vector by vector, so S X is never materialized."""
        vectors = self._vectors()
        del self._inbox["vectors"]
        split_row_totals = [
            (np.searchsorted(self.ids, ids), totals)
            for ids, totals, _ in self._inbox["totals"]
        ]
        for index, vector in enumerate(vectors):
            product = np.bincount(self._rows, self._values * vector[self._positions])
            for rows, totals in split_row_totals:
                product[rows] = totals[:, index]
            vector[:] = np.bincount(self._positions, self._values * product[self._rows])
        return self._to_columns(vectors)

    def coupling(self) -> Messages:
        return self._to_columns(
            self._multiply(
                self.coordinates.T, self._rows, self._positions, len(self.columns)
            )
        )

    def tally(self) -> Messages:
        is_training = self._cells["listed"]
        values = self._cells["value"]
        sq_errors = (values - self._estimates) ** 2
        is_holdout = ~is_training & ~np.isnan(values)
        sums = [
            is_training.sum(),
            sq_errors[self._cells["known"]].sum(),
            is_holdout.sum(),
            sq_errors[is_holdout].sum(),
        ]
        last_column = self.columns[self._positions[is_training]].max(initial=-1)
        return [(self.part, "tally", {"sums": np.array(sums), "last": last_column})]

    def start(self) -> Messages:
        """Emit the initial state, with W taken from a warm-start model."""
        vectors = self._vectors()
        coordinates = np.zeros((len(self.ids), len(vectors)))
        for ids, initial_coordinates in self._inbox["start"]:
            coordinates[np.searchsorted(self.ids, ids)] = initial_coordinates
        return self._state(coordinates.T, self._product()[1], vectors)

    def project(self, turn: np.ndarray, gains: np.ndarray) -> Messages:
        """Emit the state with W updated to (S X + W turn) diag(gains), where `turn` is the change of basis."""
        product, owned = self._product()
        return self._state(
            (product + turn.T @ self.coordinates.T) * gains[:, None],
            owned,
            self._vectors(),
        )

    def _state(
        self, components: np.ndarray, owned: np.ndarray, vectors: np.ndarray
    ) -> Messages:
        estimates = np.zeros(len(self._rows))
        for component, vector in zip(components, vectors):
            estimates += component[self._rows] * vector[self._positions]
        return [(self.part, "state", (self.ids, components.T, owned, estimates))]

    def _vectors(self) -> np.ndarray:
        """Assemble X transposed for this tile's columns."""
        messages = self._inbox["vectors"]
        vectors = np.empty((messages[0][1].shape[1], len(self.columns)))
        for ids, rows in messages:
            vectors[:, np.searchsorted(self.columns, ids)] = rows.T
        return vectors

    def _own_product(self) -> np.ndarray:
        return self._multiply(
            self._vectors(), self._positions, self._rows, len(self.ids)
        )

    def _product(self) -> tuple[np.ndarray, np.ndarray]:
        """Return S X transposed and a row ownership mask, which excludes split rows owned by another tile."""
        product = self._own_product()
        owned = np.ones(len(self.ids), bool)
        for ids, totals, is_owner in self._inbox["totals"]:
            positions = np.searchsorted(self.ids, ids)
            product[:, positions], owned[positions] = totals.T, is_owner
        return product, owned

    def _to_columns(self, partial_sums: np.ndarray) -> Messages:
        """Send this tile's transposed partial sums of a product to the blocks that hold its columns."""
        for block, indices in group_indices_by_label(
            hash_to_buckets(self.columns, self._n_blocks)
        ):
            yield block, "terms", (self.columns[indices], partial_sums.T[indices])

    def _multiply(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, length: int
    ) -> np.ndarray:
        products = np.empty((len(vectors), length))
        for product, vector in zip(products, vectors):
            product[:] = np.bincount(targets, self._values * vector[sources])
        return products


def subscribe(n_blocks: int, part: int, tile: dict) -> Messages:
    """Send each block a subscription listing the columns that the tile needs from it."""
    for block, indices in group_indices_by_label(
        hash_to_buckets(tile["columns"], n_blocks)
    ):
        yield block, "subscriber", (part, tile["columns"][indices])


def add_cut_rows(_: int, inbox: Inbox) -> Messages:
    """Aggregate partial sums of split rows and send the totals back. The lowest-numbered sender owns each row."""
    if messages := sorted(inbox["terms"], key=lambda message: message[0]):
        ids = np.unique(np.concatenate([row_ids for _, row_ids, _ in messages]))
        totals = np.zeros((len(ids), messages[0][2].shape[1]))
        has_owner = np.zeros(len(ids), bool)
        for _, row_ids, partial_sums in messages:
            totals[np.searchsorted(ids, row_ids)] += partial_sums
        for tile, row_ids, _ in messages:
            positions = np.searchsorted(ids, row_ids)
            yield tile, "totals", (row_ids, totals[positions], ~has_owner[positions])
            has_owner[positions] = True


def _with_roles(cells: DataFrame, recipe: Recipe) -> DataFrame:
    """Flag training (`listed`) and observed (`known`) cells, and drop other cells outside the training matrix."""
    is_training = col("value").isNotNull()
    if recipe.holdout:
        is_training &= ~recipe.holdout.condition()
    is_observed = (
        is_training & (col("value") != 0) if recipe.zero_is_missing else is_training
    )
    flagged_df = cells.select(
        "i", "j", "value", is_training.alias("listed"), is_observed.alias("known")
    )
    train_df = flagged_df.filter("listed")
    if recipe.holdout is None and recipe.refill == "gaps":
        return train_df
    non_train_df = (
        flagged_df.filter("NOT listed")
        .groupBy("i", "j", "listed", "known")
        .agg(F.max("value").alias("value"))
    )
    return train_df.unionByName(
        filter_in_bounds_requests(
            non_train_df.join(train_df, ["i", "j"], "left_anti"), train_df
        )
    )
