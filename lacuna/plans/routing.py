"""Partitioning of a matrix into row tiles and column blocks that reduces the shuffle between them.

A column's vector is sent to every tile that references the column, so rows that share columns are co-located
in one tile using label propagation (Raghavan, Albert and Kumara, 2007). The layout affects only shuffle
volume, never results. Senders and receivers agree on the payload order, so messages need no ids.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from lacuna.functions.arrays import group_indices_by_label
from lacuna.functions.hashing import hash_to_buckets, mix64
from lacuna.operators.joins import skew_join
from lacuna.plans import parcels
from lacuna.plans.parcels import Inbox, Messages
from lacuna.sources.storage import ScratchTables

# Columns with more cells than this are left unlabelled, as they are a weak signal for clustering rows.
HOT_COLUMN_THRESHOLD = 2**10
NO_LABEL = 0

# Number of rounds in which each column adopts the most frequent label among its rows.
LABEL_PROPAGATION_ROUNDS = 2

# A tile sends any other tile at most this multiple of an even share of its cells, which bounds tile size.
MAX_TILE_LOAD_FACTOR = 2


class RowTile(NamedTuple):
    """A partition of rows, with cells sorted by column block and then by column.

    ids, cut: per row, its index and whether it is split across tiles.
    columns, blocks, lengths: per column, its index, its block and its cell count in this tile.
    rows, values: per cell, the position of its row in `ids` and its value.
    """

    ids: np.ndarray
    cut: np.ndarray
    columns: np.ndarray
    blocks: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    values: np.ndarray


class ColumnBlock(NamedTuple):
    """A partition of columns, with a route from each column to each tile that references it, sorted by tile.

    ids, counts: per column in ascending order, its index and its cell count.
    tiles, places, lengths: per route, its tile, its column's position in `ids` and its cell count in that tile.
    """

    ids: np.ndarray
    counts: np.ndarray
    tiles: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    def scatter(self, part: int, vectors: np.ndarray) -> Messages:
        """Send each tile the vectors of its columns."""
        return pack_payloads(part, (self.tiles, vectors[self.places]))


class Layout:
    """The cached row tiles and column blocks of a matrix."""

    def __init__(self, tiles: DataFrame, n_parts: int):
        self.n_parts, self._tiles = n_parts, tiles
        subscriptions = parcels.map_messages(
            tiles, lambda part, tile: _subscribe_to_columns(part, RowTile(*tile))
        )
        self._blocks = parcels.build_cached_from_messages(
            subscriptions, n_parts, "block", _to_block
        )

    @classmethod
    def of(cls, assigned_cells: DataFrame, n_parts: int) -> Self:
        """Build a layout that co-locates related rows from the output of `tiles.assign_cell_partitions`."""
        initial = cls.as_dealt(assigned_cells, n_parts)
        if n_parts == 1:
            return initial
        try:
            row_messages = initial.on_tiles(
                initial.labels(), partial(_send_rows_to_targets, n_parts)
            )
            return cls(
                parcels.build_cached_from_messages(
                    row_messages, n_parts, "tile", partial(_tile_from_messages, n_parts)
                ),
                n_parts,
            )
        finally:
            initial.close()

    @classmethod
    def as_dealt(cls, assigned_cells: DataFrame, n_parts: int) -> Self:
        """Build a layout that keeps every cell in its assigned partition."""
        cells = assigned_cells.select("part", "i", "j", "value", "cut")
        return cls(
            parcels.build_cached_groups(
                cells, n_parts, "tile", partial(_tile_from_cells, n_parts)
            ),
            n_parts,
        )

    def labels(self) -> DataFrame:
        """Run label propagation and return the messages that carry each tile's column labels."""
        labels = self.map_blocks(_init_labels)
        for _ in range(LABEL_PROPAGATION_ROUNDS):
            labels = self.on_blocks(
                self.on_tiles(labels, _send_label_votes), _count_votes
            )
        return labels

    def close(self) -> None:
        self._blocks.unpersist()
        self._tiles.unpersist()

    def map_blocks(self, work: Callable[[int, ColumnBlock], Messages]) -> DataFrame:
        return parcels.map_messages(
            self._blocks, lambda part, block: work(part, ColumnBlock(*block))
        )

    def on_tiles(
        self, messages: DataFrame, work: Callable[[int, Inbox], Messages]
    ) -> DataFrame:
        return parcels.deliver(
            self._tiles, messages, self.n_parts, partial(_apply_to_cached_part, work)
        )

    def on_blocks(
        self, messages: DataFrame, work: Callable[[int, Inbox], Messages]
    ) -> DataFrame:
        return parcels.deliver(
            self._blocks, messages, self.n_parts, partial(_apply_to_cached_part, work)
        )


def regroup_rows(
    assigned_cells: DataFrame, n_parts: int, scratch: ScratchTables
) -> DataFrame:
    """Reassign each cell from `tiles.assign_cell_partitions` to the `part` that its row has in a `Layout`."""
    if n_parts == 1:
        return assigned_cells
    with closing(
        Layout.as_dealt(assigned_cells.withColumn("value", lit(True)), n_parts)
    ) as layout:
        messages = scratch.table(
            "homes",
            layout.on_tiles(layout.labels(), partial(_emit_reassigned_rows, n_parts)),
        )
    reassignments = messages.mapInArrow(_to_reassignment_batches, "i BIGINT, home INT")
    return (
        skew_join(assigned_cells, reassignments, "i", "left")
        .withColumn("part", coalesce("home", "part"))
        .drop("home")
    )


def pack_payloads(sender: int, *payloads: tuple[np.ndarray, np.ndarray]) -> Messages:
    """Build one 'letter' message per receiver. A payload pairs sorted receiver ids with an array of one row each."""
    receivers = np.unique(np.concatenate([targets for targets, _ in payloads]))
    splits = [
        np.split(rows, np.searchsorted(targets, receivers[1:]))
        for targets, rows in payloads
    ]
    return (
        (receiver, "letter", (sender, *chunks))
        for receiver, *chunks in zip(receivers.tolist(), *splits)
    )


def concat_payloads(received: list[tuple]) -> list[np.ndarray]:
    """Concatenate each payload across the received messages, ordered by sender."""
    _, *payloads = zip(*sorted(received, key=lambda message: message[0]))
    return [np.concatenate(payload) for payload in payloads]


def _apply_to_cached_part(
    work: Callable[[int, Inbox], Messages], part: int, inbox: Inbox
) -> Messages:
    """Convert the tile or block, which is serialized as a plain tuple, to its named tuple and call `work`."""
    inbox["tile"] = [RowTile(*fields) for fields in inbox["tile"]]
    inbox["block"] = [ColumnBlock(*fields) for fields in inbox["block"]]
    return work(part, inbox)


def _tile_from_cells(n_parts: int, *cells: pa.Array) -> tuple:
    return _to_tile(n_parts, *(field.to_numpy(zero_copy_only=False) for field in cells))


def _tile_from_messages(n_parts: int, received: list[tuple]) -> tuple:
    return _to_tile(n_parts, *concat_payloads(received))


def _to_tile(
    n_parts: int, i: np.ndarray, j: np.ndarray, values: np.ndarray, is_split: np.ndarray
) -> tuple:
    """Build the fields of a `RowTile` from the given cells."""
    ids, first_indices, rows = np.unique(i, return_index=True, return_inverse=True)
    blocks = hash_to_buckets(j, n_parts).astype(np.int32)
    order = np.lexsort((j, blocks))
    starts = np.flatnonzero(np.diff(j[order], prepend=-1))
    start_indices = order[starts]
    lengths = np.diff(starts, append=len(j)).astype(np.int32)
    return (
        ids,
        is_split[first_indices],
        j[start_indices],
        blocks[start_indices],
        lengths,
        rows[order].astype(np.int32),
        values[order],
    )


def _subscribe_to_columns(part: int, tile: RowTile) -> Messages:
    return pack_payloads(part, (tile.blocks, tile.columns), (tile.blocks, tile.lengths))


def _to_block(received: list[tuple]) -> tuple:
    """Build the fields of a `ColumnBlock` from the received subscriptions."""
    columns, lengths = concat_payloads(received)
    senders, sizes = zip(
        *sorted((sender, len(column_ids)) for sender, column_ids, _ in received)
    )
    ids, positions = np.unique(columns, return_inverse=True)
    tiles = np.repeat(np.int32(senders), sizes)
    return (
        ids,
        np.bincount(positions, lengths),
        tiles,
        positions.astype(np.int32),
        lengths,
    )


def _init_labels(part: int, block: ColumnBlock) -> Messages:
    hashed_labels = np.maximum(
        mix64(block.ids.view(np.uint64)) >> 32, NO_LABEL + 1
    ).astype(np.uint32)
    return block.scatter(
        part, np.where(block.counts > HOT_COLUMN_THRESHOLD, NO_LABEL, hashed_labels)
    )


def _send_label_votes(part: int, inbox: Inbox) -> Messages:
    """Send each labelled column the labels of its rows."""
    (tile,), (labels,) = inbox["tile"], concat_payloads(inbox["letter"])
    cell_labels = np.repeat(labels, tile.lengths)
    row_labels = _mode_by_key(tile.rows, cell_labels, len(tile.ids))
    has_label = cell_labels != NO_LABEL
    return pack_payloads(
        part,
        (
            np.repeat(tile.blocks, tile.lengths)[has_label],
            row_labels[tile.rows[has_label]],
        ),
    )


def _count_votes(part: int, inbox: Inbox) -> Messages:
    (block,) = inbox["block"]
    (votes,) = (
        concat_payloads(inbox["letter"])
        if inbox["letter"]
        else [np.zeros(0, np.uint32)]
    )
    positions = np.repeat(
        block.places,
        block.lengths * (block.counts <= HOT_COLUMN_THRESHOLD)[block.places],
    )
    return block.scatter(part, _mode_by_key(positions, votes, len(block.ids)))


def _assign_target_tiles(n_parts: int, part: int, inbox: Inbox) -> np.ndarray:
    """Map each row to a tile by label. Rows that are unlabelled, split or would overload the target do not move."""
    (tile,), (labels,) = inbox["tile"], concat_payloads(inbox["letter"])
    row_labels = _mode_by_key(tile.rows, np.repeat(labels, tile.lengths), len(tile.ids))
    targets = np.where((row_labels == NO_LABEL) | tile.cut, part, row_labels % n_parts)
    sizes = np.bincount(tile.rows)
    for _, indices in group_indices_by_label(targets):
        targets[
            indices[
                np.cumsum(sizes[indices])
                > MAX_TILE_LOAD_FACTOR * len(tile.rows) / n_parts
            ]
        ] = part
    return targets


def _emit_reassigned_rows(n_parts: int, part: int, inbox: Inbox) -> Messages:
    (tile,), targets = inbox["tile"], _assign_target_tiles(n_parts, part, inbox).astype(
        np.int32
    )
    return [
        (
            part,
            "homes",
            {"i": tile.ids[targets != part], "home": targets[targets != part]},
        )
    ]


def _to_reassignment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(payload)
        for batch in batches
        for _, _, payload in parcels.deserialize_messages(batch)
    )


def _send_rows_to_targets(n_parts: int, part: int, inbox: Inbox) -> Messages:
    """Send each row's cells to its target tile."""
    (tile,), targets = inbox["tile"], _assign_target_tiles(n_parts, part, inbox)
    order = np.lexsort((tile.rows, targets[tile.rows]))
    rows = tile.rows[order]
    cells = (
        tile.ids[rows],
        np.repeat(tile.columns, tile.lengths)[order],
        tile.values[order],
        tile.cut[rows],
    )
    return pack_payloads(part, *((targets[rows], field) for field in cells))


def _mode_by_key(keys: np.ndarray, labels: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's most frequent 32-bit label (the highest on a tie), or `NO_LABEL` if it has none."""
    pairs, counts = np.unique_counts(
        (keys.astype(np.int64) << 32 | labels)[labels != NO_LABEL]
    )
    packed_modes = np.full(n_keys, NO_LABEL)
    np.maximum.at(packed_modes, pairs >> 32, counts << 32 | pairs.astype(np.uint32))
    return packed_modes.astype(np.uint32)
