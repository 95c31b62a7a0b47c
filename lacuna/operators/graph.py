"""Algorithms on a matrix viewed as a bipartite graph: rows and columns are nodes, and cells are edges.

Row `i` is node `i` and column `j` is node `~j`, which is negative, so both fit in one BIGINT column.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from lacuna.functions.arrays import concat_ranges, rebatch
from lacuna.operators.joins import skew_join, size_aware_join
from lacuna.sources.storage import ScratchTables, durable

# Number of edges that a task processes as one local subgraph.
LOCAL_LINKS = 2**21

# Number of edges that a task holds in memory while building star graphs.
EDGE_BATCH_SIZE = 2**17


def find_connected_blocks(cells: DataFrame) -> DataFrame:
    """Find the connected component (block) of rows and columns that each row belongs to.

    Returns `i`, the block's smallest row index as `block_id`, and its size as `block_rows` and `block_cols`.
    """
    with ScratchTables(cells.sparkSession) as scratch:
        labels = _contract_graph(cells.selectExpr("i AS a", "~j AS b"), scratch)
        blocks = labels.groupBy("label").agg(
            expr("min(node) FILTER (WHERE node >= 0) AS block_id"),
            expr("count_if(node >= 0) AS block_rows"),
            expr("count_if(node < 0) AS block_cols"),
        )
        rows = skew_join(labels.filter("node >= 0"), blocks, "label")
        return durable(
            rows.selectExpr("node AS i", "block_id", "block_rows", "block_cols")
        )


def find_k_core(cells: DataFrame, minimum: int) -> DataFrame:
    """Return the k-core: the largest set of cells in which every row and column has at least `minimum` cells.

    Removing a row can push a column below the minimum, and so on. These cascades spread through
    low-degree nodes, so tasks peel that subgraph locally instead of running a full scan per step.
    The cells are materialized once. Each round only subtracts the removed nodes' edges from a degree table.
    """
    with ScratchTables(cells.sparkSession) as scratch:
        cells = scratch.table("cells", cells)
        edges = cells.selectExpr(
            "inline(array(struct(i AS node, ~j AS other), struct(~j AS node, i AS other)))"
        )
        degrees = scratch.table(
            "degrees", edges.groupBy("node").agg(count("*").alias("degree"))
        )
        while not (
            below_minimum := degrees.filter(col("degree") < minimum).select("node")
        ).isEmpty():
            low_degree = scratch.table(
                "thin", degrees.filter(col("degree") < 2 * minimum)
            )
            subgraph = size_aware_join(
                cells,
                low_degree.selectExpr("~node AS j", "degree AS column_degree"),
                "j",
            )
            subgraph = size_aware_join(
                subgraph,
                low_degree.selectExpr("node AS i", "degree AS row_degree"),
                "i",
            )
            subgraph = subgraph.selectExpr(
                "i", "~j AS column", "row_degree", "column_degree"
            ).hint("rebalance")
            removed = scratch.table(
                "doomed",
                below_minimum.union(
                    subgraph.mapInArrow(
                        partial(_peel_low_degree_nodes, minimum), "node BIGINT"
                    )
                ),
            )
            decrements = (
                size_aware_join(edges, removed.toDF("other"), "other", "left_semi")
                .groupBy("node")
                .count()
            )
            remaining = size_aware_join(degrees, removed, "node", "left_anti").join(
                decrements, "node", "left"
            )
            degrees = scratch.table(
                "degrees",
                remaining.selectExpr("node", "degree - zeroifnull(count) AS degree"),
            )
        core_row_cells = size_aware_join(
            cells, degrees.selectExpr("node AS i"), "i", "left_semi"
        )
        return durable(
            size_aware_join(
                core_row_cells, degrees.selectExpr("~node AS j"), "j", "left_semi"
            ).select(*cells.columns)
        )


def components(edges: DataFrame, scratch: ScratchTables, level: int = 0) -> DataFrame:
    """Return `node, label` for the materialized edges `a, b`, with one label per connected component.

    The graph is contracted across the cluster until the remaining edges fit in a single task.
    """
    if edges.count() > LOCAL_LINKS:
        return _contract_graph(edges, scratch, level)
    return scratch.table(
        "labels", _build_local_stars(edges.coalesce(1), level).toDF("node", "label")
    )


def _contract_graph(
    edges: DataFrame, scratch: ScratchTables, level: int = 0
) -> DataFrame:
    """Label the connected components of a graph of any size by randomised contraction.

    Each task first replaces its edges with star graphs. Every node then merges into its neighbour with the
    lowest random priority, which shrinks any graph by a constant factor, so even a long path takes
    logarithmically many levels (Bögeholz, Brand and Todor, 2020).
    """
    stars = scratch.table("stars", _build_local_stars(edges, level))
    label_expr = expr(f"min_by(centre, xxhash64(centre, {level})) AS label")
    labels = scratch.table(f"merged-{level}", stars.groupBy("node").agg(label_expr))
    contracted = skew_join(stars, labels.selectExpr("node", "label AS a"), "node")
    contracted = skew_join(
        contracted, labels.selectExpr("node AS centre", "label AS b"), "centre"
    )
    contracted = scratch.table(
        "links", contracted.filter("a != b").select("a", "b").distinct()
    )
    if contracted.isEmpty():
        return labels
    final_labels = components(contracted, scratch, level + 1).selectExpr(
        "node AS label", "label AS final"
    )
    relabelled = skew_join(labels, final_labels, "label", "left").selectExpr(
        "node", "coalesce(final, label) AS label"
    )
    return scratch.table("labels", relabelled)


def _build_local_stars(edges: DataFrame, level: int) -> DataFrame:
    with_priorities = edges.selectExpr(
        "a", "b", f"xxhash64(a, {level}) AS pa", f"xxhash64(b, {level}) AS pb"
    )
    return with_priorities.mapInArrow(
        _build_partition_stars, "node BIGINT, centre BIGINT"
    )


def _build_partition_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node in its connected component of the local subgraph.

    Edges are merged into the stars in batches and then discarded, so memory use scales with the node count.
    """
    nodes = priorities = centers = empty = np.zeros(0, np.int64)
    n_edges = 0
    for edges in rebatch(batches, EDGE_BATCH_SIZE):
        if n_edges >= LOCAL_LINKS:
            yield from _stars_to_batches(nodes, centers)
            nodes = empty
            priorities = empty
            centers = empty
            n_edges = 0
        nodes, priorities, centers = _merge_edges(nodes, priorities, centers, *edges)
        n_edges += len(edges[0])
    yield from _stars_to_batches(nodes, centers)


def _stars_to_batches(nodes: np.ndarray, centers: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table({"node": nodes, "centre": nodes[centers]}).to_batches(
        EDGE_BATCH_SIZE
    )


def _merge_edges(
    nodes: np.ndarray, priorities: np.ndarray, centers: np.ndarray, *edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge edges `a, b, pa, pb` into stars stored as sorted nodes, their priorities and their center indices."""
    batch_nodes, first_idx, endpoints = np.unique(
        np.concatenate(edges[:2]), return_index=True, return_inverse=True
    )
    positions = np.searchsorted(nodes, batch_nodes)
    is_new = positions == np.searchsorted(nodes, batch_nodes, "right")
    insert_idx = positions[is_new]
    positions = positions + np.cumsum(is_new) - is_new
    centers = (
        centers + np.cumsum(np.bincount(insert_idx, minlength=len(nodes)))[centers]
    )
    centers = np.insert(centers, insert_idx, positions[is_new])
    nodes = np.insert(nodes, insert_idx, batch_nodes[is_new])
    priorities = np.insert(
        priorities, insert_idx, np.concatenate(edges[2:])[first_idx[is_new]]
    )

    batch_centers, star_idx = np.unique(centers[positions], return_inverse=True)
    priority_order = np.argsort(priorities[batch_centers])
    batch_centers = batch_centers[priority_order]
    endpoints = np.argsort(priority_order)[star_idx][endpoints].reshape(2, -1)
    centers[batch_centers] = batch_centers[
        _label_components(endpoints, len(batch_centers))
    ]
    return nodes, priorities, centers[centers]


def _label_components(ends: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its component. `ends` has one edge per column."""
    labels = np.arange(n_nodes)
    while ends.size:
        np.minimum.at(labels, ends.max(axis=0), ends.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        ends = labels[ends]
        ends = ends[:, ends[0] != ends[1]]
    return labels


def _peel_low_degree_nodes(
    minimum: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Iteratively remove nodes with degree below `minimum` from the local subgraph, yielding those newly below it."""
    for a, b, degree_a, degree_b in rebatch(batches, LOCAL_LINKS):
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        degrees = np.concatenate([degree_a, degree_b])[first_idx]
        neighbours = np.roll(endpoints, len(a))[np.argsort(endpoints)]
        counts = np.bincount(endpoints)
        offsets = np.cumsum(counts) - counts
        initially_below = degrees < minimum
        frontier = np.flatnonzero(initially_below)
        while len(frontier):
            affected, decrements = np.unique_counts(
                neighbours[concat_ranges(offsets[frontier], counts[frontier])]
            )
            degrees[affected] -= decrements
            frontier = affected[
                (degrees[affected] < minimum)
                & (degrees[affected] + decrements >= minimum)
            ]
        yield pa.record_batch({"node": nodes[(degrees < minimum) & ~initially_below]})
