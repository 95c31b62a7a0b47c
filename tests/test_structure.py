"""Tests for connected components, k-cores, column similarity and vector search on adversarial inputs."""

import itertools

import numpy as np
import pytest
from lacuna.functions.arrays import create_vector_df
from lacuna.operators import graph, neighbors, similarity
from tests import dense as brute
from tests.helpers import (
    assert_nearest,
    assert_rows,
    make_cells_df,
    configured,
    make_low_rank_cells,
)


def make_indexed_vector_df(spark, key, vectors):
    return create_vector_df(spark, key, np.arange(len(vectors)), vectors)


def test_connected_blocks_of_long_chain_with_one_edge_per_batch(spark, monkeypatch):
    chain = [(i, i + offset) for i in range(400) for offset in (0, 1)]
    star = [(1000 + i, 2**63 - 1) for i in range(300)]
    cells = dict.fromkeys([*chain, *star, (2**63 - 1, 7000), (5000, 0)], 1.0)
    monkeypatch.setattr(graph, "LOCAL_LINKS", 1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert_rows(
            graph.find_connected_blocks(make_cells_df(spark, cells)),
            brute.blocks(cells),
        )


def test_k_core_prunes_long_chain(spark):
    dense_block = itertools.product(range(-6, 0), repeat=2)
    chain = [(i, i + offset) for i in range(2000) for offset in (-1, 0)]
    cells = {(i + 6, j + 6): 1.0 for i, j in [*dense_block, *chain]}
    assert_rows(
        graph.find_k_core(make_cells_df(spark, cells), 2),
        [(i, j, 1.0) for i in range(6) for j in range(6)],
    )


@pytest.mark.parametrize("fill", [0.04, 0.065])
def test_k_core_of_random_matrix_across_partitions(spark, fill):
    cells = make_low_rank_cells(60, 60, 1, fill)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(
            graph.find_k_core(make_cells_df(spark, cells), 3), brute.core(cells, 3)
        )


@pytest.mark.parametrize("long_row", [2, 6, 1000])
def test_similar_columns_are_exact_for_any_long_row_threshold(
    spark, monkeypatch, long_row
):
    monkeypatch.setattr(similarity, "TILE_CELLS", 4)
    cells = make_low_rank_cells(50, 80, 3, fill=0.06)
    cells.update(
        {
            (50 + i, j): value
            for (i, j), value in make_low_rank_cells(2, 90, 2, fill=0.8, seed=1).items()
        }
    )
    cells.update({(i, 95): 1.0 for i in range(52)} | {(0, 99): 0.0})
    values = brute.DenseMatrix(cells).values
    normalized = values / np.maximum(np.linalg.norm(values, axis=0), 1e-300)
    expected = [
        (a, b, cosine)
        for (a, b), cosine in np.ndenumerate(normalized.T @ normalized)
        if a < b and cosine >= 0.3
    ]
    assert_rows(
        similarity.find_similar_columns(make_cells_df(spark, cells), 0.3, long_row),
        expected,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_nearest_neighbors_with_fewer_than_k_rows(spark, n_rows):
    points = np.random.default_rng(0).normal(size=(n_rows, 2))
    assert_nearest(
        neighbors.find_similar_rows(make_indexed_vector_df(spark, "i", points), 2, 5),
        dict(enumerate(points)),
        5,
    )


def test_nearest_neighbor_search_scales_near_linearly_at_rank_twenty(
    spark, monkeypatch
):
    original_leaves = neighbors._leaves
    pair_counter = spark.sparkContext.accumulator(0)
    comparisons = {}

    def leaves_spy(points):
        for leaf in original_leaves(points):
            pair_counter.add(len(leaf) ** 2)
            yield leaf

    monkeypatch.setattr(neighbors, "_leaves", leaves_spy)
    monkeypatch.setattr(neighbors, "VectorIndex", None)
    for n_rows in (12_000, 96_000):
        points = np.random.default_rng(0).normal(size=(n_rows, 20)) * 0.9 ** np.arange(
            20
        )
        matches = (
            neighbors.find_similar_rows(
                make_indexed_vector_df(spark, "i", points), 20, 5, recall=0.95
            )
            .filter("i < 300")
            .collect()
        )
        kth_distances = [
            np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
            for point in points[:300]
        ]
        assert (
            len(matches) == 1500
            and np.mean(
                [row.distance <= kth_distances[row.i] + 1e-9 for row in matches]
            )
            > 0.92
        )
        comparisons[n_rows] = pair_counter.value - sum(comparisons.values())
    assert (
        comparisons[96_000] <= 8**1.35 * comparisons[12_000]
        and comparisons[96_000] < 0.1 * 96_000**2
    )


def test_column_pairs_scale_linearly_and_skip_hot_columns(spark, monkeypatch):
    original_short_row_pairs = similarity._short_row_pairs
    pair_counts = []

    def short_row_pairs_spy(*args):
        pair_counts.append(original_short_row_pairs(*args).count())
        return original_short_row_pairs(*args)

    monkeypatch.setattr(similarity, "_short_row_pairs", short_row_pairs_spy)
    for n_rows in (1000, 4000):
        # Ten columns are fully populated. Each row has two more cells in columns shared by only four rows.
        cells = {
            (i, j): 1.0
            for i in range(n_rows)
            for j in [*range(10), 10 + i // 4 * 2, 11 + i // 4 * 2]
        }
        assert (
            similarity.find_similar_columns(make_cells_df(spark, cells), 0.3).count()
            == 45 + n_rows // 4
        )
    assert pair_counts == [46 * 1000, 46 * 4000]
