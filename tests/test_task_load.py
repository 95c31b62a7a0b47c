"""Tests that per-task memory and work stay bounded as the matrix grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lacuna import Holdout, Matrix, Recipe
from lacuna.jobs import profiling
from lacuna.operators import cleaning, graph, profile
from lacuna.plans import blocks, narrow
from lacuna.plans.partials import aggregate_arrays
from lacuna.session import ARROW_BATCH_BYTES_KEY
from tests.helpers import assert_rows, make_cells_df, make_low_rank_cells


def sorted_batches(n_rows, columns):
    """Return Arrow batches of a dense matrix whose cell (i, j) is i + j, with batch boundaries falling mid-row."""
    i = np.repeat(np.arange(n_rows), len(columns))
    j = np.tile(columns, n_rows)
    return iter(
        pa.table(
            {"matrix": pa.repeat("", len(i)), "i": i, "j": j, "value": 1.0 * i + j}
        ).to_batches(9973)
    )


def test_worker_input_batch_size_is_bounded(spark):
    cells_df = make_cells_df(spark, make_low_rank_cells(24, 4, 2, fill=1))
    with Matrix(cells_df):
        row_blocks = blocks.RowBlocks(
            cells_df.selectExpr("'' AS matrix", "*"),
            {"": np.arange(4)},
            96,
            block_rows=1,
        )
        row_blocks.store(lambda _: {"coordinates": np.ones(2**17)})
        max_batch_size = aggregate_arrays(
            row_blocks.frame,
            lambda batch: [("bytes", batch.nbytes)],
            1,
            1,
            {"bytes": np.maximum},
        )
        row_blocks.close()
    assert max_batch_size["bytes"] < 4 * 2**20
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_narrow_block_packing_has_bounded_read_ahead():
    batches = sorted_batches(10_000, np.arange(50))
    first_batch = next(blocks._pack_blocks({"": np.arange(50)}, 1000, 0, batches))
    assert next(blocks.Block.from_batch(first_batch)).ids.tolist() == list(range(1000))
    assert sum(batch.num_rows for batch in batches) > 400_000


def test_building_stars_from_a_million_edges_uses_bounded_memory():
    rng = np.random.default_rng(0)
    priorities = rng.permutation(70_000)
    # Seven chains, with heavily duplicated edges in random order.
    src = rng.permutation(np.tile(np.arange(70_000 - 7), 15))
    edges = pa.table(
        {
            "a": src - 500,
            "b": src + 7 - 500,
            "pa": priorities[src],
            "pb": priorities[src + 7],
        }
    )
    tracemalloc.start()
    stars = pa.Table.from_batches(
        graph._build_partition_stars(iter(edges.to_batches(10_000)))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 40 * 2**20
    min_priority_nodes = priorities.reshape(-1, 7).argmin(axis=0) * 7 + np.arange(7)
    assert stars.to_pydict() == {
        "node": list(range(-500, 69_500)),
        "centre": np.tile(min_priority_nodes - 500, 10_000).tolist(),
    }


def test_dense_block_is_reused_across_ranks(monkeypatch):
    columns = np.arange(6)
    values = np.random.default_rng(0).normal(size=(20, 6))
    block = blocks._to_block(
        "",
        columns,
        0,
        np.repeat(np.arange(20), 6),
        np.tile(columns, 20),
        values.ravel(),
    )
    vectors, replays = np.linalg.svd(values)[2].T, []
    for name, rank, fold in [("a", 1, 0), ("b", 2, 1), ("c", 2, 0), ("d", 3, 0)]:
        recipe = Recipe(rank, holdout=Holdout(10, fold))
        steps = ((vectors[:, :rank], np.ones(rank)),) * 2
        replays.append(
            narrow.ReplayState(name, "", columns, recipe, np.zeros((6, 0)), steps)
        )
    roles_calls = []
    monkeypatch.setattr(
        narrow, "Roles", lambda *args: roles_calls.append(1) or blocks.Roles(*args)
    )
    sums = dict(narrow._sums(replays, block))
    for replay in replays:
        is_holdout = (
            31 * np.arange(20)[:, None] + 17 * columns
        ) % 10 == replay.recipe.holdout.fold
        estimate = 0.0
        for basis, _ in replay.steps:
            estimate = np.where(is_holdout, estimate, values) @ basis @ basis.T
        imputed = np.where(is_holdout, estimate, values)
        sq_errors = (values - estimate) ** 2
        assert sums[f"summary {replay.name}"] == pytest.approx(imputed.T @ imputed)
        assert sums[f"tally {replay.name}"] == pytest.approx(
            np.sum(
                [
                    ~is_holdout,
                    ~is_holdout * sq_errors,
                    is_holdout,
                    is_holdout * sq_errors,
                ],
                1,
            )
        )
    assert len(roles_calls) == 2


def test_packing_initial_coordinates_uses_bounded_memory():
    batches = sorted_batches(20_000, np.arange(-2, 48))
    n_rows = 0
    tracemalloc.start()
    for batch in blocks._pack_blocks({"": np.arange(48)}, 1000, 2, batches):
        (block,) = blocks.Block.from_batch(batch)
        assert (block.lengths == 48).all() and (
            block.state[blocks.START_KEY] == block.ids[:, None] - [1, 2]
        ).all()
        n_rows += len(block.ids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_rows == 20_000 and peak_bytes < 16 * 2**20


def test_matrix_shape_uses_bounded_partitions(spark, monkeypatch, tmp_path):
    entries_df = spark.range(4000).selectExpr(
        "id % 3000 DIV 50 AS i", "id % 50 AS j", "double(id = 3999) AS value"
    )
    entries_df.write.parquet(f"{tmp_path}/wide_cells.parquet")
    original_matrix_shape = profile.matrix_shape
    partition_sizes = []

    def matrix_shape_spy(cells_df):
        partition_sizes.extend(
            n
            for _, n in cells_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return original_matrix_shape(cells_df)

    monkeypatch.setattr(cleaning, "TASK_ENTRIES", 100)
    monkeypatch.setattr(profile, "matrix_shape", matrix_shape_spy)
    assert_rows(profiling.matrix_shape(spark, str(tmp_path)), [(60, 50, 2999, 60, 50)])
    assert max(partition_sizes) < 150
