"""Tests for physical plan properties that only matter at scale."""

import re

import numpy as np
import pytest

from lacuna import Fit, Holdout, Matrix, Recipe, clean_cells
from lacuna.jobs import steps
from lacuna.operators.indexing import build_index_map, add_dense_indices
from lacuna.operators.joins import skew_join
from lacuna.operators.lookup import lookup_cells
from lacuna.plans import blocks, partials, tiles
from lacuna.plans.broadcast import BroadcastProducts
from lacuna.plans.krylov import panel_width
from lacuna.plans.tiled import TiledProducts
from lacuna.plans.wide import fit_wide
from lacuna.settings import BROADCAST_BYTES, NARROW_COLUMNS
from lacuna.sources.storage import durable
from tests.dense import DenseMatrix, split
from tests.helpers import (
    assert_rows,
    make_cells_df,
    configured,
    make_low_rank_cells,
    make_requests_df,
)

TINY_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def operators(node):
    """Return the operator names in a physical plan, down to its file and cache scans."""
    children = [node.children().apply(index) for index in range(node.children().size())]
    return [node.nodeName(), *(name for child in children for name in operators(child))]


def count_shuffled_rows(node):
    """Count the shuffle records written by the exchanges of an executed adaptive plan."""
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    n_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def get_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_filters_are_pushed_down_and_columns_are_pruned(spark, data_root, capsys):
    plan = get_explain_output(
        steps.append_estimates(spark, f"{data_root}/sf0.001"), capsys
    )
    assert "GreaterThanOrEqual(i,0)" in plan and "LessThan(value,Infinity)" in plan
    assert "asked_at" not in plan and "request_id" not in plan


def test_lookup_uses_skew_join_after_cell_aggregation(spark, capsys):
    cells_df = clean_cells(
        spark.range(1000).selectExpr("id AS i", "id % 7 AS j", "1D AS value")
    )
    requests_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS i", "id % 1 AS j", "xxhash64(id)"
    )
    with configured(spark, TINY_SKEW_LIMITS):
        result_df = lookup_cells(cells_df, requests_df)
        assert len(result_df.collect()) == 81_015
        assert "skew=true" in get_explain_output(result_df, capsys)


def test_skew_join_splits_hot_key_despite_downstream_aggregation(spark, capsys):
    cells_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS i", "xxhash64(id) AS j"
    )
    with configured(spark, TINY_SKEW_LIMITS):
        max_column_df = (
            skew_join(cells_df, spark.range(100).toDF("i"), "i", "left_semi")
            .groupBy("i")
            .max("j")
        )
        assert len(max_column_df.collect()) == 10
        assert "skew=true" in get_explain_output(max_column_df, capsys)


def test_index_map_sort_does_not_repeat_deduplication(spark, monkeypatch, capsys):
    plans = []

    def durable_spy(df):
        plans.append(get_explain_output(df, capsys))
        return durable(df)

    monkeypatch.setattr("lacuna.operators.indexing.durable", durable_spy)
    ids_df = spark.range(100).selectExpr("nullif(id % 3 * 5, 0) AS i")
    assert_rows(build_index_map(ids_df, "i", "index"), [(None, 0), (5, 1), (10, 2)])
    (sort_plan,) = (plan for plan in plans if "rangepartitioning" in plan)
    assert "hashpartitioning" not in sort_plan


def test_dense_indexing_shuffles_hot_column_cells_once(spark):
    cells_df = spark.range(10_000).selectExpr(
        "id DIV 2 * 3 AS i", "id % 2 * id AS j", "1D AS value"
    )
    index_maps = spark.range(5000).selectExpr(
        "id * 3 AS i", "id AS row_index"
    ), build_index_map(cells_df, "j", "col_index")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        indexed_df = add_dense_indices(cells_df, *index_maps)
        assert_rows(
            indexed_df,
            [(i, j, i // 3, (j + 1) // 2, value) for i, j, value in cells_df.collect()],
        )
    # Expected shuffles: all cells by row, half of them by column, and each index map once.
    assert (
        count_shuffled_rows(
            indexed_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 25_100
    )


def test_dense_indexing_uses_skew_join_for_hot_row(spark, capsys):
    hot_row_expr = "if(id % 10 > 0, 0, id) AS i"
    hot_column_expr = "if(id % 10 > 0, xxhash64(id), 0) AS j"
    cells_df = spark.range(0, 90_000, 1, 8).selectExpr(
        hot_row_expr, hot_column_expr, "1D AS value"
    )
    index_maps = build_index_map(cells_df, "i", "row_index"), build_index_map(
        cells_df, "j", "col_index"
    )
    with configured(spark, TINY_SKEW_LIMITS):
        indexed_df = add_dense_indices(cells_df, *index_maps)
        assert len(indexed_df.collect()) == 90_000
        assert "skew=true" in get_explain_output(indexed_df, capsys)


def test_rows_are_shuffled_once_regardless_of_pass_count(spark, capsys):
    with Matrix(make_cells_df(spark, make_low_rank_cells(20, 6, 2))) as matrix:
        plan = get_explain_output(
            matrix.fit(Recipe(2, passes=3)).model.row_factors, capsys
        )
    assert len(set(re.findall(r"hashpartitioning\(.*?\)|SinglePartition", plan))) == 1


def test_rows_spanning_arrow_batches_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(blocks, "RUN_CELLS", 10)
    dense = DenseMatrix(cells := make_low_rank_cells(30, 20, 2))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with configured(spark, small_batch_conf), Matrix(
        make_cells_df(spark, cells)
    ) as matrix:
        assert matrix.fit(Recipe(2, passes=1)).errors[0].sse == pytest.approx(
            dense.sse(dense.estimates(2, 0)[0])
        )


def test_partial_sums_are_merged_on_executors(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 3)
    numbers_df = spark.range(0, 1000, 1, 20)
    collected, to_arrow = [], type(numbers_df).toArrow
    monkeypatch.setattr(
        type(numbers_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[0],
    )

    def compute_partials(batch):
        yield "totals", np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    assert partials.aggregate_arrays(numbers_df, compute_partials, 2)[
        "totals"
    ].tolist() == [1000, 499_500]
    assert collected[0].num_rows == 3


def test_tasks_emit_sparse_partial_sums(spark, monkeypatch):
    numbers_df = spark.range(0, 8, 1, 4)
    shape = (2, 100_000)
    collected, to_arrow = [], type(numbers_df).toArrow
    monkeypatch.setattr(
        type(numbers_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[0],
    )

    def compute_partials(batch):
        yield "totals", np.bincount(
            batch["id"].to_numpy(), minlength=2 * shape[1]
        ).reshape(shape, order="F")

    totals = partials.aggregate_arrays(numbers_df, compute_partials, 2 * shape[1])[
        "totals"
    ]
    assert totals.shape == shape and totals.sum() == 8 and (totals[:, :4] == 1).all()
    assert collected[0].nbytes < 4000


def test_tiles_are_partitioned_once_and_only_vectors_are_shuffled(spark, monkeypatch):
    original_pack, pack_calls = tiles.pack_tiles, []
    monkeypatch.setattr(
        tiles, "pack_tiles", lambda *args: pack_calls.append(1) or original_pack(*args)
    )
    monkeypatch.setattr(tiles, "MOST_CELLS", 50)
    with configured(spark, {BROADCAST_BYTES.key: 0}), Matrix(
        make_cells_df(spark, make_low_rank_cells(20, 12, 2))
    ) as matrix:
        fit = Fit(Recipe(2, passes=1), matrix.shape.last_column)
        fit_wide(products := matrix.products(fit.recipe), fit)
        (source,) = products.normal(products.basis).terms
        plan = source.parcels._jdf.queryExecution().executedPlan().initialPlan()
    tile_plan, message_plan = (plan.children().apply(side) for side in (0, 1))
    assert (
        pack_calls == [1]
        and "Exchange" not in operators(tile_plan)
        and "InMemoryTableScan" in operators(tile_plan)
    )
    assert operators(message_plan).count("Exchange") == 1


def test_panel_is_held_in_memory_only_within_broadcast_limit(spark, monkeypatch):
    original_keep, sizes = BroadcastProducts.keep, []
    monkeypatch.setattr(
        BroadcastProducts,
        "keep",
        lambda self, panel: sizes.append(panel.nbytes) or original_keep(self, panel),
    )
    broadcast_limit = 8 * 600 * panel_width(5)
    with Matrix(
        make_cells_df(spark, make_low_rank_cells(200, 600, 30, fill=0.2))
    ) as matrix:
        with configured(spark, {BROADCAST_BYTES.key: broadcast_limit}):
            matrix.fit(Recipe(5, passes=1))
        with configured(spark, {BROADCAST_BYTES.key: broadcast_limit - 1}):
            assert isinstance(matrix.products(Recipe(5, passes=1)), TiledProducts)
    assert broadcast_limit / 2 < max(sizes) <= broadcast_limit


@pytest.mark.parametrize("refill", ["gaps", "requested"])
def test_long_rows_are_split_across_tiles(spark, monkeypatch, refill):
    monkeypatch.setattr(tiles, "MOST_CELLS", 40)
    monkeypatch.setattr(tiles, "LONG_ROW", 6)
    cells = make_low_rank_cells(30, 12, 2, fill=0.4) | {
        (30, j): float(j) for j in range(12)
    }
    train_cells, holdout_cells = split(cells)
    dense = DenseMatrix(train_cells)
    estimate = dense.estimates(
        2, 1, refill=dense.mask(holdout_cells) if refill == "requested" else None
    )[-1]
    predictions = []
    for broadcast_limit in (BROADCAST_BYTES.default, 0):
        conf = {NARROW_COLUMNS.key: 0, BROADCAST_BYTES.key: broadcast_limit}
        with configured(spark, conf), Matrix(make_cells_df(spark, cells)) as matrix:
            fit = matrix.fit(
                Recipe(2, passes=1, refill=refill, holdout=Holdout(), accuracy=1e-8)
            )
            predictions.append(
                fit.predict(make_requests_df(spark, list(cells))).collect()
            )
    # Both plans use the same initial vectors, so they agree to well within the solver tolerance.
    assert_rows(*predictions, 1e-9)
    assert (fit.errors[-1].n_scored, fit.errors[-1].holdout_mse) == pytest.approx(
        dense.score(estimate, holdout_cells), rel=1e-5
    )
