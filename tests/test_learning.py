"""Test fitting biases and latent factors on observed cells only."""

import numpy as np
import pytest

from lacuna.methods.learning import fit_factors, fit_biases
from lacuna.plans import parcels, routing, tiles
from lacuna.settings import BROADCAST_BYTES
from tests.helpers import (
    assert_rows,
    make_cells_df,
    configured,
    make_low_rank_cells,
    make_requests_df,
)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_gradient_is_zero_at_fitted_biases(spark, broadcast_bytes):
    cells = make_low_rank_cells(40, 12, 2, fill=0.5)
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        model = fit_biases(make_cells_df(spark, cells), penalty=5.0)
    predictions_pdf = model.predict(make_cells_df(spark, cells)).toPandas()
    predictions_pdf["error"] = predictions_pdf["value"] - predictions_pdf["estimate"]
    for key, biases_df in (("i", model.rows), ("j", model.columns)):
        expected = [
            (index, [total / 5.0])
            for index, total in predictions_pdf.groupby(key)["error"].sum().items()
        ]
        assert_rows(biases_df, expected, 1e-4)
    assert_rows(
        model.predict(make_requests_df(spark, [(99, 99)])),
        [(99, 99, np.mean(list(cells.values())))],
    )


def test_broadcast_and_shuffle_plans_fit_same_factors(spark):
    cells_df = make_cells_df(spark, make_low_rank_cells(40, 12, 2, fill=0.5))
    broadcast_model = fit_factors(cells_df, rank=2, sweeps=2)
    with configured(spark, {BROADCAST_BYTES.key: 0}):
        shuffle_model = fit_factors(cells_df, rank=2, sweeps=2)
    assert_rows(shuffle_model.rows, broadcast_model.rows.collect())
    assert_rows(shuffle_model.columns, broadcast_model.columns.collect())


@pytest.fixture
def spread_cells(spark, monkeypatch):
    """Return cells spanning three tiles, with a split row, a dense column, single-cell columns and max BIGINT IDs."""
    monkeypatch.setattr(tiles, "MOST_CELLS", 100)
    monkeypatch.setattr(tiles, "LONG_ROW", 10)
    long_row = {(2**63 - 1, j): float(j % 3) for j in range(25)}
    return make_cells_df(
        spark,
        make_low_rank_cells(40, 12, 2, fill=0.4)
        | long_row
        | {(i, 2**63 - 1): 1.0 for i in range(40)},
    )


def test_multi_tile_fit_matches_broadcast_without_joining_factors_to_cells(
    spark, spread_cells, monkeypatch
):
    expected = fit_factors(spread_cells, rank=2, sweeps=2)
    original_join = type(spread_cells).join
    joined_columns = []
    monkeypatch.setattr(
        type(spread_cells),
        "join",
        lambda *args: joined_columns.append(args[1].columns) or original_join(*args),
    )
    with configured(spark, {BROADCAST_BYTES.key: 0}):
        model = fit_factors(spread_cells, rank=2, sweeps=2)
    assert not any("vec" in columns for columns in joined_columns)
    assert_rows(model.rows, expected.rows.collect(), 1e-9)
    assert_rows(model.columns, expected.columns.collect(), 1e-9)


def build_grouped_layout(spark, n_groups):
    """Return route and cell counts for each of six tiles, given 1,200 rows in groups that share four columns each."""
    group_expr = f"if(i < 1000, i % {n_groups}, {n_groups})"
    cells_df = (
        spark.range(1200)
        .toDF("i")
        .selectExpr(
            "i", f"explode(sequence({group_expr} * 4 + 1, {group_expr} * 4 + 4)) AS j"
        )
    )
    cells_df = cells_df.union(spark.range(1200).selectExpr("id", "0L"))
    layout = routing.Layout.of(
        cells_df.selectExpr(
            "*", "1D AS value", "false AS cut", "pmod(hash(i), 6) AS part"
        ),
        6,
    )

    def compute_tile_loads(partition_id, block):
        return [
            (
                partition_id,
                "loads",
                np.stack(
                    [
                        np.bincount(block.tiles, weights, 6)
                        for weights in (None, block.lengths)
                    ]
                ),
            )
        ]

    totals = parcels.total(
        layout.map_blocks(compute_tile_loads),
        lambda partition_id, load: [(partition_id, "loads", load)],
        12,
        6,
    )
    layout.close()
    return totals["loads"]


def test_colocates_rows_with_shared_columns_despite_hot_column(spark):
    route_counts, cell_counts = build_grouped_layout(spark, n_groups=100)
    assert cell_counts.sum() == 6000 and route_counts.sum() < 1.5 * 405


def test_skewed_group_does_not_overload_one_tile(spark):
    _, cell_counts = build_grouped_layout(spark, n_groups=1)
    assert cell_counts.sum() == 6000 and cell_counts.max() <= 3000


@pytest.mark.parametrize("broadcast_bytes", [8 * 8 * 26, 0])
def test_biases_match_ridge_solution_without_joining_weights_to_cells(
    spark, spread_cells, monkeypatch, broadcast_bytes
):
    i, j, values = map(np.array, zip(*spread_cells.collect()))
    design = np.hstack([ids[:, None] == np.unique(ids) for ids in (i, j)]).astype(float)
    expected = np.linalg.solve(
        design.T @ design + 50 * np.eye(design.shape[1]),
        design.T @ (values - values.mean()),
    )
    original_join = type(spread_cells).join
    joined_columns = []
    monkeypatch.setattr(
        type(spread_cells),
        "join",
        lambda *args: joined_columns.append(args[1].columns) or original_join(*args),
    )
    with configured(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        model = fit_biases(spread_cells, penalty=50)
    assert joined_columns == ([] if broadcast_bytes else [["i", "count"]])
    actual = [
        vec[0]
        for biases_df in (model.rows, model.columns)
        for _, vec in sorted(biases_df.collect())
    ]
    assert actual == pytest.approx(expected, abs=1e-6)
