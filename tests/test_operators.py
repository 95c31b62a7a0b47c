"""Test relational operator options and error paths that the built-in jobs do not exercise."""

import numpy as np
import pytest

from lacuna import InputError, Model, clean_cells
from lacuna.functions.arrays import create_local_df, create_vector_df
from lacuna.jobs.preparation import compact_indices
from lacuna.operators import algebra, fill, lookup, reshape, scoring
from lacuna.operators.indexing import build_index_map, add_dense_indices, restore_ids
from lacuna.operators.joins import asof_join_forward
from lacuna.sources.tables import COLUMN_VECTOR_SCHEMA, ROW_VECTOR_SCHEMA, read_table
from tests.dense import DenseMatrix
from tests.helpers import (
    assert_rows,
    make_cells_df,
    configured,
    make_low_rank_cells,
    make_requests_df,
)


def test_strict_cleaning_rejects_duplicate_cells(spark):
    with pytest.raises(InputError, match=r"\(1, 2\) is listed 2 times"):
        clean_cells(make_cells_df(spark, [(1, 2, 3.0), (1, 2, 3.0)]), strict=True)
    assert (
        clean_cells(
            make_cells_df(spark, [(1, 2, 3.0), (2, 1, 3.0)]), strict=True
        ).count()
        == 2
    )


def test_cells_round_trip_through_sparse_rows(spark):
    cells_df = make_cells_df(spark, [(0, 2**62, 1.5), (0, 3, 0.0), (7, 3, -2.0)])
    assert_rows(reshape.to_entries(reshape.to_rows(cells_df)), cells_df.collect())


def test_dense_rows_reject_oversized_column_indices(spark):
    with pytest.raises(Exception, match="compact the indices"):
        reshape.to_dense_rows(make_cells_df(spark, [(0, 2**62, 1.0)])).collect()
    rows_df = create_local_df(spark, [(0, [1.0])], ROW_VECTOR_SCHEMA)
    columns_df = create_local_df(spark, [(2**40, [1.0])], COLUMN_VECTOR_SCHEMA)
    with pytest.raises(InputError, match="too long"):
        Model(rows_df, (1.0,), columns_df).reconstruct()


def test_reconstruct_fills_missing_columns_with_zero(spark):
    rows_df = create_local_df(spark, [(4, [1.0, 2.0])], ROW_VECTOR_SCHEMA)
    columns_df = create_local_df(
        spark,
        [(2, [1.0, 1.0]), (0, [0.0, 1.0]), (-1, [9.0, 9.0])],
        COLUMN_VECTOR_SCHEMA,
    )
    assert_rows(
        Model(rows_df, (3.0, 0.5), columns_df).reconstruct(), [(4, [1.0, 0.0, 4.0])]
    )


def test_strict_lookup_fails_on_missing_value(spark):
    rows_df = create_local_df(spark, [(0, [1.0, float("nan")])], ROW_VECTOR_SCHEMA)
    assert_rows(
        lookup.lookup_rows(rows_df, make_requests_df(spark, [(0, 0)])), [(0, 0, 1.0)]
    )
    with pytest.raises(Exception, match=r"requested cell \(0, 1\)"):
        lookup.lookup_rows(rows_df, make_requests_df(spark, [(0, 1)])).count()


def test_zeros_as_observed_values(spark):
    cells_df = make_cells_df(spark, [(0, 0, 0.0), (0, 2, 4.0)])
    estimates_df = create_local_df(spark, [(0, [1.0, 2.0, 3.0])], ROW_VECTOR_SCHEMA)
    assert_rows(
        fill.fill_gaps(cells_df, estimates_df, zero_is_missing=False),
        [(0, [0.0, 2.0, 4.0])],
    )
    assert_rows(
        fill.compute_residuals(cells_df, estimates_df, zero_is_missing=False),
        [(0, 0, -1.0), (0, 2, 1.0)],
    )
    assert_rows(
        fill.compute_fit_error(cells_df, estimates_df, zero_is_missing=False),
        [(2, 2, 2.0, 1.0)],
    )
    assert_rows(fill.compute_fit_error(cells_df, estimates_df), [(2, 1, 1.0, 0.5)])


def test_multiply_with_and_without_transposed_factor(spark):
    cells = make_low_rank_cells(10, 6, 2)
    factor = np.random.default_rng(0).normal(size=(6, 3))
    expected = list(enumerate(DenseMatrix(cells).values @ factor))
    assert_rows(
        algebra.multiply(
            make_cells_df(spark, cells),
            create_vector_df(spark, "j", np.arange(6), factor),
        ),
        expected,
    )
    transposed_df = create_vector_df(spark, "component", np.arange(3), factor.T)
    assert_rows(
        algebra.multiply(
            reshape.to_dense_rows(make_cells_df(spark, cells)),
            transposed_df,
            transposed=True,
        ),
        expected,
    )


def test_fold_in_new_rows_is_idempotent(spark):
    cells_df = make_cells_df(
        spark, [(0, 0, 2.0), (1, 0, 4.0), (2, 0, 0.0), (3, 9, 1.0)]
    )
    rows_df, columns_df = (
        create_local_df(spark, [(0, [1.0])], schema)
        for schema in (ROW_VECTOR_SCHEMA, COLUMN_VECTOR_SCHEMA)
    )
    model = Model(rows_df, (1.0,), columns_df)
    new_rows_df = model.fold_in_new_rows(cells_df)
    assert_rows(new_rows_df, [(1, 1, [2.0])])
    extended_model = Model(
        model.row_factors.union(new_rows_df.drop("n_cells")),
        model.weights,
        model.column_factors,
    )
    assert extended_model.fold_in_new_rows(cells_df).isEmpty()


def test_scores_single_prediction_set(spark):
    truth_df = make_cells_df(spark, [(0, 0, 1.0), (0, 1, 0.0), (1, 0, 5.0)])
    predictions_df = make_cells_df(
        spark, [(0, 0, 3.0), (0, 0, 3.0), (0, 1, -2.0), (1, 0, None), (9, 9, 1.0)]
    )
    assert_rows(scoring.score_predictions(predictions_df, truth_df), [(2, 1, 4.0, 2.0)])


def test_index_map_is_contiguous_across_partitions(spark):
    ids_df = spark.range(3000).selectExpr("id % 1000 * 9007199254740993 AS i")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(
            build_index_map(ids_df, "i", "index"),
            [(index * 9007199254740993, index) for index in range(1000)],
        )


@pytest.mark.parametrize(
    "columns",
    [
        [],
        [None] * 9,
        [None, -3, 2**62, 2**62],
        [*range(5000)],
        [*range(5000), *[None, -3, 2**62] * 500],
    ],
    ids=["empty", "only nulls", "all popular", "none popular", "some popular"],
)
def test_add_dense_indices_keeps_duplicates_and_drops_null_ids(spark, columns):
    # The null IDs, null values and duplicate cells are synthetic test data.
    cells = [
        (n % 7 or None, j, None if n % 5 else 1.0) for n, j in enumerate(columns, 1)
    ] * 2
    cells_df = make_cells_df(spark, cells)
    index_maps = build_index_map(cells_df, "i", "row_index"), build_index_map(
        cells_df, "j", "col_index"
    )
    row_index, col_index = (dict(map_df.collect()) for map_df in index_maps)
    expected = [
        (i, j, row_index[i], col_index[j], value)
        for i, j, value in cells
        if None not in (i, j)
    ]
    assert_rows(add_dense_indices(cells_df, *index_maps), expected)


def test_saved_index_maps_restore_original_ids(spark, tables, tmp_path):
    compact_df = compact_indices(spark, tables.folder, str(tmp_path))
    index_maps = (
        read_table(spark, str(tmp_path), name) for name in ("row_map", "column_map")
    )
    restored_df = restore_ids(
        compact_df.selectExpr("row_index AS i", "col_index AS j", "value"), *index_maps
    )
    assert_rows(restored_df, compact_df.select("i", "j", "value").collect())


@pytest.mark.parametrize("reach", [5, 1000])
def test_asof_join_forward_matches_first_event_within_tolerance(spark, reach):
    rng = np.random.default_rng(0)
    probes = [
        (int(key), int(ts), n)
        for n, (key, ts) in enumerate(rng.integers((0, -3000), (4, 3000), (500, 2)))
    ]
    events = [
        (int(key), int(ts), n)
        for n, (key, ts) in enumerate(rng.integers((0, -1000), (3, 1000), (900, 2)))
    ]
    input_dfs = (
        create_local_df(spark, rows, f"k BIGINT, at BIGINT, {id_col} INT")
        for rows, id_col in ((probes, "p"), (events, "e"))
    )
    expected = [
        (n, *min(candidates))
        for key, probe_ts, n in probes
        if (
            candidates := [
                event[1:]
                for event in events
                if event[0] == key and 0 <= event[1] - probe_ts <= reach
            ]
        )
    ]
    assert_rows(
        asof_join_forward(*input_dfs, ["k"], reach).select("p", "next.*"), expected
    )
