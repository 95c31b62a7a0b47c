"""Test jobs that have no SQL equivalent against brute-force references on the same tables."""

import itertools

import numpy as np
import pytest
from lacuna.jobs import files, preparation, profiling, streams
from tests import dense as brute
from tests.dense import DenseMatrix, split
from tests.helpers import assert_rows


@pytest.fixture(scope="module")
def cells(tables):
    return tables.cells("known_cells")


@pytest.fixture(scope="module")
def wide(tables):
    return tables.cells("wide_cells")


@pytest.fixture(scope="module")
def requests(tables):
    return tables.rows("SELECT request_id, i, j FROM cell_requests")


@pytest.fixture(scope="module")
def weighted_columns(tables):
    weights = np.ravel(
        tables.rows("SELECT sigma FROM factor_weights ORDER BY component")
    )
    return {j: weights * vec for j, vec in tables.rows("FROM column_factors")}


@pytest.fixture(scope="module")
def data_files(tables):
    """Map each data file name to its matrix and valid request lines."""
    entries = tables.rows(files.VALID_ENTRIES_SQL)
    valid_requests = tables.rows(files.VALID_REQUESTS_SQL)
    return {
        name: (
            DenseMatrix(brute.clean(e[2:] for e in entries if e[1] == name)),
            [r for r in valid_requests if r[1] == name],
        )
        for name in {entry[1] for entry in entries}
    }


def converged_series(name, matrix):
    rank, passes = (
        (25, 3)
        if name.endswith("large.csv")
        else (15, 15) if name.endswith("medium.csv") else (5, 50)
    )
    return (
        matrix.estimates(rank, passes, tolerance=0.01) if matrix.width >= rank else []
    )


def test_complete_once(spark, tables, data_files):
    expected = [
        prediction[1:]
        for matrix, file_requests in data_files.values()
        if matrix.width >= 20
        for prediction in matrix.answers(matrix.estimates(20, 0)[0], file_requests)
    ]
    assert_rows(files.complete_once(spark, tables.folder), expected)


def test_complete_requested(spark, tables, data_files):
    expected = []
    for matrix, file_requests in data_files.values():
        if matrix.width >= 20:
            final_estimate = matrix.estimates(
                20, 1, refill=matrix.mask(r[2:] for r in file_requests) & ~matrix.listed
            )[-1]
            expected += matrix.answers(final_estimate, file_requests) + [
                (*r, None) for r in file_requests if not matrix.inside(*r[2:])
            ]
    assert_rows(files.complete_requested(spark, tables.folder), expected)


def test_complete_converged(spark, tables, data_files):
    expected = [
        prediction[1:]
        for name, (matrix, file_requests) in data_files.items()
        for final_estimate in converged_series(name, matrix)[-1:]
        for prediction in matrix.answers(final_estimate, file_requests)
    ]
    assert_rows(files.complete_converged(spark, tables.folder), expected)


def test_convergence_trace(spark, tables, data_files):
    expected = [
        (
            name,
            pass_index,
            matrix.sse(estimate),
            matrix.sse(estimate) / matrix.listed.sum(),
        )
        for name, (matrix, _) in data_files.items()
        for pass_index, estimate in enumerate(converged_series(name, matrix)[:-1])
    ]
    assert_rows(files.convergence_trace(spark, tables.folder), expected)


def test_tune_file_presets(spark, tables):
    entries = tables.rows(files.VALID_ENTRIES_SQL)
    expected = []
    for name in {entry[1] for entry in entries}:
        cells = brute.clean(entry[2:] for entry in entries if entry[1] == name)
        train, holdout = split(cells)
        for rank, passes in [(5, 50), (15, 15), (25, 3)]:
            if rank <= DenseMatrix(cells).width:
                estimates = DenseMatrix(train).estimates(rank, passes, tolerance=0.01)
                expected.append(
                    (
                        name,
                        rank,
                        passes,
                        len(estimates) - 1,
                        *DenseMatrix(train).score(estimates[-1], holdout),
                    )
                )
    trials_df = files.tune_file_presets(spark, tables.folder)
    assert_rows(trials_df.drop("rmse", "chosen"), expected)
    assert_rows(
        trials_df.filter("chosen").select("data_file", "mse"),
        trials_df.groupBy("data_file").min("mse").collect(),
    )


def test_rank_spectrum(spark, tables, cells):
    values = DenseMatrix(cells).values
    sigma = np.linalg.svd(values, compute_uv=False)
    expected = zip(
        itertools.count(1),
        sigma[sigma > 1e-6 * sigma[0]],
        np.cumsum(sigma**2) / (values**2).sum(),
    )
    assert_rows(profiling.rank_spectrum(spark, tables.folder), expected)


def test_connected_blocks(spark, tables, wide):
    expected = brute.blocks([cell for cell, value in wide.items() if value != 0])
    assert_rows(profiling.connected_blocks(spark, tables.folder), expected)


def test_dense_core(spark, tables, wide):
    expected = brute.core(
        {cell: value for cell, value in wide.items() if value != 0}, 5
    )
    assert_rows(preparation.dense_core(spark, tables.folder), expected)


def test_stream_fold_in(spark, tables, weighted_columns):
    merged_cells = {
        (i, j): value for i, j, value, _ in tables.rows(preparation.MERGED_CELLS_SQL)
    }
    changed_row_ids = {row[0] for row in tables.rows(streams.CHANGED_CELLS_SQL)}
    assert_rows(
        streams.stream_fold_in(spark, tables.folder),
        brute.fold_in(merged_cells, weighted_columns, changed_row_ids),
    )


def test_stream_svd(spark, tables):
    rows = brute.pad_vectors(
        [vec for _, vec in tables.rows("FROM prior_rows WHERE vec IS NOT NULL")]
    )
    _, sigma, right_vectors = brute.components(rows, 5)
    assert_rows(
        streams.stream_svd(spark, tables.folder), zip(range(5), sigma, right_vectors.T)
    )


def test_stream_refit_and_serve(spark, tables, cells, requests):
    merged_cells = {
        (i, j): value for i, j, value, _ in tables.rows(preparation.MERGED_CELLS_SQL)
    }
    original = DenseMatrix(cells)
    updated = DenseMatrix(merged_cells)
    original_estimate = original.estimates(10, 3)[-1]
    warm_start = np.zeros(updated.values.shape)
    for i, j, estimate in original.answers(
        original_estimate, itertools.product(updated.row_ids, updated.column_ids)
    ):
        warm_start[updated.row[i], j] = estimate
    expected = updated.answers(updated.estimates(10, 3, start=warm_start)[-1], requests)
    predictions_df = streams.stream_refit_and_serve(spark, tables.folder)
    assert_rows(
        predictions_df.select("request_id", "i", "j", "model_version"),
        [(*request, 1) for request in requests],
    )
    assert_rows(
        predictions_df.filter("status = 'ok'").select("request_id", "i", "j", "value"),
        expected,
    )
