"""Helpers for building small test DataFrames and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager

import numpy as np

from lacuna.functions.arrays import create_local_df
from lacuna.sources.tables import CELL_SCHEMA, REQUEST_SCHEMA


class Stopped(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def configured(spark, options):
    """Temporarily override the session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_cells_df(spark, cells):
    """Create a cells DataFrame from `{(i, j): value}` or `(i, j, value)` triples."""
    triples = (
        [(i, j, value) for (i, j), value in cells.items()]
        if isinstance(cells, dict)
        else cells
    )
    return create_local_df(spark, triples, CELL_SCHEMA)


def make_requests_df(spark, requests):
    return create_local_df(spark, requests, REQUEST_SCHEMA)


def read_output_lines(output_dir):
    """Read the lines of all part files under a directory, in path order."""
    return [
        line
        for path in sorted(output_dir.rglob("part-*"))
        for line in path.read_text().splitlines()
    ]


def make_low_rank_cells(n_rows, n_cols, rank, fill=0.7, noise=0.1, seed=0):
    """Sample cells from a random, noisy low-rank matrix as `{(i, j): value}`."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, rank)) @ rng.normal(size=(rank, n_cols))
    matrix += noise * rng.normal(size=matrix.shape)
    observed_indices = np.argwhere(rng.random(matrix.shape) < fill).tolist()
    return {(i, j): float(matrix[i, j]) for i, j in observed_indices}


def assert_rows(actual, expected, tolerance=1e-7):
    """Assert that rows are equal, ignoring order. Float tolerance is absolute below magnitude 1, otherwise relative."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_nearest(result_df, points, k):
    """Assert that `i, place, neighbor, distance` lists the `k` nearest neighbors of each point in `{i: vector}`."""
    ids = list(points)
    vectors = np.array(list(points.values()))
    results_by_id = _group_ranked_results(result_df)
    for index, i in enumerate(ids):
        distances = np.delete(np.linalg.norm(vectors - vectors[index], axis=1), index)
        pairs = [(row.distance, row.neighbor) for row in results_by_id[i]]
        assert pairs == sorted(set(pairs)) and i not in [
            neighbor for _, neighbor in pairs
        ]
        assert _is_close(
            [distance for distance, _ in pairs], np.sort(distances)[:k], 1e-9
        )
        assert all(
            _is_close(d, np.linalg.norm(vectors[index] - points[neighbor]), 1e-9)
            for d, neighbor in pairs
        )


def assert_top_gaps(result_df, matrix, estimate, k, tolerance=1e-9):
    """Assert that `i, place, j, value` lists the top `k` missing cells by estimate for each `DenseMatrix` row."""
    results_by_id = _group_ranked_results(result_df)
    for i, row in matrix.row.items():
        columns = [matrix.column[gap.j] for gap in results_by_id[i]]
        missing_mask = ~matrix.listed[row]
        assert (
            len(set(columns)) == len(columns) == min(k, missing_mask.sum())
            and missing_mask[columns].all()
        )
        assert results_by_id[i] == sorted(
            results_by_id[i], key=lambda gap: (-gap.value, gap.j)
        )
        assert _is_close(
            [gap.value for gap in results_by_id[i]], estimate[row, columns], tolerance
        )
        missing_mask[columns] = False
        max_excluded = estimate[row, missing_mask].max(initial=-np.inf)
        assert max_excluded <= estimate[row, columns].min(initial=np.inf) + tolerance


def _group_ranked_results(result_df):
    results_by_id = defaultdict(list)
    for row in sorted(result_df.collect()):
        results_by_id[row.i].append(row)
        assert row.place == len(results_by_id[row.i])
    return results_by_id


def _order(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, np.ndarray))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(expected, (tuple, list, np.ndarray)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
