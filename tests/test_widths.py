"""Test jobs on very wide matrices and very long vectors."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from lacuna.jobs import preparation, profiling, steps, streams
from tests import dense as brute
from tests.helpers import assert_rows, make_low_rank_cells
from tests.tables import rows_with_schema

HIGH_COLUMN_INDEX = 2**18
CELLS = {(0, 0): 1.0, (0, HIGH_COLUMN_INDEX): 2.0, (1, 1): 3.0, (1, 5000): 0.0}


@pytest.fixture
def folder_with(data_root, tmp_path):
    def write_tables(part=0, **tables):
        for name, rows in tables.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            template = pq.read_schema(
                f"{data_root}/sf0.001/{name}.parquet"
            ).empty_table()
            pq.write_table(
                rows_with_schema(template, rows),
                tmp_path / f"{name}.parquet" / f"part-{part}.parquet",
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def far_folder(folder_with):
    return folder_with(
        known_cells=[(*cell, value) for cell, value in CELLS.items()],
        prior_rows=[(0, [7.0, 8.0]), (1, [9.0] * (HIGH_COLUMN_INDEX + 9))],
        cell_requests=[
            (1, 1, HIGH_COLUMN_INDEX),
            (2, 0, 0),
            (3, 1, HIGH_COLUMN_INDEX + 1),
            (4, 0, 2),
        ],
        row_factors=[(0, [1.0, 2.0]), (1, [0.0, 1.0])],
        column_factors=[
            (-1, [1.0, 1.0]),
            (3, [1.0, 0.0]),
            (4, [0.0, 1.0]),
            (HIGH_COLUMN_INDEX, [1.0, 1.0]),
        ],
        factor_weights=[(0, 10.0), (1, 1.0)],
    )


def make_dense_row(values_by_index, fill_value=0.0):
    row = np.full(HIGH_COLUMN_INDEX + 1, fill_value)
    row[list(values_by_index)] = list(values_by_index.values())
    return row


def assert_dense_rows_close(result_df, *expected_rows):
    assert np.allclose(
        np.stack(result_df.toArrow().sort_by("i")["vec"].to_numpy()),
        expected_rows,
        rtol=0,
        atol=1e-9,
    )


def test_list_gaps_handles_high_column_index(spark, far_folder):
    gaps = preparation.list_gaps(spark, far_folder).toArrow()
    cell_counts = np.zeros((2, HIGH_COLUMN_INDEX + 1), int)
    np.add.at(cell_counts, (gaps["i"].to_numpy(), gaps["j"].to_numpy()), 1)
    np.add.at(cell_counts, tuple(zip(*CELLS)), 1)
    assert (cell_counts == 1).all()


@pytest.mark.parametrize("shape", [(600, 519), (30, 9000)])
def test_rank_spectrum_returns_all_singular_values_with_many_columns(
    spark, folder_with, shape
):
    cells = make_low_rank_cells(*shape, 4, fill=0.1)
    sigma_squared = (
        np.linalg.svd(brute.DenseMatrix(cells).values, compute_uv=False) ** 2
    )
    expected = zip(
        range(1, 600),
        np.sqrt(sigma_squared),
        np.cumsum(sigma_squared) / sigma_squared.sum(),
    )
    input_dir = folder_with(
        known_cells=[(*cell, value) for cell, value in cells.items()]
    )
    assert_rows(profiling.rank_spectrum(spark, input_dir), expected)


def make_mixed_length_vectors():
    rng = np.random.default_rng(0)
    lengths = [30] * 40 + [4097] + [30] * 40 + [5000]
    return [rng.normal(size=length).astype(np.float32).tolist() for length in lengths]


def test_stream_svd_handles_long_vectors(spark, folder_with, tmp_path):
    vectors = make_mixed_length_vectors()
    for part, (start, stop) in enumerate([(0, 30), (30, 50), (50, 81), (81, 82)]):
        input_dir = folder_with(part, prior_rows=list(enumerate(vectors))[start:stop])
        _, sigma, right_vectors = brute.components(brute.pad_vectors(vectors[:stop]), 5)
        assert_rows(
            streams.stream_svd(spark, input_dir, f"{tmp_path}/out"),
            zip(range(5), sigma, right_vectors.T),
            1e-6,
        )
