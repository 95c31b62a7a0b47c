"""Tests for jobs on a wide matrix whose columns span multiple blocks."""

import time

import numpy as np
import pytest

from lacuna import Matrix, Recipe
from lacuna.functions.arrays import create_vector_df
from lacuna.plans import parcels, tiles
from lacuna.plans.krylov import panel_width
from lacuna.plans.products import init_random_vectors
from lacuna.settings import BROADCAST_BYTES, NARROW_COLUMNS
from lacuna.sources.storage import ScratchTables
from tests.dense import DenseMatrix
from tests.helpers import (
    make_cells_df,
    configured,
    make_low_rank_cells,
    make_requests_df,
)

TILED_CONF = {NARROW_COLUMNS.key: 0, BROADCAST_BYTES.key: 0}

CELLS = make_low_rank_cells(30, 14, 3, fill=0.6)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(tiles, "MOST_COLUMNS", 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("wide")
    make_cells_df(spark, CELLS).write.parquet(f"{path}/wide_cells.parquet")
    make_requests_df(spark, [(3, j) for j in range(14)]).write.parquet(
        f"{path}/wide_requests.parquet"
    )
    return str(path)


def test_lowest_column_id_breaks_sign_ties_across_blocks(spark):
    column_ids = 2**62 + np.arange(14)
    # Vector c has entries of equal magnitude from column c onward, and only the first is negative.
    tied_vectors = np.tri(14) - 2 * np.eye(14)
    vectors = np.hstack([tied_vectors, -tied_vectors, 0.5 - 2 * np.eye(14)])
    with configured(spark, TILED_CONF), Matrix(
        make_cells_df(spark, [(0, j, 1.0) for j in column_ids.tolist()])
    ) as matrix:
        products = matrix.products(Recipe(1))
        signs = products.signs(
            products.from_frame(create_vector_df(spark, "j", column_ids, vectors), 42)
        )
    assert signs.tolist() == [-1.0] * 14 + [1.0] * 14 + [-1.0] * 14


def list_shuffle_files(spark):
    files = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {path for path in files.mkString("\n").splitlines() if "/shuffle_" in path}


def test_panel_is_stored_in_small_blocks_and_leaves_no_shuffle_files(
    spark, monkeypatch
):
    monkeypatch.undo()
    cells_df = spark.range(12_000).selectExpr("id % 7 AS i", "id AS j", "1D AS value")
    width = panel_width(20)
    with configured(spark, TILED_CONF), Matrix(cells_df) as matrix:
        products = matrix.products(Recipe(20))
        files_before = list_shuffle_files(spark)
        panel, gram = products.keep(products.random(width))
        (source,) = panel.terms
        assert (
            max(
                size
                for (size,) in source.parcels.selectExpr("length(content)").collect()
            )
            < 5 * 2**20
        )
        deadline = time.monotonic() + 10
        while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert list_shuffle_files(spark) <= files_before
    vectors = init_random_vectors(np.arange(12_000), np.ones(12_000), width)
    np.testing.assert_allclose(gram, vectors.T @ vectors, atol=1e-8)


def test_messages_are_serialized_in_small_batches():
    messages = parcels.serialize_messages(
        (partition, "terms", np.full(2**16, partition)) for partition in range(30)
    )
    assert max(batch.nbytes for batch in messages.to_batches()) < 3 * 2**20
    assert [
        (partition, terms.mean())
        for partition, _, terms in parcels.deserialize_messages(messages)
    ] == [(partition, partition) for partition in range(30)]


def test_rows_sharing_columns_are_colocated_in_one_tile(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MOST_COLUMNS", 200)
    # Each of 200 groups of 16 rows fills its own four columns. Hash partitioning would spread a group over all four tiles.
    cells_df = spark.range(12_800).selectExpr(
        "id DIV 4 AS i", "id DIV 64 * 4 + id % 4 AS j", "1D AS value"
    )
    with configured(spark, TILED_CONF), Matrix(cells_df) as matrix:
        products = matrix.products(Recipe(1))
        normal_product = products.normal(
            products.from_frame(
                create_vector_df(spark, "j", np.arange(800), np.ones((800, 1))), 1
            )
        )
        (source,) = normal_product.terms
        column_ids, terms = map(
            np.concatenate,
            zip(
                *(
                    payload
                    for _, _, payload in parcels.deserialize_messages(
                        source.parcels.toArrow()
                    )
                )
            ),
        )
    assert sorted(column_ids) == list(range(800)) and (terms == 64).all()


@pytest.fixture
def block_bytes(small_blocks, monkeypatch):
    """Record the block sizes, in bytes, of every stored panel under the production size limits."""
    monkeypatch.undo()
    original_table, sizes = ScratchTables.table, []

    def table_spy(scratch, name, df, **options):
        stored_df = original_table(scratch, name, df, **options)
        if name == "panel":
            sizes.extend(
                size for (size,) in stored_df.selectExpr("length(content)").collect()
            )
        return stored_df

    monkeypatch.setattr(ScratchTables, "table", table_spy)
    return sizes
