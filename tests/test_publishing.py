"""Test that outputs and models are overwritten atomically and that saving a model preserves its predictions."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from lacuna import Matrix, Model, Recipe
from lacuna.sources.storage import Location, write_table
from tests.helpers import (
    Stopped,
    assert_rows,
    make_cells_df,
    make_low_rank_cells,
    make_requests_df,
)

# Column 3 is empty.
CELLS = {
    (i, j): value for (i, j), value in make_low_rank_cells(20, 6, 2).items() if j != 3
}


def inject_failure(df):
    return df.filter(raise_error(lit("stopped for the test")).isNull())


@pytest.fixture
def saved(spark, tmp_path):
    with Matrix(make_cells_df(spark, CELLS)) as matrix:
        matrix.fit(Recipe(2)).model.save(f"{tmp_path}/model")
    return f"{tmp_path}/model"


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(PySparkException):
        write_table(inject_failure(spark.range(9)), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_failed_commit_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    def rename_or_crash(location, path):
        if getattr(location, "path", None):
            raise Stopped
        original_rename(location, path)

    write_table(spark.range(3), f"{tmp_path}/out")
    original_rename = Location.rename
    monkeypatch.setattr(Location, "rename", rename_or_crash)
    with pytest.raises(Stopped):
        write_table(spark.range(9), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3 and [
        path.name for path in tmp_path.iterdir()
    ] == ["out"]


def test_failed_model_save_leaves_all_tables_unchanged(spark, saved):
    model = Model.load(spark, saved)
    expected = model.reconstruct().collect()
    with pytest.raises(PySparkException):
        replace(
            model,
            row_factors=model.row_factors.limit(1),
            column_factors=inject_failure(model.column_factors),
        ).save(saved)
    assert_rows(Model.load(spark, saved).reconstruct(), expected)


def test_reloaded_model_predicts_zero_for_empty_column(spark, saved):
    model = Model.load(spark, saved)
    requests_df = make_requests_df(spark, [(1, 3), (1, 6), (99, 3), (1, -1)])
    expected = [
        (1, 3, "ok", 0.0),
        (1, 6, "beyond_width", None),
        (99, 3, "unknown_row", None),
        (1, -1, "invalid", None),
    ]
    assert_rows(model.answer(requests_df), expected)
    assert_rows(model.predict(requests_df), [(1, 3, 0.0)])
