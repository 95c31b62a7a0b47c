"""Tests for recovery from interrupted fits and writes."""

import uuid
from types import SimpleNamespace

import pytest

from lacuna import Fit, InputError, Recipe
from lacuna.methods.completion import complete
from lacuna.plans import blocks, broadcast
from lacuna.plans.progress import FitCheckpoint
from lacuna.sources.storage import ScratchTables, cached, get_shared_folder
from lacuna.sources.tables import CELL_SCHEMA
from lacuna.sources.versions import VersionedTable
from tests.dense import DenseMatrix
from tests.helpers import (
    Stopped,
    assert_rows,
    make_cells_df,
    make_low_rank_cells,
    make_requests_df,
)

MATRIX = make_low_rank_cells(20, 8, 2)
REQUESTS = [(i, i % 8) for i in range(20)]


def expected(cells, recipe):
    dense = DenseMatrix(cells)
    return dense.answers(dense.estimates(recipe.rank, recipe.passes)[-1], REQUESTS)


def test_interrupted_fit_resumes_from_last_checkpoint(
    spark, plan, tmp_path, monkeypatch
):
    recipe = Recipe(2, passes=3)
    original_save = FitCheckpoint.save
    attempts = []

    def save_or_crash(checkpoint, pass_number, *args):
        attempts.append(pass_number)
        if attempts == [0, 1, 2]:
            raise Stopped
        original_save(checkpoint, pass_number, *args)

    monkeypatch.setattr(FitCheckpoint, "save", save_or_crash)
    cells_df = make_cells_df(spark, MATRIX)
    requests_df = make_requests_df(spark, REQUESTS)
    with pytest.raises(Stopped):
        complete(cells_df, requests_df, recipe, progress=str(tmp_path))
    for _ in range(2):
        assert_rows(
            complete(
                cells_df.repartition(3), requests_df, recipe, progress=str(tmp_path)
            ),
            expected(MATRIX, recipe),
        )
    assert attempts == [0, 1, 2, 2, 3]


def test_checkpoint_is_ignored_when_cells_or_recipe_change(spark, tmp_path):
    modified_cells = {**MATRIX, next(iter(MATRIX)): 50.0}
    for cells, recipe in [
        (MATRIX, Recipe(2, 2)),
        (modified_cells, Recipe(2, 2)),
        (MATRIX, Recipe(3, 2)),
    ]:
        predictions_df = complete(
            make_cells_df(spark, cells),
            make_requests_df(spark, REQUESTS),
            recipe,
            progress=str(tmp_path),
        )
        assert_rows(predictions_df, expected(cells, recipe))


@pytest.fixture
def lost_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all cached blocks and shuffle outputs after every pass."""
    jsc = spark.sparkContext._jsc
    original_record = Fit.record_decomposition
    spark_env = jsc.sc().env()
    first_shuffle_id = jsc.sc().newShuffleId()

    def drop_state_and_record(fit, sigma):
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        tracker = spark_env.mapOutputTracker()
        for shuffle_id in filter(
            tracker.containsShuffle, range(first_shuffle_id, jsc.sc().newShuffleId())
        ):
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        return original_record(fit, sigma)

    monkeypatch.setattr(Fit, "record_decomposition", drop_state_and_record)


@pytest.mark.parametrize("plan", ["broadcast"], indirect=True)
def test_lost_blocks_are_recomputed_from_last_checkpoint(
    spark, plan, lost_executors, monkeypatch
):
    original_durable = blocks.durable
    checkpoint_calls = []
    monkeypatch.setattr(
        blocks, "durable", lambda df: checkpoint_calls.append(1) or original_durable(df)
    )
    monkeypatch.setattr(broadcast, "STATES_PER_CHECKPOINT", 3)
    recipe = Recipe(2, passes=4)
    assert_rows(
        complete(
            make_cells_df(spark, MATRIX), make_requests_df(spark, REQUESTS), recipe
        ),
        expected(MATRIX, recipe),
    )
    assert len(checkpoint_calls) == 2


def test_fit_recovers_from_executor_loss_after_every_pass(spark, plan, lost_executors):
    recipe = Recipe(2, passes=1)
    assert_rows(
        complete(
            make_cells_df(spark, MATRIX), make_requests_df(spark, REQUESTS), recipe
        ),
        expected(MATRIX, recipe),
    )


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), CELL_SCHEMA)
    assert table.read_newest().isEmpty()
    table.write(make_cells_df(spark, [(0, 0, 1.0)]), table.next_number())

    def write_and_crash(path):
        make_cells_df(spark, [(0, 0, 2.0)]).write.parquet(path)
        raise Stopped

    with pytest.raises(Stopped):
        table.publish(table.next_number(), write_and_crash)
    assert_rows(table.read_newest(), [(0, 0, 1.0)])
    for value in (3.0, 4.0):
        table.write(make_cells_df(spark, [(0, 0, value)]), 1)
    assert_rows(table.read_all(), [(0, 0, 1.0), (0, 0, 3.0)])


def test_scratch_cleanup_removes_only_its_own_tables(spark, shared):
    name = uuid.uuid4().hex
    with ScratchTables(spark) as other_scratch:
        other_df = other_scratch.table(name, spark.range(5))
        with ScratchTables(spark) as scratch:
            for n_rows in (3, 4):
                assert scratch.table(name, spark.range(n_rows)).count() == n_rows
                assert len(list(shared.glob(f"lacuna/*{name}*"))) == 2
        assert other_df.count() == 5
    assert not list(shared.glob(f"lacuna/*{name}*"))


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
