"""Streams that arrive shuffled, in several batches, and with a crash between two steps of a batch."""

import shutil
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lacuna import Model, Recipe
from lacuna.functions.arrays import create_local_df, create_vector_df
from lacuna.jobs import streams
from lacuna.operators.cleaning import CHANGES_SCHEMA, latest, filter_valid_updates
from lacuna.operators.model import fold_in
from lacuna.sources.tables import CELL_SCHEMA, read_table, stream_table
from lacuna.sources.versions import PartedTable, UpsertTable, Versions
from lacuna.streaming.factors import ModelRefresher, RowFoldInJob
from lacuna.streaming.monitoring import EVENT_SCHEMA, OutcomeMonitor
from lacuna.streaming.serving import LatestModelServer
from tests.helpers import Stopped, assert_rows, make_cells_df, configured

STREAMING_INPUT_TABLES = {
    streams.stream_ingest_entries: ["entry_lines"],
    streams.stream_upsert_cells: ["cell_updates"],
    streams.stream_serve_requests: ["cell_requests"],
    streams.stream_model_error: ["cell_updates"],
    streams.stream_request_outcomes: ["cell_requests", "cell_updates"],
    streams.stream_fold_in: ["cell_updates"],
    streams.stream_svd: ["prior_rows"],
}
NUM_BATCHES = 3


class IncrementalTableFeed:
    """A copy of the tables in which some start out empty and gain a random part of their rows at a time."""

    def __init__(self, source, folder, names):
        shutil.copytree(
            source, folder, ignore=lambda *_: [f"{name}.parquet" for name in names]
        )
        self.folder = str(folder)
        self._tables = {
            folder / f"{name}.parquet": pq.read_table(f"{source}/{name}.parquet")
            for name in names
        }

    def deliver(self, part):
        for path, table in self._tables.items():
            path.mkdir(exist_ok=True)
            rows = np.random.default_rng(0).permutation(table.num_rows)[
                part::NUM_BATCHES
            ]
            pq.write_table(table.take(rows), path / f"part-{part}.parquet")


@pytest.fixture(scope="module")
def whole(tables):
    return tables.folder


@pytest.mark.parametrize("job", STREAMING_INPUT_TABLES, ids=lambda job: job.__name__)
def test_order_batches_and_restarts_change_nothing(spark, whole, tmp_path, job):
    feed = IncrementalTableFeed(whole, tmp_path / "tables", STREAMING_INPUT_TABLES[job])
    output = tmp_path / "out"
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        for part in range(NUM_BATCHES):
            feed.deliver(part)
            result = job(spark, feed.folder, str(output))
            if part == 1:
                # Without its commit record the batch runs again, as after a crash just before it ended.
                for record in ("1", ".1.crc"):
                    (output / "checkpoint" / "commits" / record).unlink()
    assert_rows(result, job(spark, whole).collect(), 1e-9)


@pytest.mark.parametrize(
    "job",
    [streams.stream_ingest_entries, streams.stream_fold_in],
    ids=lambda job: job.__name__,
)
def test_a_crash_between_two_tables_of_a_batch(
    spark, whole, tmp_path, monkeypatch, job
):
    add, attempts = Versions.add, []

    def add_or_stop(versions, number, write):
        attempts.append(versions.path)
        if len(attempts) == 2:
            raise Stopped
        add(versions, number, write)

    monkeypatch.setattr(Versions, "add", add_or_stop)
    with pytest.raises(StreamingQueryException):
        job(spark, whole, str(tmp_path))
    assert_rows(job(spark, whole, str(tmp_path)), job(spark, whole).collect(), 1e-9)
    assert attempts.count(attempts[0]) == 1


def test_each_request_gets_the_model_that_was_newest_when_it_came(
    spark, whole, tmp_path
):
    feed = IncrementalTableFeed(
        whole, tmp_path / "tables", ["cell_updates", "cell_requests"]
    )
    entries = read_table(spark, whole, "known_cells")
    refresher = ModelRefresher(
        spark,
        f"{tmp_path}/refit",
        entries,
        Recipe(3),
        refit_passes=1,
        batches_per_refit=2,
    )
    server = LatestModelServer(spark, f"{tmp_path}/serve", refresher.models)
    expected = []
    for part, version in enumerate([0, 2, 2]):
        feed.deliver(part)
        refresher.catch_up(stream_table(spark, feed.folder, "cell_updates"))
        server.catch_up(stream_table(spark, feed.folder, "cell_requests"))
        arrived = pq.read_table(
            f"{feed.folder}/cell_requests.parquet/part-{part}.parquet"
        )
        expected += [
            (request, version) for request in arrived["request_id"].to_pylist()
        ]
    assert_rows(server.answers().select("request_id", "model_version"), expected)


def test_snapshots_bound_what_a_reader_opens(spark, tmp_path):
    newest = partial(latest, keys=["i"], order=["batch"])
    table = UpsertTable(
        spark, str(tmp_path), CELL_SCHEMA, newest, batches_per_snapshot=2
    )
    for number in range(5):
        table.upsert(
            make_cells_df(spark, [(number, 0, 0.0), (99, 0, float(number))]), number
        )
    assert_rows(
        table.read(), [*((number, 0, 0.0) for number in range(5)), (99, 0, 4.0)]
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_a_batch_reads_and_compacts_only_the_parts_that_it_touches(spark, tmp_path):
    table = PartedTable(
        spark, str(tmp_path), CELL_SCHEMA, col("i"), "j", DataFrame.distinct
    )
    table.add(make_cells_df(spark, [(-5, 0, 0.0)]), 0)
    untouched = table.read([-5]).inputFiles()
    for number in range(1, 35):
        assert sorted(
            table.add(
                make_cells_df(spark, [(0, number % 2, 0.0), (number, 0, 0.0)]), number
            )
        ) == [0, number]
    assert (
        table.read([-5]).inputFiles() == untouched
        and len(table.read([0]).inputFiles()) == 3
    )
    assert_rows(
        table.read().distinct(), [(0, 1, 0.0), *((i, 0, 0.0) for i in [-5, *range(35)])]
    )


@pytest.fixture
def parts_read(monkeypatch):
    """For each read of stored runs, the parts that it opens."""
    read, opened = PartedTable._read_runs, []

    def noting(table, runs):
        opened.append({int(run.rpartition("=")[2]) for run in runs})
        return read(table, runs)

    monkeypatch.setattr(PartedTable, "_read_runs", noting)
    return opened


def test_a_late_measurement_costs_only_its_own_day(spark, tmp_path, parts_read):
    """Batch n has a request of day n and one of day 0, and the measurements for those of the batch before."""

    def event(j, day, request_id=None, update_id=None):
        slot = 24 * day + 12
        return (
            0,
            j,
            slot,
            slot * 3600 * 10**6,
            request_id,
            update_id,
            None if update_id is None else 5.0,
        )

    rows, columns = (
        create_vector_df(spark, key, np.arange(99), np.ones((99, 1))) for key in "ij"
    )
    monitor = OutcomeMonitor(spark, str(tmp_path), Model(rows, (2.0,), columns))
    for n in range(1, 35):
        events = [
            event(n, n, n),
            event(50 + n, 0, 50 + n),
            event(n - 1, n - 1, None, n),
            event(49 + n, 0, None, n),
        ]
        parts_read.clear()
        monitor.process(create_local_df(spark, events, EVENT_SCHEMA), n)
        assert set().union(*parts_read) == {0, n - 1, n}
    assert_rows(
        monitor.outcomes(),
        [(offset + n, n + 1, 5.0, 2.0) for offset in (0, 50) for n in range(1, 34)],
    )


def test_a_change_reads_only_the_part_of_its_row(
    spark, tmp_path, monkeypatch, parts_read
):
    monkeypatch.setattr("lacuna.streaming.factors.PART_CELLS", 10)
    monkeypatch.setattr("lacuna.sources.versions.MOST_RUNS", 3)
    entries = make_cells_df(spark, [(i, 0, 2.0) for i in range(50)])
    folder = RowFoldInJob(
        spark,
        str(tmp_path),
        entries,
        (1.0,),
        create_vector_df(spark, "j", np.arange(2), np.ones((2, 1))),
    )
    # The second change of row 7 is older than its first, and loses although it comes after a compaction.
    for number, (i, j, value, day) in enumerate(
        [(7, 1, 4.0, 9), (8, 0, None, 9), (7, 5, 1.0, 9), (7, 1, 99.0, 1)]
    ):
        change = (
            i,
            j,
            number,
            value is None,
            value,
            datetime(2026, 3, day, tzinfo=UTC),
        )
        folder.process(create_local_df(spark, [change], CHANGES_SCHEMA), number)
    assert {len(parts) for parts in parts_read} == {1}
    assert_rows(folder.factors(), [(7, 2, [2.0]), (8, 0, [0.0])])


def make_two_column_folder(spark, folder, entries):
    columns = create_vector_df(spark, "j", np.arange(2), np.ones((2, 1)))
    return RowFoldInJob(
        spark, str(folder), make_cells_df(spark, entries), (1.0,), columns
    )


def make_valid_updates_df(spark, changes):
    """The valid ones of `i, j, update_id, value, day`, where a value of None deletes the cell."""
    records = [
        (
            i,
            j,
            update_id,
            value is None,
            value,
            day and datetime(2026, 3, day, tzinfo=UTC),
        )
        for i, j, update_id, value, day in changes
    ]
    return filter_valid_updates(create_local_df(spark, records, CHANGES_SCHEMA))


def test_a_row_is_summed_where_its_winners_are_picked(
    spark, tmp_path, monkeypatch, capsys
):
    def explained(*arguments):
        folded = fold_in(*arguments)
        folded.explain()
        return folded

    monkeypatch.setattr("lacuna.streaming.factors.fold_in", explained)
    make_two_column_folder(spark, tmp_path, [(0, 0, 2.0)]).process(
        make_valid_updates_df(spark, [(0, 1, 0, 4.0, 1)]), 0
    )
    after_winners, _ = capsys.readouterr().out.split("Window ", 1)
    assert "partial_sum" in after_winners and "Exchange" not in after_winners


@pytest.mark.parametrize("longest_row", [1, 2], ids=["wide", "narrow"])
def test_a_long_row_does_not_meet_in_one_task(
    spark, tmp_path, monkeypatch, longest_row
):
    loads = []

    def counting(cells, *model):
        loads.extend(
            n
            for _, n in cells.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return fold_in(cells, *model)

    monkeypatch.setattr("lacuna.streaming.factors.LONGEST_ROW", longest_row)
    monkeypatch.setattr("lacuna.streaming.factors.fold_in", counting)
    folder = make_two_column_folder(spark, tmp_path, [(0, j, 2.0) for j in range(1000)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        folder.process(make_valid_updates_df(spark, [(0, 1, 0, 4.0, 1)]), 0)
    assert max(loads) < 250
    assert_rows(folder.factors(), [(0, 2, [2.0])])


@pytest.mark.parametrize("longest_row", [1, 2], ids=["wide", "narrow"])
def test_folding_in_odd_entries_and_changes(spark, tmp_path, monkeypatch, longest_row):
    monkeypatch.setattr("lacuna.streaming.factors.LONGEST_ROW", longest_row)
    # The faults are made up for the test: repeats, conflicts, nulls and columns that the model lacks.
    entries = [
        (0, 0, 2.0),
        (0, 0, 2.0),
        (1, 0, 1.0),
        (1, 0, 9.0),
        (2, 0, None),
        (3, 0, 5.0),
        (None, 0, 1.0),
    ]
    valid = [
        (0, 1, 1, 4.0, 2),
        (0, 1, 2, 9.0, 1),
        (1, 1, 3, 6.0, 1),
        (2, 7, 4, 1.0, 1),
        (3, 0, 5, None, 1),
    ]
    invalid = [(None, 0, 6, 1.0, 1), (4, None, 7, 1.0, 1), (5, 0, 8, 1.0, None)]
    folder = make_two_column_folder(spark, tmp_path, entries)
    for number, changes in enumerate([valid + valid + invalid, invalid, []]):
        folder.process(make_valid_updates_df(spark, changes), number)
    assert_rows(
        folder.factors(), [(0, 2, [2.0]), (1, 1, [3.0]), (2, 0, [0.0]), (3, 0, [0.0])]
    )
