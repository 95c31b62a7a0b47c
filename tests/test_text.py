"""Tests for reading and writing text files. The malformed lines are synthetic."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna import InputError
from lacuna.functions.arrays import create_local_df
from lacuna.sources import text
from lacuna.sources.tables import CELL_SCHEMA, LINE_SCHEMA
from tests.helpers import assert_rows, make_cells_df, configured, read_output_lines

ENTRY_LINES = {
    "0,0,1.0,extra,fields": (0, 0, 1.0),
    "+007,0012,-1.5E-4": (7, 12, -1.5e-4),
    "1,2,  +.5 ": (1, 2, 0.5),
    "1,2,5.,": (1, 2, 5.0),
    "1,2,1e-999": (1, 2, 0.0),
    f"{'0' * 30}{2**63 - 1},0,0": (2**63 - 1, 0, 0.0),
    "": "short",
    "1;2;3": "short",
    "1,2": "short",
    ",,": "bad_index",
    "row,col,value": "bad_index",
    "-1,2,3": "bad_index",
    "1, 2,3": "bad_index",
    "1.0,2,3": "bad_index",
    '"1","2","3"': "bad_index",
    "１,2,3": "bad_index",
    "1\u2028,2,3": "bad_index",
    f"{2**63},0,0": "bad_index",
    "1,2,": "bad_value",
    "1,2,NaN": "bad_value",
    "1,2,-Infinity": "bad_value",
    "1,2,1e999": "bad_value",
    "1,2,3d": "bad_value",
    "1,2,\t3": "bad_value",
    "1,2,.": "bad_value",
    f"1,2,{'1' * 100_000}x": "bad_value",
}


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    lines_df = create_local_df(
        spark,
        [(line_id, "f", line) for line_id, line in enumerate(ENTRY_LINES)],
        LINE_SCHEMA,
    )
    parsed = {
        row.line: row.reason or (row.i, row.j, row.value)
        for row in text.parse_entries(lines_df).collect()
    }
    assert parsed == ENTRY_LINES


def test_read_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("i,j,value\r\n0,1,2.5\r\n0,1,2.5\r\n3,4\r\n")
    path = str(tmp_path / "cells.csv")
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows(
        text.read_entries(spark, path, quarantine_path), [(0, 1, 2.5), (0, 1, 2.5)]
    )
    assert_rows(
        spark.read.parquet(quarantine_path).select("line", "reason"),
        [("i,j,value", "bad_index"), ("3,4", "short")],
    )
    assert_rows(
        text.read_requests(spark, path, quarantine_path), [(0, 1), (0, 1), (3, 4)]
    )


@pytest.mark.parametrize("read", [text.read_entries, text.read_requests])
def test_read_error_reports_invalid_line_when_strict_or_without_quarantine(
    spark, tmp_path, read
):
    (tmp_path / "cells.csv").write_text("0,1,2\noops\n")
    for options in ({}, {"quarantine": f"{tmp_path}/quarantine", "strict": True}):
        with pytest.raises(InputError, match="oops"):
            read(spark, str(tmp_path / "cells.csv"), **options)


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    for name, line_ids in {
        "a": range(1, 10),
        "b": range(10, 3000),
        "c": range(3000, 3200),
    }.items():
        (tmp_path / name).write_text("".join(f"{line_id}\n" for line_id in line_ids))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = text.read_lines(spark, str(tmp_path), numbered=True)
        assert_rows(
            lines_df.select("line_id", "line"),
            [(line_id, str(line_id)) for line_id in range(1, 3200)],
        )


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_doubles_round_trip_exactly(spark, tmp_path_factory, values):
    cells = [
        (i, 2**63 - 1, value)
        for i, value in enumerate(
            [*values, 5e-324, sys.float_info.max, 2e23, 0.1 + 0.2]
        )
    ]
    path = str(tmp_path_factory.mktemp("out"))
    assert_rows(
        text.write_predictions(make_cells_df(spark, cells), path), cells, tolerance=0
    )
    assert_rows(text.read_entries(spark, path, strict=True), cells, tolerance=0)


def test_overwrite_moves_previous_output_to_hidden_backup(spark, tmp_path):
    for name, value in (("first", 0.25), ("second", 0.5)):
        predictions_df = create_local_df(
            spark, [(name, 1, 2, value)], f"name STRING, {CELL_SCHEMA}"
        )
        assert_rows(
            text.write_predictions(
                predictions_df, f"{tmp_path}/out", folder_per="name"
            ),
            [(name, 1, 2, value)],
        )
    assert read_output_lines(tmp_path / "out") == ["1,2,0.5"]
    assert [
        read_output_lines(backup_dir) for backup_dir in tmp_path.glob("_out.replaced-*")
    ] == [["1,2,0.25"]]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="not an earlier output"):
            text.write_predictions(make_cells_df(spark, [(1, 2, 0.5)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("folder_per", [None, "name"])
def test_output_is_sorted_by_order_column(spark, tmp_path, folder_per, single_file):
    shuffled_df = (
        spark.range(3000).selectExpr("id * 7919 % 3000 AS place").repartition(5)
    )
    predictions_df = shuffled_df.selectExpr(
        "*",
        "if(place < 1100, 'a', 'b') AS name",
        "-place AS i",
        "0L AS j",
        "1D AS value",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        text.write_predictions(
            predictions_df, str(tmp_path), folder_per, "place", single_file
        )
    assert read_output_lines(tmp_path) == [
        f"{-position},0,1.0" for position in range(3000)
    ]
    assert (
        len(list(tmp_path.rglob("part-*"))) == (2 if folder_per else 1)
    ) == single_file
