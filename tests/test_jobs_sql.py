"""Jobs with a reference SQL query must match its result and write the same rows they return."""

import pytest

from lacuna.jobs import preparation, steps
from lacuna.operators.cleaning import merge_updates
from lacuna.sources import text
from lacuna.sources.tables import read_table
from tests.helpers import assert_rows


def test_holdout_files_can_be_read_as_inputs(spark, tables, tmp_path):
    split_rows = preparation.holdout_split(
        spark, tables.folder, str(tmp_path)
    ).collect()
    train, test = (
        [row[:3] for row in split_rows if row.part_of == split_name]
        for split_name in ("train", "test")
    )
    assert_rows(text.read_entries(spark, f"{tmp_path}/data"), train, 0)
    assert_rows(text.read_entries(spark, f"{tmp_path}/truth"), test, 0)
    assert_rows(
        text.read_requests(spark, f"{tmp_path}/requests"), [cell[:2] for cell in test]
    )


def test_merging_cell_updates_is_idempotent(spark, tables, tmp_path):
    merged_df = preparation.merge_cell_updates(spark, tables.folder, str(tmp_path))
    assert_rows(
        preparation.merge_cell_updates(spark, tables.folder, str(tmp_path)),
        merged_df.collect(),
    )
    assert_rows(
        merge_updates(merged_df, read_table(spark, tables.folder, "cell_updates")),
        merged_df.collect(),
    )
