"""Test matrix completion on text files and the CLI. All malformed lines are synthetic."""

import pytest

from lacuna import InputError, Recipe
from lacuna.cli import find_jobs, main
from lacuna.functions.arrays import create_local_df
from lacuna.methods.files import CONVERGED, Method, complete_files, complete_lines
from lacuna.sources.tables import LINE_SCHEMA
from tests.dense import DenseMatrix
from tests.helpers import (
    assert_rows,
    configured,
    make_low_rank_cells,
    read_output_lines,
)

CELLS = make_low_rank_cells(30, 8, 2)
REQUESTS = [(29, 7), (3, 1), (99, 0), (3, 1), (0, 8), (10, 0)]
TWO_PASSES = Method(Recipe(2, passes=2))
REFILL_REQUESTED = Method(Recipe(2, passes=1, refill="requested"))


def prepare_job_paths(job_dir, more_entries=(), requests=REQUESTS):
    """Write the input files and return the data, requests and output paths."""
    entries = [
        *(f"{i},{j},{value!r}" for (i, j), value in CELLS.items()),
        *more_entries,
    ]
    (job_dir / "data.csv").write_text("\n".join(entries))
    (job_dir / "requests.csv").write_text("\n".join(f"{i},{j}" for i, j in requests))
    return (
        str(job_dir / "data.csv"),
        str(job_dir / "requests.csv"),
        str(job_dir / "out"),
    )


def read_predictions(job_dir):
    fields = (
        line.split(",") for line in read_output_lines(job_dir / "out" / "predictions")
    )
    return [(int(i), int(j), float(value) if value else None) for i, j, value in fields]


def test_quarantines_bad_records_and_reports_error_per_pass(spark, tmp_path):
    result = complete_files(
        spark, *prepare_job_paths(tmp_path, ["junk", "50,1,1", "50,1,2"]), TWO_PASSES
    )
    matrix = DenseMatrix(CELLS)
    estimates = matrix.estimates(2, 2)
    assert_rows(read_predictions(tmp_path), matrix.answers(estimates[-1], REQUESTS))
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "reason", "line", "i", "j", "copies"
    )
    assert_rows(
        quarantine_df,
        [("short", "junk", None, None, None), ("conflict", None, 50, 1, 2)],
    )
    mse_per_pass = [matrix.sse(estimate) / len(CELLS) for estimate in estimates[:-1]]
    assert_rows(result.report.drop("data_file"), [(7, 2, 2, False, mse_per_pass)])


@pytest.mark.parametrize(
    "method", [TWO_PASSES, REFILL_REQUESTED], ids=["unordered", "in request order"]
)
def test_quarantine_records_source_file_and_line_number(spark, tmp_path, method):
    _, requests_path, output_path = prepare_job_paths(
        tmp_path, requests=[(0, 0), (1, 1), ("x", 2)]
    )
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a.csv").write_text(
        (tmp_path / "data.csv").read_text() + "\nlate junk"
    )
    (tmp_path / "parts" / "b.csv").write_text("60,1,1\njunk\n50,1,2.5\n50,1,-1")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        complete_files(
            spark, str(tmp_path / "parts"), requests_path, output_path, method
        )
    quarantine_df = spark.read.parquet(f"{output_path}/quarantine")
    assert_rows(
        quarantine_df.selectExpr(
            "split_part(data_file, '/', -1)", "line_id", "line", "lowest", "highest"
        ),
        [
            ("a.csv", len(CELLS) + 1, "late junk", None, None),
            ("b.csv", 2, "junk", None, None),
            ("b.csv", 3, None, -1.0, 2.5),
            ("requests.csv", 3, "x,2", None, None),
        ],
    )


def test_batched_fitting_processes_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lacuna.plans.matrix.MATRICES_PER_GROUP", 2)
    entries_df = create_local_df(
        spark,
        [(file_id, f"{file_id}.csv", f"0,0,{file_id + 1}") for file_id in range(5)],
        LINE_SCHEMA,
    )
    requests_df = create_local_df(
        spark, [(file_id, f"{file_id}.csv", "0,0") for file_id in range(6)], LINE_SCHEMA
    )
    result = complete_lines(entries_df, requests_df, str(tmp_path), Method(Recipe(1)))
    assert_rows(
        result.answers.select("data_file", "value"),
        [(f"{file_id}.csv", file_id + 1.0) for file_id in range(5)],
    )
    assert result.report.count() == 5


def test_refill_requested_outputs_every_request_in_order(spark, tmp_path):
    complete_files(spark, *prepare_job_paths(tmp_path), REFILL_REQUESTED)
    assert [(i, j, value is None) for i, j, value in read_predictions(tmp_path)] == [
        (i, j, i == 99 or j == 8) for i, j in REQUESTS
    ]


@pytest.mark.parametrize(
    ("more_entries", "requests", "method", "message"),
    [
        (["junk"], [(0, 0)], TWO_PASSES, "short"),
        (["50,1,1", "50,1,1"], [(0, 0)], TWO_PASSES, "repeat"),
        ([], [("x", 0)], TWO_PASSES, "bad_index"),
        ([], [(0, 0)], Method(Recipe(9)), "fewer than the rank"),
        ([], [(99, 0)], REFILL_REQUESTED, r"requested cell \(99, 0\)"),
    ],
)
def test_strict_mode_fails_before_writing_predictions(
    spark, tmp_path, more_entries, requests, method, message
):
    with pytest.raises(InputError, match=message):
        complete_files(
            spark,
            *prepare_job_paths(tmp_path, more_entries, requests),
            method,
            strict=True,
        )
    assert not (tmp_path / "out" / "predictions").exists()


@pytest.mark.parametrize(
    ("name", "preset"),
    [("large.csv", (25, 3)), ("medium.csv", (15, 15)), ("large.txt", (5, 50))],
)
def test_file_name_selects_preset(name, preset):
    recipe = CONVERGED.recipe_for(name)
    assert (recipe.rank, recipe.passes, recipe.tolerance) == (*preset, 0.01)


def test_cli_complete_writes_predictions_and_fails_when_rank_exceeds_width(
    spark, tmp_path
):
    paths = prepare_job_paths(tmp_path)
    assert (
        main(["complete", *paths, "--method", "once", "--rank", "3", "--single-file"])
        == 0
    )
    matrix = DenseMatrix(CELLS)
    assert_rows(
        read_predictions(tmp_path), matrix.answers(matrix.estimates(3, 0)[0], REQUESTS)
    )
    assert main(["complete", *paths, "--method", "once"]) == 1
    assert read_predictions(tmp_path) == []


def test_cli_runs_and_lists_jobs(spark, data_root, tmp_path, capsys):
    assert (
        main(["run", "matrix_shape", f"{data_root}/sf0.001", "--result", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1
    assert main(["run", "matrix_shape", f"{data_root}/sf0.001", "--strict"]) == 1
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
