"""Matrix completion for text files: read data and request files, and write `i,j,value` predictions."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lacuna.errors import InputError
from lacuna.functions.arrays import create_local_df
from lacuna.methods.completion import TOLERANCE, TRACE_SCHEMA, get_trace_records
from lacuna.operators import validation
from lacuna.operators.cleaning import clean_cells
from lacuna.plans.matrix import Matrix, Shape, map_matrix_groups, build_group_filters
from lacuna.plans.recipe import Fit, Recipe
from lacuna.sources import text
from lacuna.sources.storage import ScratchTables, cached, durable, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "data_file STRING, last_column BIGINT, k INT, max_iter INT, refused BOOLEAN, pass_mse ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Method:
    """A base recipe, with rank and iteration limit overrides keyed by data file name suffix."""

    recipe: Recipe
    presets: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def follows_requests(self) -> bool:
        """Whether the fit depends on the requests. If so, the output has one line per request, in request order."""
        return self.recipe.refill == "requested"

    def recipe_for(self, data_file: str) -> Recipe:
        for suffix, (rank, passes) in self.presets.items():
            if data_file.endswith(suffix):
                return replace(self.recipe, rank=rank, passes=passes)
        return self.recipe


# Built-in methods with their ranks and iteration limits. Larger files use a higher rank and fewer iterations.
ONCE = Method(Recipe(rank=20))
REQUESTED = Method(Recipe(rank=20, passes=1, refill="requested"))
CONVERGED = Method(
    Recipe(rank=5, passes=50, tolerance=TOLERANCE),
    {"medium.csv": (15, 15), "large.csv": (25, 3)},
)

METHODS = {"once": ONCE, "requested": REQUESTED, "converged": CONVERGED}


@dataclass(frozen=True)
class CompletionResult:
    """The output of a matrix completion run on text lines.

    answers: `line_id, data_file, i, j, value` predictions for the request lines.
    report: per data file, its settings, whether it was rejected, and the MSE at the start of each iteration.
    """

    answers: DataFrame
    report: DataFrame


def complete_files(
    spark: SparkSession,
    data_path: str,
    request_path: str,
    output_path: str,
    method: Method = CONVERGED,
    strict: bool = False,
    single_file: bool = False,
) -> CompletionResult:
    """Complete a single matrix read from a file, folder or glob. See `complete_lines` for the outputs."""
    entry_lines = text.read_lines(spark, data_path)
    request_lines = text.read_lines(
        spark, request_path, numbered=method.follows_requests
    )
    request_lines = request_lines.withColumn("data_file", lit(data_path))
    return complete_lines(
        entry_lines,
        request_lines,
        output_path,
        method,
        strict,
        single_file,
        folder_per=None,
    )


def complete_lines(
    entry_lines: DataFrame,
    request_lines: DataFrame,
    output_path: str,
    method: Method = CONVERGED,
    strict: bool = False,
    single_file: bool = False,
    folder_per: str | None = "data_file",
) -> CompletionResult:
    """Complete each data file as a separate matrix. Both inputs have the columns `line_id, data_file, line`.

    Overwrites three folders under `output_path`:

    predictions: `i,j,value` text, partitioned by data file by default.
    quarantine: a table of malformed lines and duplicate cells with conflicting values.
    report: the `CompletionResult.report` table.

    A file with fewer columns than its rank is rejected and gets no predictions. An out-of-bounds request
    gets a null value if `method.follows_requests` is true, and is dropped otherwise.
    `strict` raises on any malformed line, duplicate entry, rejected file or null prediction. Files are
    fitted in groups of a few dozen, and the error is logged after each iteration.
    """
    parsed_requests = text.parse_requests(request_lines)
    requests = text.filter_valid_lines(parsed_requests)
    with cached(validation.tally_lines(text.parse_entries(entry_lines))) as entry_stats:
        entry_errors = text.resolve_error_locations(
            validation.find_rejected_entries(entry_stats, with_repeats=strict),
            entry_lines,
        )
        errors = validation.union_errors_by_source(
            entry_errors,
            text.resolve_error_locations(
                text.filter_invalid_lines(parsed_requests), request_lines
            ),
        )
        errors = write_table(errors, f"{output_path}/quarantine")
        if strict:
            text.raise_on_invalid_lines(errors)
        cells = validation.get_clean_file_cells(entry_stats)
        group_filters = build_group_filters(cells, "data_file")
        results = [
            _complete_group(
                cells.filter(predicate), requests.filter(predicate), method, strict
            )
            for predicate in group_filters
        ]
    predictions = reduce(DataFrame.union, (result.answers for result in results))
    report = reduce(DataFrame.union, (result.report for result in results))

    if strict and (out_of_bounds := predictions.filter("value IS NULL").first()):
        raise InputError(
            f"the requested cell ({out_of_bounds.i}, {out_of_bounds.j}) lies outside {out_of_bounds.data_file}"
        )
    order_by = "line_id" if method.follows_requests else None
    output = predictions.withColumn(
        "data_file", text.sanitize_folder_name(col("data_file"))
    )
    text.write_predictions(
        output, f"{output_path}/predictions", folder_per, order_by, single_file
    )
    return CompletionResult(
        predictions, write_table(report.coalesce(1), f"{output_path}/report")
    )


def parse_clean_cells(entry_lines: DataFrame) -> DataFrame:
    """Parse lines into clean `data_file, i, j, value` cells, dropping invalid lines without quarantining them."""
    return clean_cells(
        text.filter_valid_lines(text.parse_entries(entry_lines)), ["data_file"]
    )


def trace_convergence_by_file(
    entry_lines: DataFrame, method: Method = CONVERGED
) -> DataFrame:
    """Return each file's fit error at the start of each iteration as `data_file, iteration, sse, mse`."""

    def trace_group(cells: DataFrame) -> DataFrame:
        with Matrix(cells, "data_file", cache=False) as matrix:
            fits = _fit_files(matrix, method, strict=False)
        records = [
            (name, *record)
            for name, fit in fits.items()
            for record in get_trace_records(fit)
        ]
        return create_local_df(
            cells.sparkSession, records, f"data_file STRING, {TRACE_SCHEMA}"
        )

    return map_matrix_groups(parse_clean_cells(entry_lines), "data_file", trace_group)


def validate_lines(
    entry_lines: DataFrame, request_lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write and return every line that would fail a strict run or get no prediction, with its `reason`.

    The lines are parsed twice, which is cheaper than caching their text. Materializing the duplicate cells
    gives Spark accurate size statistics, so it can join them to the lines without shuffling the lines.
    """
    entries = text.parse_entries(entry_lines)
    requests = text.parse_requests(request_lines)
    with cached(validation.tally_lines(entries)) as entry_stats, ScratchTables(
        entry_lines.sparkSession
    ) as scratch:
        duplicates = scratch.table(
            "disputed", validation.find_duplicate_cells(entry_stats)
        )
        errors = validation.find_entry_errors(
            entries, duplicates
        ), validation.find_request_errors(requests, entry_stats)
        return write_table(validation.union_errors_by_source(*errors), quarantine_path)


def _complete_group(
    cells: DataFrame, requests: DataFrame, method: Method, strict: bool
) -> CompletionResult:
    with Matrix(
        cells, "data_file", requests if method.follows_requests else None, cache=False
    ) as matrix:
        fits = _fit_files(matrix, method, strict)
        predictions = durable(
            matrix.predict_each(
                fits, requests, "null" if method.follows_requests else "drop"
            )
        )
        report_rows = [
            _build_report_row(name, shape, method, fits.get(name))
            for name, shape in matrix.shapes.items()
        ]
    return CompletionResult(
        predictions, create_local_df(cells.sparkSession, report_rows, REPORT_SCHEMA)
    )


def _fit_files(matrix: Matrix, method: Method, strict: bool) -> dict[str, Fit]:
    recipes = {}
    for name, shape in matrix.shapes.items():
        recipe = method.recipe_for(name)
        if shape.width >= (recipe.rank or 1):
            recipes[name] = recipe
            continue
        message = f"{name} has {shape.width} columns, fewer than the rank {recipe.rank}"
        if strict:
            raise InputError(message)
        log.warning(message)
    return dict(zip(recipes, matrix.fit_each(list(recipes.items()))))


def _build_report_row(
    name: str, shape: Shape, method: Method, fit: Fit | None
) -> tuple:
    recipe = method.recipe_for(name)
    mse_history = [mse for _, _, mse in get_trace_records(fit)] if fit else []
    return name, shape.last_column, recipe.rank, recipe.passes, fit is None, mse_history
