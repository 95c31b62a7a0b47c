"""Preparation of matrix cells for fitting, and execution plan selection by column count."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from lacuna.errors import InputError
from lacuna.functions.arrays import create_local_df, collect_vectors
from lacuna.functions.vectors import zeros
from lacuna.operators.joins import skew_join
from lacuna.operators.lookup import OnUnknown
from lacuna.operators.model import Model
from lacuna.plans.blocks import RowBlocks
from lacuna.plans.broadcast import BroadcastProducts, SparseRows
from lacuna.plans.krylov import panel_width
from lacuna.plans.narrow import (
    MAX_DENSE_ELEMENTS,
    NarrowRun,
    ReplayState,
    build_factor_tables,
    fit_narrow,
)
from lacuna.plans.products import Products
from lacuna.plans.progress import FitCheckpoint
from lacuna.plans.recipe import Fit, Recipe
from lacuna.plans.tiled import TiledProducts
from lacuna.plans.wide import fit_wide
from lacuna.session import limit_arrow_batch_size
from lacuna.settings import BROADCAST_BYTES, NARROW_COLUMNS
from lacuna.sources.storage import ScratchTables, cached

# The matrix name used when the input contains a single matrix.
DEFAULT_MATRIX_NAME = ""

# The broadcast size check assumes at least this many vectors, to allow for ids and other per-column data.
MIN_VECTORS = 8

# Approximate number of matrices fitted at a time. Every task holds the columns and bases of each one.
MATRICES_PER_GROUP = 32

CELL_CAST_EXPRS = ("bigint(i) AS i", "bigint(j) AS j", "double(value) AS value")


@dataclass(frozen=True)
class Shape:
    """The size of a matrix. Only used columns take up space, however large their indices are."""

    n_cells: int = 0
    used_columns: int = 0
    last_column: int = -1

    @property
    def width(self) -> int:
        return self.last_column + 1


class Matrix:
    """Cleaned matrix cells, cached for reuse across fits.

    Use it as a context manager. Fitted models depend on its resources, so write or checkpoint
    anything derived from them before the context exits.

    by: a string column that splits the cells into separate matrices, whose fits share scans.
    requests: the cells to impute for recipes with `refill='requested'`; also has the `by` column.
    start: a warm-start model whose estimates replace the first decomposition.
    cache: false if the cells are a cheap view of data that is already cached or stored.
    narrow_columns: maximum column count for direct decomposition; overrides `spark.lacuna.narrowColumns`.
    """

    def __init__(
        self,
        cells: DataFrame,
        by: str | None = None,
        requests: DataFrame | None = None,
        start: Model | None = None,
        cache: bool = True,
        narrow_columns: int | None = None,
    ):
        if by and start:
            raise InputError("a starting model fits a single matrix")
        self.spark = cells.sparkSession
        self._name = (col(by) if by else lit(DEFAULT_MATRIX_NAME)).alias("matrix")
        self._requests = requests
        self._start = start
        self._cache = cache
        self._narrow_limit = (
            NARROW_COLUMNS.get(self.spark) if narrow_columns is None else narrow_columns
        )
        self._runs: dict[Fit, NarrowRun] = {}
        self._resources = ExitStack()
        self._named_cells = cells.select(self._name, *map(expr, CELL_CAST_EXPRS))
        self.cells = cells

    def __enter__(self) -> Self:
        self._resources.enter_context(limit_arrow_batch_size(self.spark))
        if self._cache:
            self._resources.enter_context(cached(self.cells))
        return self

    def __exit__(self, *_: object) -> None:
        self._resources.close()

    @cached_property
    def shapes(self) -> dict[str, Shape]:
        """The shape of each non-empty matrix."""
        totals_df = self._census.groupBy("matrix").agg(
            F.sum("n_cells"), count("*"), F.max("j")
        )
        return {name: Shape(*sizes) for name, *sizes in totals_df.collect()}

    @property
    def shape(self) -> Shape:
        return self._shape(DEFAULT_MATRIX_NAME)

    @property
    def is_narrow(self) -> bool:
        return DEFAULT_MATRIX_NAME in self._narrow_columns

    def load(self) -> None:
        """Materialize the data shared by all fits, so the first fit's timing excludes this setup."""
        if self.is_narrow:
            self._narrow_blocks.frame.count()

    def fit(self, recipe: Recipe, checkpoint_dir: str | None = None) -> Fit:
        """Fit one recipe. With `checkpoint_dir`, each pass is saved and an interrupted run is resumed."""
        return self._run([(DEFAULT_MATRIX_NAME, recipe)], checkpoint_dir)[0]

    def fit_all(self, recipes: Sequence[Recipe]) -> list[Fit]:
        """Fit several recipes. On a narrow matrix, this takes only as many scans as the longest fit."""
        return self._run([(DEFAULT_MATRIX_NAME, recipe) for recipe in recipes])

    def fit_each(self, tasks: Sequence[tuple[str, Recipe]]) -> list[Fit]:
        """Fit each (matrix name, recipe) pair. All narrow matrices share scans."""
        return self._run(tasks)

    def predict_each(
        self,
        fits: Mapping[str, Fit],
        requests: DataFrame,
        on_unknown: OnUnknown = "drop",
    ) -> DataFrame:
        """Apply `Fit.predict` to requests keyed by the `by` column. Requests for unfitted matrices are dropped.

        The factors of all fits are unioned into one pair of tables, so the requests are joined only once.
        """
        rank = max((len(fit.weights) for fit in fits.values()), default=0)
        replays = [self._runs[fit].replay for fit in fits.values() if fit in self._runs]
        factor_tables = [
            _label_factors(name, fit.model, rank)
            for name, fit in fits.items()
            if fit not in self._runs
        ]
        if replays or not factor_tables:
            factor_tables.append(
                build_factor_tables(self._narrow_blocks, replays, rank)
            )
        row_factors, column_factors = (
            reduce(DataFrame.unionByName, dfs) for dfs in zip(*factor_tables)
        )
        last_columns = ((name, fit.last_column) for name, fit in fits.items())
        last_columns = create_local_df(
            self.spark, last_columns, "matrix STRING, last_column BIGINT"
        )
        named_requests = requests.select("*", self._name).join(last_columns, "matrix")
        combined_model = Model(row_factors, (1.0,) * rank, column_factors)
        predictions = combined_model.predict_within(
            named_requests, col("last_column"), on_unknown, "value", by=["matrix"]
        )
        return predictions.select(*requests.columns, "value")

    def products(
        self,
        recipe: Recipe,
        name: str = DEFAULT_MATRIX_NAME,
        start: Model | None = None,
    ) -> Products:
        """Return a linear operator for iterative solvers: broadcast if a whole panel fits, otherwise tiled."""
        shape = self._shape(name)
        rank = max(recipe.rank or shape.used_columns, start.rank if start else 0)
        if rows := self.sparse_rows(panel_width(rank), name, start):
            return BroadcastProducts(rows, recipe, start)
        cells, column_counts = (
            df.filter(col("matrix") == name)
            for df in (self._marked_cells, self._census)
        )
        scratch = self._resources.enter_context(ScratchTables(self.spark))
        size = (shape.n_cells, shape.used_columns, panel_width(rank))
        tiled = TiledProducts(
            cells, column_counts.drop("matrix"), size, recipe, start, scratch
        )
        return self._resources.enter_context(closing(tiled))

    def sparse_rows(
        self,
        n_vectors: int,
        name: str = DEFAULT_MATRIX_NAME,
        start: Model | None = None,
    ) -> SparseRows | None:
        """Return rows to scan against `n_vectors` column vectors, or None if those exceed the broadcast limit."""
        shape = self._shape(name)
        if 8 * shape.used_columns * max(n_vectors, MIN_VECTORS) > BROADCAST_BYTES.get(
            self.spark
        ):
            return None
        columns, counts = self._local_census([name])[name]
        return self._resources.enter_context(
            closing(SparseRows(self._marked_cells, name, columns, counts, start))
        )

    def _run(
        self, tasks: Sequence[tuple[str, Recipe]], checkpoint_dir: str | None = None
    ) -> list[Fit]:
        if self._start and (
            checkpoint_dir or not all(recipe.passes for _, recipe in tasks)
        ):
            raise InputError(
                "a fit from a starting model needs at least one pass and cannot be resumed"
            )
        fits, runs = [], []
        for name, recipe in tasks:
            is_narrow = name in self._narrow_columns
            settings = (replace(recipe, time_limit=None), is_narrow)
            checkpoint = (
                FitCheckpoint(checkpoint_dir, self._marked_cells, settings)
                if checkpoint_dir
                else None
            )
            if is_narrow:
                runs.append(self._narrow_run(name, recipe, checkpoint))
                fits.append(runs[-1].fit)
            else:
                fits.append(self._wide_fit(name, recipe, checkpoint))
        if runs:
            fit_narrow(self._narrow_blocks, runs)
        return fits

    def _narrow_run(
        self, name: str, recipe: Recipe, checkpoint: FitCheckpoint | None
    ) -> NarrowRun:
        columns = self._narrow_columns[name]
        start = self._start
        basis = np.zeros((len(columns), 0))
        if start:
            basis = collect_vectors(start.column_factors, "j", columns, start.rank)
        fit = Fit(
            recipe, self._shape(name).last_column, warm=start is not None, name=name
        )
        self._runs[fit] = NarrowRun(
            fit,
            ReplayState(str(len(self._runs)), name, columns, recipe, basis),
            checkpoint,
        )
        return self._runs[fit]

    def _wide_fit(
        self, name: str, recipe: Recipe, checkpoint: FitCheckpoint | None
    ) -> Fit:
        fit = Fit(
            recipe,
            self._shape(name).last_column,
            warm=self._start is not None,
            name=name,
        )
        refits = checkpoint.refits() if checkpoint else []
        for refit in refits:
            fit.record_errors(refit.errors)
            fit.record_decomposition(refit.sigma)
        fit_wide(
            self.products(recipe, name, checkpoint.model() if refits else self._start),
            fit,
            checkpoint,
        )
        return fit

    def _shape(self, name: str) -> Shape:
        return self.shapes.get(name, Shape())

    @cached_property
    def _census(self) -> DataFrame:
        """Cell counts `matrix, j, n_cells` per used column, including empty columns from a warm-start model."""
        occurrences = self._named_cells.select("matrix", "j", lit(1).alias("n"))
        if self._start:
            last_column = self.cells.selectExpr("coalesce(max(j), -1)").first()[0]
            start_factors = self._start.column_factors.filter(
                col("j").between(0, last_column)
            )
            occurrences = occurrences.unionByName(
                start_factors.select(self._name, "j", lit(0).alias("n"))
            )
        return self._resources.enter_context(
            cached(occurrences.groupBy("j", "matrix").agg(F.sum("n").alias("n_cells")))
        )

    def _local_census(
        self, names: Sequence[str]
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Collect each matrix's sorted column indices and cell counts, which must fit on the driver."""
        counts = self._census.filter(col("matrix").isin(*names)).toArrow().sort_by("j")
        by_matrix = {
            name: counts.filter(pc.equal(counts["matrix"], name)) for name in names
        }
        return {
            name: (table["j"].to_numpy(), table["n_cells"].to_numpy())
            for name, table in by_matrix.items()
        }

    @cached_property
    def _marked_cells(self) -> DataFrame:
        """The cells `matrix, i, j, value`, plus a null-valued row for each requested cell in a used column."""
        if self._requests is None:
            return self._named_cells
        requested_cells = (
            self._requests.select(self._name, "i", "j").dropna().distinct()
        )
        requested_cells = skew_join(
            requested_cells, self._census, ["j", "matrix"], "left_semi"
        )
        return self._named_cells.unionByName(requested_cells, allowMissingColumns=True)

    @cached_property
    def _narrow_columns(self) -> dict[str, np.ndarray]:
        names = [
            name
            for name in self.shapes or [DEFAULT_MATRIX_NAME]
            if self._shape(name).used_columns <= self._narrow_limit
        ]
        return (
            {name: columns for name, (columns, _) in self._local_census(names).items()}
            if names
            else {}
        )

    @cached_property
    def _narrow_blocks(self) -> RowBlocks:
        columns = self._narrow_columns
        n_cells = sum(self._shape(name).n_cells for name in columns)
        rows_per_block = max(
            256, MAX_DENSE_ELEMENTS // max([1, *map(len, columns.values())])
        )
        blocks = RowBlocks(
            self._marked_cells, columns, n_cells, rows_per_block, self._start
        )
        return self._resources.enter_context(closing(blocks))


def build_group_filters(cells: DataFrame, by: str) -> list[Column]:
    """Build filters that hash-partition the matrices keyed by `by` into groups small enough for one `Matrix`."""
    n_groups = math.ceil(
        cells.select(approx_count_distinct(by)).first()[0] / MATRICES_PER_GROUP
    )
    return (
        [pmod(xxhash64(by), n_groups) == group for group in range(n_groups)]
        if n_groups > 1
        else [lit(True)]
    )


def map_matrix_groups(
    cells: DataFrame, by: str, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` to each matrix group's cached cells and union the results, which `func` must materialize."""
    with cached(cells):
        return reduce(
            DataFrame.union,
            [
                func(cells.filter(condition))
                for condition in build_group_filters(cells, by)
            ],
        )


def _label_factors(name: str, model: Model, rank: int) -> tuple[DataFrame, ...]:
    """Return a model's coordinates and column factors, zero-padded to `rank` and labelled with the matrix name."""
    column_exprs = {"matrix": lit(name), "vec": concat("vec", zeros(rank - model.rank))}
    return tuple(
        df.withColumns(column_exprs)
        for df in (model.coordinates(), model.column_factors)
    )
