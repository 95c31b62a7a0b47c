"""A low-rank model backed by DataFrames, with persistence, prediction and fold-in."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when, zeroifnull

from lacuna.errors import InputError
from lacuna.functions.arrays import create_local_df, times, to_matrix
from lacuna.functions.cells import has_valid_indices
from lacuna.functions.vectors import densify, weighted_dot, zeros
from lacuna.operators.algebra import fit_ridge_by_key, scale_columns
from lacuna.operators.cleaning import filter_observed_cells
from lacuna.operators.joins import skew_join
from lacuna.operators.lookup import OnUnknown, handle_unknown
from lacuna.operators.reshape import (
    MAX_ARRAY_LENGTH,
    COLUMNS_PER_RANGE,
    explode_column_ranges,
)
from lacuna.settings import BROADCAST_BYTES
from lacuna.sources.storage import Location, write_tables
from lacuna.sources.tables import WEIGHT_SCHEMA, read_table

EXTENT_SCHEMA = "last_column BIGINT"


def load_weights(spark: SparkSession, model_dir: str) -> tuple[float, ...]:
    """Load a saved model's weights, one per component, from its `factor_weights` table."""
    return tuple(
        sigma
        for _, sigma in sorted(read_table(spark, model_dir, "factor_weights").collect())
    )


def fold_in(
    cells: DataFrame,
    weights: Sequence[float],
    column_factors: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit row factors to each row's observed cells, holding the column factors fixed.

    Returns `i, n_cells, vec`. Cells in columns without factors are ignored. The ridge `penalty`
    makes the solution unique even for a row with a single cell.
    """
    samples = skew_join(
        filter_observed_cells(cells), scale_columns(column_factors, weights), "j"
    )
    return fit_ridge_by_key(samples, "i", [penalty] * len(weights))


@dataclass(frozen=True)
class Model:
    """Estimates cell (i, j) as the sum over c of row_factors[i][c] * weights[c] * column_factors[j][c].

    Both factor tables may be of any size. There is one weight per element of `vec`. A fitted model
    records the `last_column` of its matrix; columns up to that index without factors are treated as 0.
    """

    row_factors: DataFrame
    weights: tuple[float, ...]
    column_factors: DataFrame
    last_column: int | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Read the tables `row_factors`, `factor_weights`, `column_factors` and, if present, `extent`."""
        extent_path = f"{model_dir}/extent.parquet"
        last_column = (
            spark.read.schema(EXTENT_SCHEMA).parquet(extent_path).first()[0]
            if Location(spark, extent_path).exists()
            else None
        )
        rows, columns = (
            read_table(spark, model_dir, name)
            for name in ("row_factors", "column_factors")
        )
        return cls(rows, load_weights(spark, model_dir), columns, last_column)

    def save(self, model_dir: str) -> Self:
        """Publish the model's tables as one unit and return a model backed by the saved tables."""
        spark = self.row_factors.sparkSession
        factors = {
            "row_factors": self.row_factors,
            "column_factors": self.column_factors,
        }
        tables = {**factors, "factor_weights": self.weight_table().coalesce(1)}
        if self.last_column is not None:
            tables["extent"] = create_local_df(
                spark, [(self.last_column,)], EXTENT_SCHEMA
            )
        write_tables(spark, tables, model_dir)
        return replace(
            self, **{name: read_table(spark, model_dir, name) for name in factors}
        )

    def with_empty_columns(self) -> Self:
        """Return a copy of this fitted model with zero vectors as the factors of its empty columns."""
        all_columns = self.row_factors.sparkSession.range(self.last_column + 1).toDF(
            "j"
        )
        columns = all_columns.join(self.column_factors, "j", "left")
        return replace(
            self,
            column_factors=columns.withColumn("vec", coalesce("vec", zeros(self.rank))),
        )

    @property
    def rank(self) -> int:
        return len(self.weights)

    def weight_table(self) -> DataFrame:
        return create_local_df(
            self.row_factors.sparkSession, enumerate(self.weights), WEIGHT_SCHEMA
        )

    def coordinates(self) -> DataFrame:
        """Return each row's coordinates in the latent space: its factors scaled by the weights."""
        return scale_columns(self.row_factors, self.weights)

    def predict(self, requests: DataFrame, column: str = "value") -> DataFrame:
        """Add an estimate to each request, dropping unknown rows and columns. Supports streaming."""
        if self.last_column is not None:
            return self.predict_within(requests, lit(self.last_column), "drop", column)
        return self._with_factors(requests, "inner").select(
            *requests.columns, self._estimate().alias(column)
        )

    def answer(self, requests: DataFrame, column: str = "value") -> DataFrame:
        """Return every request with a `status`, and an estimate if the status is 'ok'. Supports streaming.

        The other statuses, in order of precedence, are 'invalid', 'unknown_row' and either 'beyond_width'
        or, if `last_column` is not set, 'unknown_column'.
        """
        status = when(~has_valid_indices(), "invalid").when(
            col("row_vec").isNull(), "unknown_row"
        )
        if self.last_column is None:
            status = status.when(
                col("column_vec").isNull(), "unknown_column"
            ).otherwise("ok")
        else:
            status = status.when(col("j") > self.last_column, "beyond_width").otherwise(
                "ok"
            )
        estimate = when(status == "ok", zeroifnull(self._estimate()))
        joined = self._with_factors(requests, "left")
        return joined.select(
            *requests.columns, status.alias("status"), estimate.alias(column)
        )

    def predict_within(
        self,
        requests: DataFrame,
        last_column: Column,
        on_unknown: OnUnknown,
        column: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Estimate requests for a matrix ending at `last_column`, treating columns without factors as 0.

        `by` lists additional join keys of the factors and requests, for tables that hold several models.
        """
        in_bounds = col("row_vec").isNotNull() & col("j").between(0, last_column)
        joined = self._with_factors(requests, "left", by)
        if on_unknown == "drop":
            # Filtering on the factor column lets Spark optimise that left join into an inner join.
            joined = joined.filter(in_bounds)
            on_unknown = "null"
        value = when(in_bounds, coalesce(self._estimate(), lit(0.0)))
        return handle_unknown(
            joined.select(*requests.columns, value.alias(column)), on_unknown, column
        )

    def reconstruct(self) -> DataFrame:
        """Reconstruct the matrix as dense rows, up to the last column. Columns without factors are 0."""
        spark = self.row_factors.sparkSession
        columns = self.column_factors.filter("j >= 0")
        min_last_column = -1 if self.last_column is None else self.last_column
        width = (
            columns.select(greatest(F.max("j"), lit(min_last_column))).first()[0] + 1
        )
        if width > MAX_ARRAY_LENGTH:
            raise InputError(
                f"rows of {width} estimates are too long for one Spark value; predict the wanted cells"
            )
        if 8 * width * self.rank > BROADCAST_BYTES.get(spark):
            return self._reconstruct_by_ranges(columns, width)
        factors = columns.toArrow()
        basis = np.zeros((width, self.rank))
        basis[factors["j"].to_numpy()] = (
            to_matrix(factors["vec"], self.rank) * self.weights
        )
        return times(self.row_factors, basis.T)

    def fold_in_new_rows(self, cells: DataFrame) -> DataFrame:
        """Apply `fold_in` to the rows that are not yet in the model."""
        unseen = skew_join(cells, self.row_factors.select("i"), "i", "left_anti")
        return fold_in(unseen, self.weights, self.column_factors)

    def _reconstruct_by_ranges(self, columns: DataFrame, width: int) -> DataFrame:
        """Join each row to each column range, then concatenate the resulting segments of estimates."""
        factors = expr(
            f"sort_array(collect_list(struct(j % {COLUMNS_PER_RANGE} AS j, vec))) AS factors"
        )
        ranges = columns.groupBy(expr(f"j - j % {COLUMNS_PER_RANGE} AS first")).agg(
            factors
        )
        rows = skew_join(
            explode_column_ranges(self.coordinates(), lit(width)),
            ranges,
            "first",
            "left",
        )
        dot = "aggregate(zip_with(vec, factor.vec, (a, b) -> a * b), 0D, (total, term) -> total + term)"
        estimates = expr(
            f"transform(factors, factor -> struct(factor.j AS j, {dot} AS value))"
        )
        rows = rows.withColumn(
            "pairs", coalesce(estimates, expr("array(struct(0L AS j, 0D AS value))"))
        )
        segments = rows.select(
            "i", "first", densify(col("pairs"), col("length")).alias("vec")
        )
        return segments.groupBy("i").agg(
            expr("flatten(sort_array(collect_list(struct(first, vec))).vec) AS vec")
        )

    def _with_factors(
        self, requests: DataFrame, how: str, by: Sequence[str] = ()
    ) -> DataFrame:
        with_rows = skew_join(
            requests,
            self.row_factors.selectExpr("i", *by, "vec AS row_vec"),
            ["i", *by],
            how,
        )
        return skew_join(
            with_rows,
            self.column_factors.selectExpr("j", *by, "vec AS column_vec"),
            ["j", *by],
            how,
        )

    def _estimate(self) -> Column:
        return weighted_dot("row_vec", self.weights, "column_vec")
