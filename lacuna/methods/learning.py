"""Models trained only on the given cells, for matrices too sparse to initialise missing values with zeros."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from lacuna.functions.arrays import create_local_df
from lacuna.functions.vectors import build_vector, weighted_dot, zeros
from lacuna.operators.joins import skew_join
from lacuna.plans.alternating import run_als, solve_offsets
from lacuna.sources.storage import cached, write_tables
from lacuna.sources.tables import read_table

# Column factors are initialised uniformly at random in [-INIT_SCALE, INIT_SCALE].
INIT_SCALE = 0.5

SUMMARY_SCHEMA = "mean DOUBLE, rank INT"


@dataclass(frozen=True)
class BiasModel:
    """Predicts a cell as the global mean, plus row and column biases, plus the dot product of their factors.

    `rows` is `i, vec` and `columns` is `j, vec`; each `vec` is the bias followed by `rank` latent factors.
    Unseen rows and columns default to zero vectors, so every cell has an estimate unless `mean` is None.
    """

    mean: float | None
    rank: int
    rows: DataFrame
    columns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        mean, rank = read_table(spark, path, "summary").first()
        return cls(
            mean,
            rank,
            read_table(spark, path, "row_terms"),
            read_table(spark, path, "column_terms"),
        )

    def save(self, path: str) -> None:
        spark = self.rows.sparkSession
        summary = create_local_df(spark, [(self.mean, self.rank)], SUMMARY_SCHEMA)
        write_tables(
            spark,
            {"row_terms": self.rows, "column_terms": self.columns, "summary": summary},
            path,
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return every request with an added `estimate` column."""
        joined = skew_join(
            requests, self.rows.selectExpr("i", "vec AS row_vec"), "i", "left"
        )
        joined = skew_join(
            joined, self.columns.selectExpr("j", "vec AS column_vec"), "j", "left"
        )
        joined = joined.withColumns(
            {
                name: coalesce(name, zeros(self.rank + 1))
                for name in ("row_vec", "column_vec")
            }
        )
        dot_product = weighted_dot("row_vec", [0.0] + [1.0] * self.rank, "column_vec")
        estimate = (
            lit(self.mean).cast("double")
            + expr("row_vec[0] + column_vec[0]")
            + dot_product
        )
        return joined.select(*requests.columns, estimate.alias("estimate"))


def fit_biases(
    cells: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6
) -> BiasModel:
    """Fit row and column biases by least squares with L2 regularisation of strength `penalty`.

    Uses conjugate gradient with the given relative `tolerance`. Each iteration scans the cells once.
    """
    with cached(cells):
        mean, centered = _mean_center(cells)
        return BiasModel(mean, 0, *solve_offsets(centered, float(penalty), tolerance))


def fit_factors(
    cells: DataFrame,
    rank: int = 6,
    sweeps: int = 5,
    penalty: float = 3.0,
    bias_penalty: float = 2.0,
) -> BiasModel:
    """Fit biases and latent factors by alternating least squares (Koren, Bell and Volinsky, 2009).

    MLlib's ALS has no bias terms, supports only 32-bit ids and sends all cells of a column to one task.
    Here a column's normal equations are aggregated across tasks, so hot columns do not cause skew.
    """
    with cached(cells):
        mean, centered = _mean_center(cells)
        random_factors = (
            f"xxhash64(j, {c}) / pow(2, 63) * {INIT_SCALE}D" for c in range(rank)
        )
        initial_vec = build_vector(
            [f"sum(value) / (count(*) + {float(bias_penalty)}D)", *random_factors]
        )
        initial_columns = centered.groupBy("j").agg(initial_vec.alias("vec"))
        rows, columns = run_als(
            centered, initial_columns, [bias_penalty] + [penalty] * rank, max(1, sweeps)
        )
        return BiasModel(mean or 0.0, rank, rows, columns)


def _mean_center(cells: DataFrame) -> tuple[float | None, DataFrame]:
    mean = cells.select(avg("value")).first()[0]
    return mean, cells.withColumn("value", col("value") - (mean or 0.0))
