"""Matrix completion: estimate the missing cells of a matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lacuna.functions.arrays import create_local_df
from lacuna.operators.cleaning import filter_observed_cells
from lacuna.operators.joins import skew_join
from lacuna.operators.lookup import OnUnknown, filter_in_bounds_requests
from lacuna.operators.profile import compute_column_means
from lacuna.operators.reshape import to_dense_rows
from lacuna.plans.matrix import Matrix
from lacuna.plans.recipe import Fit, Recipe
from lacuna.sources.storage import cached, durable, write_table

# A completion has converged once the mean squared error on its observed cells is below this.
TOLERANCE = 0.01

# Residuals whose root mean square is below this are floating-point error, not outliers.
EXACT_FIT_TOLERANCE = 1e-9

TRACE_SCHEMA = "iteration INT, sse DOUBLE, mse DOUBLE"


def complete(
    cells: DataFrame,
    requests: DataFrame,
    recipe: Recipe,
    on_unknown: OnUnknown = "drop",
    progress: str | None = None,
) -> DataFrame:
    """Fit a model using `recipe` and add its prediction to each request as `value`, even for observed cells.

    If a `progress` checkpoint directory is given, an interrupted run resumes after its last saved iteration.
    """
    with Matrix(
        cells, requests=requests if recipe.refill == "requested" else None
    ) as matrix:
        return durable(matrix.fit(recipe, progress).predict(requests, on_unknown))


def complete_once(
    cells: DataFrame,
    requests: DataFrame,
    rank: int = 20,
    on_unknown: OnUnknown = "drop",
) -> DataFrame:
    """Predict from a single decomposition, treating missing cells as 0."""
    return complete(cells, requests, Recipe(rank), on_unknown)


def complete_requested(
    cells: DataFrame,
    requests: DataFrame,
    rank: int = 20,
    passes: int = 1,
    on_unknown: OnUnknown = "error",
) -> DataFrame:
    """Impute the requested missing cells and refit. All other missing cells remain 0."""
    return complete(
        cells, requests, Recipe(rank, passes, refill="requested"), on_unknown
    )


def complete_iterative(
    cells: DataFrame,
    requests: DataFrame,
    rank: int = 5,
    passes: int = 50,
    zero_is_missing: bool = True,
    on_unknown: OnUnknown = "drop",
    progress: str | None = None,
) -> DataFrame:
    """Impute all missing cells and refit for a fixed number of iterations. The fit is independent of the requests."""
    return complete(
        cells,
        requests,
        Recipe(rank, passes, zero_is_missing=zero_is_missing),
        on_unknown,
        progress,
    )


def complete_converged(
    cells: DataFrame,
    requests: DataFrame,
    rank: int = 5,
    passes: int = 50,
    tolerance: float = TOLERANCE,
    zero_is_missing: bool = True,
    on_unknown: OnUnknown = "drop",
) -> DataFrame:
    """Impute all missing cells and refit until the MSE on observed cells is below `tolerance`, up to `passes` times."""
    return complete(
        cells,
        requests,
        Recipe(rank, passes, tolerance, zero_is_missing=zero_is_missing),
        on_unknown,
    )


def complete_centered(
    cells: DataFrame, requests: DataFrame, rank: int, passes: int
) -> DataFrame:
    """Complete the mean-centered matrix, so that sparse rows fall back to the column means instead of 0."""
    with cached(cells):
        observed_df = filter_observed_cells(cells)
        means = compute_column_means(observed_df)
        centered_df = skew_join(observed_df, means, "j").selectExpr(
            "i", "j", "value - mean AS value"
        )
        with Matrix(centered_df) as matrix:
            model = matrix.fit(Recipe(rank, passes, zero_is_missing=False)).model
            predictions = skew_join(
                model.answer(filter_in_bounds_requests(requests, cells)),
                means,
                "j",
                "left",
            )
            return durable(
                predictions.select(
                    *requests.columns, expr("nvl(value, 0) + nvl(mean, 0) AS value")
                )
            )


def complete_robust(
    cells: DataFrame, requests: DataFrame, rank: int, passes: int, threshold: float
) -> DataFrame:
    """Fit once to detect outliers, then complete the matrix with those outliers treated as missing."""
    recipe = Recipe(rank, passes)
    with cached(cells):
        flagged_df = cells.join(
            find_outlier_cells(cells, recipe, threshold).select("i", "j", "score"),
            ["i", "j"],
            "left",
        )
        # Zero out outliers so they are imputed as missing while their rows and columns stay in the matrix.
        return complete(
            flagged_df.selectExpr("i", "j", "if(score IS NULL, value, 0D) AS value"),
            requests,
            recipe,
        )


def get_trace_records(fit: Fit) -> list[tuple[int, float, float | None]]:
    """Return `(iteration, sse, mse)` for each completed iteration, measured at the start of that iteration."""
    return [
        (iteration, errors.sse, errors.mse)
        for iteration, errors in enumerate(fit.errors[: fit.passes])
    ]


def convergence_trace(cells: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the training error per iteration, as `iteration, sse, mse`."""
    with Matrix(cells) as matrix:
        return create_local_df(
            cells.sparkSession, get_trace_records(matrix.fit(recipe)), TRACE_SCHEMA
        )


def impute_matrix(cells: DataFrame, rank: int, passes: int, path: str) -> DataFrame:
    """Write the full completed matrix as a table `i, vec, n_filled`, preserving all input values, including zeros."""
    with Matrix(cells) as matrix:
        estimates = matrix.fit(
            Recipe(rank, passes, zero_is_missing=False)
        ).model.reconstruct()
        rows = to_dense_rows(cells, gap=None).join(
            estimates.withColumnRenamed("vec", "estimate").hint("merge"), "i"
        )
        imputed_df = rows.selectExpr(
            "i",
            "zip_with(vec, estimate, (listed, guess) -> nvl(listed, guess)) AS vec",
            "CAST(size(vec) - size(array_compact(vec)) AS BIGINT) AS n_filled",
        )
        return write_table(imputed_df, path)


def find_outlier_cells(cells: DataFrame, recipe: Recipe, threshold: float) -> DataFrame:
    """Return the observed cells whose outlier score exceeds `threshold`, as `i, j, value, estimate, score`.

    The score is the absolute residual divided by the RMSE over all observed cells.
    """
    with Matrix(cells) as matrix:
        predictions = matrix.fit(recipe).model.predict(
            filter_observed_cells(cells, recipe.zero_is_missing), "estimate"
        )
        with cached(predictions):
            rmse = (
                predictions.selectExpr("sqrt(avg(pow(value - estimate, 2)))").first()[0]
                or 0.0
            )
            score = (
                expr("abs(value - estimate)") / rmse
                if rmse >= EXACT_FIT_TOLERANCE
                else lit(0.0)
            )
            return durable(
                predictions.withColumn("score", score).filter(col("score") > threshold)
            )
