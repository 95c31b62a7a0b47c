"""Hyperparameter tuning: select a method, rank and iteration count by holdout error.

Holdout cells are masked and scored during the training scans, so all candidates in a search share
those scans and predictions are never joined to a ground truth table.
"""

import itertools
import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile_approx

from lacuna.functions.arrays import create_local_df
from lacuna.functions.cells import DEFAULT_HOLDOUT, Holdout
from lacuna.methods.completion import TOLERANCE
from lacuna.operators.cleaning import filter_observed_cells
from lacuna.operators.joins import skew_join
from lacuna.operators.lookup import filter_in_bounds_requests
from lacuna.operators.profile import compute_column_means
from lacuna.plans.matrix import Matrix, map_matrix_groups
from lacuna.plans.recipe import UNLIMITED, Fit, Recipe
from lacuna.sources.storage import cached, durable

# Holdout errors within this relative tolerance count as a tie.
TIE_TOLERANCE = 1e-9

# A run with no iteration limit stops after this many iterations without improvement in holdout error.
EARLY_STOPPING_PATIENCE = 5

# Bin width for grouping rows by their number of observed cells.
SUPPORT_BIN_WIDTH = 5

# Minimum number of holdout cells for a support bin to get its own error margin.
MIN_SCORED_CELLS = 30

SCORE_SCHEMA = (
    "k INT, max_iter INT, passes INT, n_scored BIGINT, mse DOUBLE, rmse DOUBLE"
)


def sweep_settings(
    cells: DataFrame,
    param_grid: Sequence[tuple[int, int]],
    holdout: Holdout = DEFAULT_HOLDOUT,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Fit and score each (rank, iteration limit) pair, stopping early on convergence.

    The fits run together, so `seconds` is an upper bound on the runtime of a standalone fit.
    """
    recipes = [
        Recipe(*params, TOLERANCE, zero_is_missing=zero_is_missing, holdout=holdout)
        for params in param_grid
    ]
    with Matrix(cells) as matrix:
        fits = matrix.fit_all(recipes)
    records = [(*_score(fit), fit.seconds[-1]) for fit in fits]
    return create_local_df(
        cells.sparkSession, records, f"{SCORE_SCHEMA}, seconds DOUBLE"
    )


def cross_validate_rank(
    cells: DataFrame, ranks: Sequence[int], passes: int, n_folds: int
) -> DataFrame:
    """Cross-validate each rank, returning its RMSE on each fold and its mean RMSE across folds."""
    trials = list(itertools.product(ranks, range(n_folds)))
    with Matrix(cells) as matrix:
        fits = matrix.fit_all(
            [
                Recipe(rank, passes, holdout=Holdout(n_folds, fold))
                for rank, fold in trials
            ]
        )
    metrics_by_trial = {trial: fit.errors[-1] for trial, fit in zip(trials, fits)}
    records = []
    for (rank, fold), metrics in metrics_by_trial.items():
        scores = [
            other.holdout_rmse
            for (k, _), other in metrics_by_trial.items()
            if k == rank and other.n_scored
        ]
        records.append(
            (
                rank,
                fold,
                metrics.n_scored,
                metrics.holdout_rmse,
                fmean(scores) if scores else None,
            )
        )
    return create_local_df(
        cells.sparkSession,
        records,
        "k INT, fold INT, n_scored BIGINT, rmse DOUBLE, mean_rmse DOUBLE",
    )


def holdout_curve(
    cells: DataFrame, rank: int, passes: int, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return the training and holdout MSE after 0, 1, ... iterations."""
    with Matrix(cells) as matrix:
        fit = matrix.fit(Recipe(rank, passes, holdout=holdout))
    records = [
        (iteration, metrics.mse, metrics.holdout_mse)
        for iteration, metrics in enumerate(fit.errors)
    ]
    return create_local_df(
        cells.sparkSession, records, "passes INT, fit_mse DOUBLE, holdout_mse DOUBLE"
    )


def compare_methods(
    cells: DataFrame, rank: int, passes: int, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Score the column mean baseline, a single decomposition and both refill modes on the same holdout set."""
    with Matrix(cells) as matrix:
        recipes = [
            Recipe(rank, passes, refill=refill, holdout=holdout)
            for refill in ("requested", "gaps")
        ]
        requested, iterative = matrix.fit_all(recipes)
        train, test = holdout.split(cells)
        with_means = skew_join(
            filter_in_bounds_requests(test, train),
            compute_column_means(filter_observed_cells(train)),
            "j",
            "left",
        )
        baseline = with_means.selectExpr(
            "count(*)", "sqrt(avg(pow(nvl(mean, 0) - value, 2)))"
        ).first()
    metrics_by_method = {
        "once": iterative.errors[0],
        "requested": requested.errors[-1],
        "iterative": iterative.errors[-1],
    }
    records = [
        (name, metrics.n_scored, metrics.holdout_rmse)
        for name, metrics in metrics_by_method.items()
    ]
    records.append(("column_mean", *baseline))
    return create_local_df(
        cells.sparkSession, records, "method STRING, n_scored BIGINT, rmse DOUBLE"
    )


def error_breakdown(
    cells: DataFrame, rank: int, passes: int, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Return the holdout bias and RMSE by 'column' and by 'row_support' (a row's binned count of observed cells)."""
    with Matrix(cells) as matrix:
        fit = matrix.fit(Recipe(rank, passes, holdout=holdout))
        scored = fit.predict(cells.filter(holdout.condition()), column="estimate")
        unpivoted = skew_join(scored, _row_support(cells, holdout), "i").selectExpr(
            "stack(2, 'column', j, 'row_support', support) AS (dimension, bucket)",
            "estimate - value AS error",
        )
        bucket_metrics = unpivoted.groupBy("dimension", "bucket").agg(
            expr("count(*) AS n_scored"),
            expr("avg(error) AS bias"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
        return durable(bucket_metrics)


def prediction_intervals(
    cells: DataFrame,
    requests: DataFrame,
    rank: int,
    passes: int,
    coverage: float,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Return each in-bounds request with its predicted `value` and a prediction interval from `low` to `high`.

    The margin is the `coverage` quantile of the absolute holdout errors, as in split conformal
    prediction. It is computed per row support bin, since sparse rows have much larger errors.
    Bins with too few holdout cells fall back to the global margin.
    """
    with Matrix(cells) as matrix, cached(_row_support(cells, holdout)) as support:
        fit = matrix.fit(Recipe(rank, passes, holdout=holdout))
        scored = skew_join(
            fit.predict(cells.filter(holdout.condition()), column="estimate"),
            support,
            "i",
        )
        margin = percentile_approx(expr("abs(estimate - value)"), coverage).alias(
            "margin"
        )
        margins = durable(scored.rollup("support").agg(margin, count("*").alias("n")))
        predictions = skew_join(fit.predict(requests), support, "i")
        predictions = skew_join(
            predictions, margins.filter(col("n") >= MIN_SCORED_CELLS), "support", "left"
        )
        value = col("value")
        margin = coalesce(
            "margin", margins.filter("support IS NULL").select("margin").scalar()
        )
        bounds = (value - margin).alias("low"), (value + margin).alias("high")
        return durable(predictions.select(*requests.columns, value, *bounds))


def tune_per_matrix(
    cells: DataFrame,
    by: str,
    param_grid: Sequence[tuple[int, int]],
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Score (rank, iteration limit) pairs on each matrix identified by column `by`, and mark the best as `chosen`.

    Ranks above a matrix's width are skipped for that matrix. Ties go to the earlier pair in `param_grid`.
    """
    return map_matrix_groups(
        cells, by, lambda group: _tune_group(group, by, param_grid, holdout)
    )


def _tune_group(
    cells: DataFrame, by: str, param_grid: Sequence[tuple[int, int]], holdout: Holdout
) -> DataFrame:
    with Matrix(cells, by, cache=False) as matrix:
        candidates = [
            (name, Recipe(rank, passes, TOLERANCE, holdout=holdout))
            for name, shape in matrix.shapes.items()
            for rank, passes in param_grid
            if rank <= shape.width
        ]
        trials = [
            (name, fit)
            for (name, _), fit in zip(candidates, matrix.fit_each(candidates))
        ]
    records = []
    for name, group in itertools.groupby(trials, key=lambda trial: trial[0]):
        fits = [fit for _, fit in group]
        best_fit = min(fits, key=lambda fit: fit.errors[-1].holdout_sse)
        records += [(name, *_score(fit), fit is best_fit) for fit in fits]
    return create_local_df(
        cells.sparkSession, records, f"{by} STRING, {SCORE_SCHEMA}, chosen BOOLEAN"
    )


def tune_and_complete(
    cells: DataFrame,
    requests: DataFrame,
    ranks: Sequence[int],
    passes: int,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> tuple[DataFrame, DataFrame]:
    """Select the rank with the lowest holdout error and refit on all cells. Ties go to the lowest rank.

    Returns the in-bounds requests with `k` and `value`, and the tuning results `k, n_scored, mse, chosen`.
    """
    with Matrix(cells) as matrix:
        fits = matrix.fit_all([Recipe(rank, passes, holdout=holdout) for rank in ranks])
        metrics_by_rank = {rank: fit.errors[-1] for rank, fit in zip(ranks, fits)}
        min_sse = min(metrics.holdout_sse for metrics in metrics_by_rank.values())
        best_rank = min(
            rank
            for rank, metrics in metrics_by_rank.items()
            if math.isclose(metrics.holdout_sse, min_sse, rel_tol=TIE_TOLERANCE)
        )
        predictions = durable(
            matrix.fit(Recipe(best_rank, passes)).predict(
                requests.withColumn("k", lit(best_rank))
            )
        )
    records = [
        (rank, metrics.n_scored, metrics.holdout_mse, rank == best_rank)
        for rank, metrics in metrics_by_rank.items()
    ]
    return predictions, create_local_df(
        cells.sparkSession,
        records,
        "k INT, n_scored BIGINT, mse DOUBLE, chosen BOOLEAN",
    )


def tune_within_deadline(
    cells: DataFrame,
    ranks: Sequence[int],
    time_limit: float,
    passes: int = UNLIMITED,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Find the rank and iteration limit with the lowest holdout error that train within `time_limit` seconds.

    Each rank is fitted separately for accurate timing, until its holdout error stops improving or it
    times out. One run scores every intermediate iteration count. The shared cost of loading the cells is
    excluded. Returns one row per evaluated setting; `chosen` marks the best of those that are `in_time`.
    """
    with Matrix(cells) as matrix:
        matrix.load()
        recipes = [
            Recipe(
                rank,
                passes,
                holdout=holdout,
                time_limit=time_limit,
                patience=EARLY_STOPPING_PATIENCE,
            )
            for rank in ranks
        ]
        fits = [matrix.fit(recipe) for recipe in recipes]
    trials = [
        (fit.recipe.rank, max_iter, metrics, elapsed)
        for fit in fits
        for max_iter, (metrics, elapsed) in enumerate(zip(fit.errors, fit.seconds))
    ]
    within_limit = [
        (metrics.holdout_sse, rank, max_iter)
        for rank, max_iter, metrics, elapsed in trials
        if elapsed <= time_limit
    ]
    best_params = min(within_limit)[1:] if within_limit else None
    records = [
        (
            rank,
            max_iter,
            metrics.n_scored,
            metrics.holdout_rmse,
            elapsed,
            elapsed <= time_limit,
            (rank, max_iter) == best_params,
        )
        for rank, max_iter, metrics, elapsed in trials
    ]
    schema = "k INT, max_iter INT, n_scored BIGINT, rmse DOUBLE, seconds DOUBLE, in_time BOOLEAN, chosen BOOLEAN"
    return create_local_df(cells.sparkSession, records, schema)


def tune_pass_budget(
    cells: DataFrame,
    ranks: Sequence[int],
    budgets: Sequence[int],
    time_limit: float | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> tuple[DataFrame, DataFrame]:
    """Find the rank and iteration count with the lowest holdout error for each iteration budget.

    Returns `budget, k, passes, rmse`, where ties go to fewer iterations and then the lower rank, and the
    per-iteration history `k, passes, rmse, seconds`. Ranks above the matrix width are skipped. With a
    `time_limit` in seconds, each rank is fitted separately and only iterations that finish within it count.
    Without one, the ranks share scans, so the recorded times are upper bounds on standalone runtimes.
    """
    with Matrix(cells) as matrix:
        matrix.load()
        valid_ranks = [rank for rank in ranks if rank <= matrix.shape.width]
        recipes = [
            Recipe(rank, max(budgets), holdout=holdout, time_limit=time_limit)
            for rank in valid_ranks
        ]
        fits = (
            matrix.fit_all(recipes)
            if time_limit is None
            else [matrix.fit(recipe) for recipe in recipes]
        )
    trials = [
        (fit.recipe.rank, passes, metrics.holdout_rmse, elapsed)
        for fit in fits
        for passes, (metrics, elapsed) in enumerate(zip(fit.errors, fit.seconds))
        if metrics.n_scored and fit.recipe.rank <= fit.last_column + 1
    ]
    within_limit = [
        (passes, k, rmse)
        for k, passes, rmse, elapsed in trials
        if time_limit is None or elapsed <= time_limit
    ]
    best_per_budget = []
    for budget in budgets:
        if candidates := [trial for trial in within_limit if trial[0] <= budget]:
            min_rmse = min(rmse for _, _, rmse in candidates)
            passes, k, rmse = min(
                trial for trial in candidates if trial[2] <= min_rmse + TIE_TOLERANCE
            )
            best_per_budget.append((budget, k, passes, rmse))
    return (
        create_local_df(
            cells.sparkSession,
            best_per_budget,
            "budget INT, k INT, passes INT, rmse DOUBLE",
        ),
        create_local_df(
            cells.sparkSession, trials, "k INT, passes INT, rmse DOUBLE, seconds DOUBLE"
        ),
    )


def _score(fit: Fit) -> tuple:
    metrics = fit.errors[-1]
    return (
        fit.recipe.rank,
        fit.recipe.passes,
        fit.passes,
        metrics.n_scored,
        metrics.holdout_mse,
        metrics.holdout_rmse,
    )


def _row_support(cells: DataFrame, holdout: Holdout) -> DataFrame:
    """Return each training row's observed cell count as `support`, rounded down to a multiple of the bin width."""
    support = expr(
        f"count_if(value != 0) DIV {SUPPORT_BIN_WIDTH} * {SUPPORT_BIN_WIDTH} AS support"
    )
    return cells.filter(~holdout.condition()).groupBy("i").agg(support)
