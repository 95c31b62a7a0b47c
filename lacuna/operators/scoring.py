"""Holdout splits, and scoring of estimates against ground truth or against each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    row_number,
    sqrt,
)

from lacuna.functions.cells import DEFAULT_HOLDOUT, Holdout
from lacuna.operators.cleaning import clean_cells, filter_observed_cells
from lacuna.operators.joins import skew_join
from lacuna.operators.model import Model

# For n values, an approximate quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def holdout_split(cells: DataFrame, holdout: Holdout = DEFAULT_HOLDOUT) -> DataFrame:
    """Add `part_of`: 'train', 'test', or 'cold' for a held-out cell whose row or column has no training data."""
    train, held_out = holdout.split(cells)
    for index in ("i", "j"):
        train_indices = (
            train.select(index).distinct().withColumn(f"trains_{index}", lit(True))
        )
        held_out = skew_join(held_out, train_indices, index, "left")
    held_out = held_out.selectExpr(
        "i", "j", "value", "if(trains_i AND trains_j, 'test', 'cold') AS part_of"
    )
    return train.withColumn("part_of", lit("train")).unionByName(held_out)


def compute_residual_quantiles(cells: DataFrame, model: Model) -> DataFrame:
    """Compute the median, 90th and 99th percentile of a model's absolute error on each column's observed cells.

    The quantiles come from a mergeable sketch, so a column of any size is summarised before the shuffle.
    """
    predictions = model.predict(filter_observed_cells(cells), "estimate")
    quantiles = percentile_approx(
        expr("abs(value - estimate)"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    column_stats = predictions.groupBy("j").agg(
        count("*").alias("n_scored"), quantiles.alias("q")
    )
    return column_stats.selectExpr(
        "j", "n_scored", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def score_predictions(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Score predictions against the ground truth, returning one row of `n_scored, n_unscored, mse, rmse`."""
    estimates = clean_cells(predictions).withColumnRenamed("value", "estimate")
    metrics = ground_truth.join(estimates, ["i", "j"], "left").selectExpr(
        "count(estimate) AS n_scored",
        "count_if(estimate IS NULL) AS n_unscored",
        "avg(pow(estimate - value, 2)) AS mse",
    )
    return metrics.withColumn("rmse", sqrt("mse"))


def score_submissions(submissions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Score each `submission_id`, even one with no valid cells. `n_extra` counts cells not in the ground truth."""
    estimates = clean_cells(submissions, ["submission_id"]).withColumnRenamed(
        "value", "estimate"
    )
    metrics = (
        estimates.join(ground_truth, ["i", "j"], "left")
        .groupBy("submission_id")
        .agg(
            expr("count(value) AS n_scored"),
            expr("count_if(value IS NULL) AS n_extra"),
            expr("avg(pow(estimate - value, 2)) AS mse"),
        )
    )
    scores = (
        submissions.select("submission_id")
        .distinct()
        .join(metrics, "submission_id", "left")
    )
    n_unscored = ground_truth.select(count("*")).scalar() - col("n_scored")
    return scores.fillna(0, ["n_scored", "n_extra"]).select(
        "submission_id",
        "n_scored",
        n_unscored.alias("n_unscored"),
        "n_extra",
        "mse",
        sqrt("mse").alias("rmse"),
    )


def compare_submissions(submissions: DataFrame) -> DataFrame:
    """For each pair of submissions, count their shared cells and measure how much those values differ.

    Cleaning deduplicates cells within each submission, so the self-join yields at most one row per cell
    and submission pair. Differences are partially aggregated in the task that performs the join.
    """
    estimates = clean_cells(
        submissions.filter("submission_id IS NOT NULL"), ["submission_id"]
    )
    a, b = (
        estimates.selectExpr(
            "i", "j", f"submission_id AS submission_{s}", f"value AS {s}"
        )
        for s in "ab"
    )
    pair_key = ["submission_a", "submission_b"]
    overlap_stats = (
        a.join(b, ["i", "j"])
        .filter("submission_a < submission_b")
        .groupBy(*pair_key)
        .agg(
            expr("count(*) AS n_shared"),
            expr("sqrt(avg(pow(a - b, 2))) AS rms_diff"),
            expr("max(abs(a - b)) AS max_diff"),
        )
    )
    report = (
        _build_submission_pairs(estimates)
        .join(overlap_stats, pair_key, "left")
        .fillna(0, ["n_shared"])
    )
    return report.selectExpr(
        *pair_key,
        "n_shared",
        "n_a - n_shared AS n_only_a",
        "n_b - n_shared AS n_only_b",
        "rms_diff",
        "max_diff",
    )


def _build_submission_pairs(estimates: DataFrame) -> DataFrame:
    """Return every unordered pair of submissions with the cell count of each."""
    cell_counts = estimates.groupBy("submission_id").agg(count("*").alias("n"))
    cell_counts = cell_counts.withColumn(
        "place", row_number().over(Window.orderBy("submission_id"))
    )
    earlier = cell_counts.selectExpr(
        "submission_id AS submission_a", "n AS n_a", "place"
    )
    later = cell_counts.filter("place > 1").selectExpr(
        "submission_id AS submission_b",
        "n AS n_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    return earlier.join(later, "place")
