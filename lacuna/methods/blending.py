"""Blend several sets of predictions into one, with weights learned from observed values."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    zip_with,
)

from lacuna.functions.arrays import create_local_df, to_matrix
from lacuna.functions.vectors import densify
from lacuna.operators.cleaning import clean_cells
from lacuna.plans.partials import KeyedArrays, aggregate_arrays
from lacuna.sources.storage import cached, durable

REPORT_SCHEMA = "submission_id BIGINT, weight DOUBLE, n_scored BIGINT, rmse DOUBLE, blend_rmse DOUBLE"


@dataclass(frozen=True)
class BlendResult:
    """Blended predictions and their evaluation report.

    cells: `i, j, n_sources, value` for each cell predicted by at least one submission.
    report: each submission's `weight`, plus its `rmse` and the `blend_rmse` on the held-out cells that it
        predicts. The row with a null id scores the blend on all of those cells.
    """

    cells: DataFrame
    report: DataFrame


def blend_submissions(
    submissions: DataFrame,
    observed: DataFrame,
    held_out: Column,
    l2_penalty: float = 1.0,
) -> BlendResult:
    """Compute a weighted sum of the submissions, fitted by ridge regression on observed cells not `held_out`.

    Missing predictions are imputed with the mean of the other submissions for that cell. A single scan
    builds the normal equations, whose size depends only on the number of submissions.
    """
    spark = submissions.sparkSession
    with cached(
        clean_cells(submissions.filter("submission_id IS NOT NULL"), ["submission_id"])
    ) as predictions:
        sub_ids = sorted(
            sub_id
            for (sub_id,) in predictions.select("submission_id").distinct().collect()
        )
        sub_index = (
            array_position(lit(sub_ids).cast("array<bigint>"), col("submission_id")) - 1
        )
        sparse_preds = sort_array(
            collect_list(struct(sub_index.alias("j"), "value"))
        ).alias("given")
        cells = predictions.groupBy("i", "j").agg(
            sparse_preds, count("*").alias("n_sources"), avg("value").alias("mean")
        )
        cells = cells.withColumn(
            "given", densify(col("given"), lit(len(sub_ids)), None)
        )
        cells = durable(
            cells.join(
                observed.selectExpr("i", "j", "value AS truth"), ["i", "j"], "left"
            )
        )

    def build_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        preds = to_matrix(batch["given"], len(sub_ids))
        return np.where(
            np.isnan(preds), batch["mean"].to_numpy()[:, None], preds
        ), ~np.isnan(preds)

    def compute_normal_equations(batch: pa.RecordBatch) -> KeyedArrays:
        features, _ = build_features(batch)
        return [
            ("gram", features.T @ features),
            ("target", features.T @ batch["truth"].to_numpy()),
        ]

    labeled_df, weights = cells.filter("truth IS NOT NULL"), np.zeros(len(sub_ids))
    if sums := aggregate_arrays(
        labeled_df.filter(~held_out),
        compute_normal_equations,
        len(sub_ids) * (len(sub_ids) + 1),
    ):
        weights = np.linalg.solve(
            sums["gram"] + l2_penalty * np.eye(len(sub_ids)), sums["target"]
        )

    def sum_squared_errors(batch: pa.RecordBatch) -> KeyedArrays:
        features, present = build_features(batch)
        sq_errors = (
            np.column_stack([features, features @ weights])
            - batch["truth"].to_numpy()[:, None]
        ) ** 2
        present = np.column_stack([present, np.ones(len(features))])
        return [
            (
                "sums",
                np.stack(
                    [
                        present.sum(axis=0),
                        (present * sq_errors).sum(axis=0),
                        sq_errors[:, -1] @ present,
                    ]
                ),
            )
        ]

    zero_sums = np.zeros((3, len(sub_ids) + 1))
    sums = aggregate_arrays(
        labeled_df.filter(held_out), sum_squared_errors, zero_sums.size
    ).get("sums", zero_sums)
    report = [
        (
            sub_id,
            weight,
            int(n),
            *((sse / n) ** 0.5 if n else None for sse in sse_values),
        )
        for sub_id, weight, (n, *sse_values) in zip(
            [*sub_ids, None], [*weights.tolist(), None], sums.T.tolist()
        )
    ]
    weights_col = lit(weights.tolist()).cast("array<double>")
    terms = zip_with(
        "given", weights_col, lambda pred, weight: coalesce(pred, "mean") * weight
    )
    value = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return BlendResult(
        cells.select("i", "j", "n_sources", value.alias("value")),
        create_local_df(spark, report, REPORT_SCHEMA),
    )
