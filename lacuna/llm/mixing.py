"""Resample a corpus to target token shares, in plain Spark SQL.

Each document has soft domain membership, given by its posterior, and belongs to exactly one source.
With sampling rates `r`, a group's expected token count is the sum of `r * tokens * membership` over all
documents. Projected gradient descent minimises the squared residuals of those counts, each divided by its
group's size, subject to `0 <= r <= max_rate`. Rates and sources stay in tables, so neither is limited in number.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    floor,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from lacuna.errors import InputError
from lacuna.llm.corpus import wrap_rows_in_struct
from lacuna.llm.domains import DomainModel
from lacuna.operators.joins import skew_join, size_aware_join
from lacuna.sources.storage import ScratchTables, durable

# Residuals are inlined as SQL literals for up to this many sources. Above that, a join gives the same result.
LISTED_SOURCES = 1024

# A document's memberships sum to 2, which bounds the curvature, so any step size below 1 converges.
STEP_SIZE = 0.8

# Checkpoint interval when residuals are inlined. Between checkpoints, rates are recomputed from lineage.
STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class MixConfig:
    """The target mix: `size` times the input token count, with sampling rates capped at `max_rate`.

    `domains` and `sources` each take either weights by name, where unlisted groups get zero weight, or an
    exponent applied to the current group sizes: 1 preserves their shares, and 0 makes them uniform.
    Weights of groups with no tokens are ignored. Infeasible targets are approximated as closely as the
    rate bounds allow; feasible ones are met within `tolerance`, relative to group size.
    """

    domains: Mapping[str, float] | float = 0.5
    sources: Mapping[str, float] | float = 0.5
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 0.002

    def __post_init__(self) -> None:
        explicit = [
            weights.values()
            for weights in (self.domains, self.sources)
            if isinstance(weights, Mapping)
        ]
        if min(self.size, self.max_rate, self.tolerance) <= 0 or any(
            min(values, default=0) < 0 for values in explicit
        ):
            raise InputError(
                "size, max_rate and tolerance must be positive, and no weight negative"
            )


def plan_mix(
    docs: DataFrame, model: DomainModel, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute a sampling plan for documents with columns `doc_id, text, source`.

    Returns `doc_id`, `source`, `n_tokens`, the most likely `domain` (ties broken by name), the
    `posterior` over the model's domains, the fitted `rate`, and `copies`: the rate stochastically rounded
    using a hash of the id, so it is unbiased and deterministic.

    Null or empty texts get zero tokens and the prior distribution. Null is treated as a regular source.
    Rows with the same id are merged into one document with their combined tokens, and rows with a null id
    are excluded. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        rates = durable(
            _fit_sampling_rates(
                scratch.table("members", model.memberships(docs)),
                model.domains,
                config,
                scratch,
            )
        )
    domain_index = expr("array_position(posterior, array_max(posterior)) - 1")
    domain = (
        lit(list(model.domains)).cast("array<string>")[domain_index].alias("domain")
    )
    copies = floor(
        col("rate") + pmod(xxhash64("doc_id", lit("mix")), 2**40) / 2**40
    ).alias("copies")
    return rates.select(
        "doc_id", "source", "n_tokens", domain, "posterior", "rate", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row `copies` times, preserving all columns. Rows missing from the plan are emitted once."""
    changes = plan.filter("copies != 1").select("doc_id", "copies")
    rows = size_aware_join(
        wrap_rows_in_struct(docs), durable(changes), "doc_id", "left"
    )
    return rows.selectExpr(
        "row", "explode(array_repeat(0, INT(coalesce(copies, 1))))"
    ).select("row.*")


def _fit_sampling_rates(
    memberships: DataFrame, domains: Sequence, config: MixConfig, scratch: ScratchTables
) -> DataFrame:
    """Run projected gradient descent from uniform rates until the targets are met or the residuals converge."""
    sizes = np.array(
        memberships.agg(_sum_by_domain("n_tokens * posterior", len(domains))).first()[0]
    )
    targets = config.size * sizes.sum() * _shares(domains, sizes, config.domains)
    rates, inline_sources = _init_sampling_rates(memberships, config, scratch)
    residuals = np.inf
    for step in count(1):
        sources = _compute_source_residuals(rates, len(domains))
        sources = sources if inline_sources else scratch.table("misses", sources)
        totals, max_residual, max_change, source_residuals = sources.agg(
            _sum_by_domain("tokens", len(domains)),
            expr("zeroifnull(max(abs(miss)))"),
            expr("zeroifnull(max(abs(miss - last_miss)))"),
            (
                expr("sort_array(collect_list(struct(slot, miss))).miss")
                if inline_sources
                else array()
            ),
        ).first()
        prev_residuals, residuals = residuals, (totals - targets) / np.maximum(sizes, 1)
        if (
            max(max_residual, *abs(residuals)) < config.tolerance
            or max(max_change, *abs(residuals - prev_residuals)) < config.tolerance / 20
        ):
            return rates
        if inline_sources:
            rates = rates.withColumn(
                "miss",
                expr(
                    f"array({', '.join(f'{residual!r}D' for residual in source_residuals)})[slot]"
                ),
            )
        else:
            rates = size_aware_join(
                rates.drop("miss"), sources.select("slot", "miss"), "slot"
            )
        domain_gradient = " + ".join(
            f"posterior[{i}] * {residual!r}D"
            for i, residual in enumerate(residuals.tolist())
        )
        updated_rate = f"rate - {STEP_SIZE}D * ({domain_gradient} + miss)"
        rates = rates.withColumn(
            "rate",
            expr(f"least(greatest({updated_rate}, 0D), {float(config.max_rate)!r}D)"),
        )
        if not inline_sources or step % STEPS_PER_CHECKPOINT == 0:
            rates = scratch.table("rates", rates)


def _init_sampling_rates(
    memberships: DataFrame, config: MixConfig, scratch: ScratchTables
) -> tuple[DataFrame, bool]:
    """Return the documents with an initial `rate` and their source's `slot, size, target, miss`.

    Also returns whether there are few enough sources to inline, in which case slots are consecutive from 0.
    """
    keyed = memberships.withColumns(
        {"key": xxhash64("source"), "name": struct("source")}
    )
    sources = keyed.groupBy("key", "name").agg(F.sum("n_tokens").alias("size"))
    sources = scratch.table(
        "sources", sources.withColumn("weight", _source_weight(config.sources))
    )
    n_sources, total_tokens, total_weight = sources.agg(
        F.count("*"), F.sum("size"), F.sum("weight")
    ).first()
    inline_sources = n_sources <= LISTED_SOURCES
    sources = (sources.coalesce(1) if inline_sources else sources).withColumn(
        "slot", monotonically_increasing_id()
    )
    rates = skew_join(
        keyed, broadcast(sources) if inline_sources else sources, ["key", "name"]
    ).select(
        *(*memberships.columns, "slot", "size"),
        (
            col("weight")
            * (config.size * total_tokens / total_weight if total_weight else 0.0)
        ).alias("target"),
        lit(np.inf).alias("miss"),
        lit(float(min(config.size, config.max_rate))).alias("rate"),
    )
    return scratch.table("rates", rates), inline_sources


def _source_weight(weights: Mapping[str, float] | float) -> Column:
    """Compute a source's weight from its `name` or `size`. Sources with no tokens get zero weight."""
    if isinstance(weights, Mapping):
        names = lit(list(weights))
        values = lit([float(value) for value in weights.values()])
        weight_map = map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        weight = try_element_at(weight_map, col("name.source"))
    else:
        weight = F.pow("size", float(weights))
    return zeroifnull(when(col("size") > 0, weight))


def _compute_source_residuals(rates: DataFrame, n_domains: int) -> DataFrame:
    """Return the expected `tokens` per domain, residual (`miss`) and previous residual (`last_miss`) by `slot`."""
    return rates.groupBy("slot").agg(
        _sum_by_domain("rate * n_tokens * posterior", n_domains).alias("tokens"),
        expr("(sum(rate * n_tokens) - max(target)) / greatest(max(size), 1) AS miss"),
        F.max("miss").alias("last_miss"),
    )


def _sum_by_domain(term: str, n_domains: int) -> Column:
    """Return an array of per-domain sums of `term`, a SQL expression that must end in an array indexed by domain."""
    return expr(
        f"array({', '.join(f'coalesce(sum({term}[{i}]), 0D)' for i in range(n_domains))})"
    )


def _shares(
    names: Sequence, sizes: np.ndarray, weights: Mapping[str, float] | float
) -> np.ndarray:
    """Return each domain's target share. Domains with less than half a token are treated as empty."""
    raw_weights = (
        np.array([weights.get(name, 0.0) for name in names])
        if isinstance(weights, Mapping)
        else sizes**weights
    )
    raw_weights = np.where(sizes >= 0.5, raw_weights, 0.0)
    return raw_weights / (raw_weights.sum() or 1)
