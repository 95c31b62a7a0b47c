"""All-pairs cosine similarity search over matrix columns."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log2,
    sequence,
    sqrt,
)

from lacuna.errors import InputError
from lacuna.functions.arrays import concat_ranges
from lacuna.operators.cleaning import filter_observed_cells
from lacuna.operators.joins import skew_join
from lacuna.sources.storage import ScratchTables, cached, durable

# Cells of long rows are joined in this many bands of partial norm (`reach`), and in tiles of this many cells.
BANDS = 8
TILE_CELLS = 1024

# Number of short rows per batch when a task generates cell pairs.
PAIRING_TILE_ROWS = 512

PAIR_KEY = ["j_a", "j_b"]


def find_similar_columns(
    cells: DataFrame, threshold: float, long_row_cutoff: int = 128
) -> DataFrame:
    """Return exactly the column pairs `j_a < j_b` with `cosine >= threshold`, treating missing cells as 0.

    Two upper bounds prune pairs before their products are computed (after Bayardo, Ma and Srikant, 2007).
    First, the cosine of two unit columns is at most the max norm of one times the L1 norm of the other,
    which prunes pairs of very dense and sparse columns. Second, rows with more than `long_row_cutoff`
    cells contribute at most the product of the columns' L2 norms over those rows. A long row therefore
    only generates candidates that could reach the threshold, and is looked up for the few pairs that
    short rows leave unresolved.
    """
    if not 0 < threshold < 1:
        raise InputError(f"the threshold must lie between 0 and 1, not {threshold}")
    with ScratchTables(cells.sparkSession) as scratch:
        with cached(filter_observed_cells(cells)) as observed:
            normalized = scratch.table(
                "unit",
                _normalize_columns(
                    observed,
                    scratch.table(
                        "tiers", _assign_length_tiers(observed, long_row_cutoff)
                    ),
                ),
            )
        short = normalized.filter("tier = 0")
        long = scratch.table("long", normalized.filter("tier > 0"))
        candidate_cells = scratch.table(
            "strong", _filter_candidate_cells(long, threshold)
        )
        partial_sums = (
            _short_row_pairs(short, threshold)
            .union(_find_long_row_pairs(candidate_cells, threshold))
            .groupBy(*PAIR_KEY)
        )
        partial_sums = partial_sums.agg(
            expr("sum(term) AS term"), expr("max(doubt) AS doubt")
        )
        candidates = scratch.table(
            "candidates", partial_sums.filter(expr("term + doubt") >= threshold)
        )
        terms = candidates.select(*PAIR_KEY, "term").union(
            _compute_long_row_terms(candidates.filter("doubt > 0"), long)
        )
        cosines = terms.groupBy(*PAIR_KEY).agg(expr("least(sum(term), 1D) AS cosine"))
        return durable(cosines.filter(col("cosine") >= threshold))


def _assign_length_tiers(cells: DataFrame, long_row_cutoff: int) -> DataFrame:
    """Assign each long row a `tier`, which starts at 1 and increases each time the cell count doubles."""
    long_rows = cells.groupBy("i").count().filter(col("count") > long_row_cutoff)
    return long_rows.select(
        "i", ceil(log2(col("count") / long_row_cutoff)).alias("tier")
    )


def _normalize_columns(cells: DataFrame, tiers: DataFrame) -> DataFrame:
    """Scale each column to unit L2 norm as `x` and add its norms for pruning. Short rows get `tier` 0."""
    cells = skew_join(cells, tiers, "i", "left").fillna(0, ["tier"])
    column_norms = cells.groupBy("j").agg(
        expr("sqrt(sum(value * value)) AS length"),
        expr("max(abs(value)) AS peak"),
        expr("sum(abs(value)) AS mass"),
        expr("sqrt(sum(if(tier > 0, value * value, 0))) AS long_part"),
    )
    bounds = (f"{name} / length AS {name}" for name in ("peak", "mass", "long_part"))
    return skew_join(cells, column_norms.filter("length > 0"), "j").selectExpr(
        "i", "tier", "j", "value / length AS x", *bounds
    )


def _add_side_suffix(
    cells: DataFrame, side: str, keys: tuple[str, ...] = ("i",)
) -> DataFrame:
    return cells.toDF(
        *(name if name in keys else f"{name}_{side}" for name in cells.columns)
    )


def _short_row_pairs(short: DataFrame, threshold: float) -> DataFrame:
    """Return `j_a, j_b, term, doubt` for the cell pairs in each short row that survive pruning.

    Each row is sorted by column L1 norm (`mass`). A cell's candidates are then a contiguous range of its
    predecessors, starting at the first whose `mass` times the cell's max norm (`peak`) reaches the
    threshold, so pruned pairs are never generated.
    """
    rows = short.groupBy("i").agg(
        expr("sort_array(collect_list(struct(mass, j, x, peak, long_part))) AS cells")
    )
    relaxed_threshold = threshold * (1 - 1e-12)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(PAIRING_TILE_ROWS):
                row = pc.list_parent_indices(chunk["cells"]).to_numpy()
                l1_norm, j, x, max_norm, long_norm = (
                    field.to_numpy() for field in chunk["cells"].flatten().flatten()
                )
                # Complex numbers sort by their real part first, so one searchsorted call covers all rows.
                starts = np.searchsorted(
                    row + 1j * l1_norm, row + 1j * relaxed_threshold / max_norm
                )
                counts = np.maximum(np.arange(len(row)) - starts, 0)
                a = np.repeat(np.arange(len(row)), counts)
                b = concat_ranges(starts, counts)
                ids = {"j_a": np.minimum(j[a], j[b]), "j_b": np.maximum(j[a], j[b])}
                yield pa.record_batch(
                    {**ids, "term": x[a] * x[b], "doubt": long_norm[a] * long_norm[b]}
                )

    return rows.select("cells").mapInArrow(
        generate_pairs, "j_a BIGINT, j_b BIGINT, term DOUBLE, doubt DOUBLE"
    )


def _compute_long_row_terms(pairs: DataFrame, long: DataFrame) -> DataFrame:
    """Return `j_a, j_b, term` for each long row that a column pair shares.

    For each pair, scan the column with fewer long rows, one tile at a time, and look up the other column.
    """
    cell_counts = long.groupBy("j").agg(count("*").alias("n"))
    with_counts = skew_join(
        skew_join(pairs, _add_side_suffix(cell_counts, "a"), "j_a"),
        _add_side_suffix(cell_counts, "b"),
        "j_b",
    )
    tiles = f"explode(sequence(0L, least(n_a, n_b) DIV {TILE_CELLS})) AS tile"
    probes = with_counts.selectExpr(
        *PAIR_KEY,
        "if(n_a <= n_b, j_a, j_b) AS j",
        "if(n_a <= n_b, j_b, j_a) AS other",
        tiles,
    )
    tiled = skew_join(long, cell_counts, "j").selectExpr(
        "j", f"pmod(xxhash64(i), n DIV {TILE_CELLS} + 1) AS tile", "i", "x"
    )
    shared = skew_join(
        skew_join(probes, tiled, ["j", "tile"]),
        long.selectExpr("i", "j AS other", "x AS y"),
        ["i", "other"],
    )
    return shared.selectExpr(*PAIR_KEY, "x * y AS term")


def _filter_candidate_cells(long: DataFrame, threshold: float) -> DataFrame:
    """Keep long-row cells whose `reach`, their column's L2 norm over their tier and above, meets the threshold.

    If two columns are similar through long rows alone, the product of their `reach` values in their
    lowest shared tier is at least the threshold.
    """
    squared_norms = long.groupBy("j", "tier").agg(expr("sum(x * x) AS square"))
    partial_norm = sqrt(
        F.sum("square").over(Window.partitionBy("j").orderBy(desc("tier")))
    )
    tier_norms = squared_norms.select("j", "tier", partial_norm.alias("reach")).filter(
        col("reach") >= threshold
    )
    band = (log("reach") / math.log(threshold) * BANDS).cast("int")
    return skew_join(long, tier_norms, ["j", "tier"]).withColumn("band", band)


def _find_long_row_pairs(candidate_cells: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of candidate cells in the same row whose `reach` values multiply to at least the threshold.

    Only bands whose product can reach the threshold are joined, and large bands are salted into tiles
    so that no single task generates all of a row's pairs.
    """
    tile_counts = candidate_cells.groupBy("i", "band").agg(
        ceil(count("*") / TILE_CELLS).alias("tiles")
    )

    replicated = candidate_cells.withColumn(
        "band", explode(sequence(lit(0), BANDS - col("band")))
    )
    replicated = skew_join(replicated, tile_counts, ["i", "band"]).withColumn(
        "tile", expr("explode(sequence(0L, tiles - 1))")
    )
    salted = skew_join(candidate_cells, tile_counts, ["i", "band"]).withColumn(
        "tile", expr("pmod(xxhash64(j), tiles)")
    )
    keys = ("i", "band", "tile")
    pairs = _add_side_suffix(replicated, "a", keys).join(
        _add_side_suffix(salted, "b", keys), list(keys)
    )
    upper_bound = expr("least(reach_a * reach_b, peak_a * mass_b, peak_b * mass_a)")
    candidates = pairs.filter(expr("j_a < j_b") & (upper_bound >= threshold))
    return candidates.selectExpr(
        *PAIR_KEY, "0D AS term", "long_part_a * long_part_b AS doubt"
    )
