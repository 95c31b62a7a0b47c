"""k-nearest-neighbour search over rows, either exact or approximate with a target recall.

Bounding-box pruning becomes ineffective in high dimensions. Randomly rotated k-d trees (Silpa-Anan and
Hartley, 2008) do not rely on it: each compares a row with the few hundred others in its leaf, so the cost
per row and tree is independent of the row count. Trees are added until the target recall is reached.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, lit, xxhash64

from lacuna.errors import InputError
from lacuna.functions.arrays import group_indices_by_label, to_list_array, to_matrix
from lacuna.functions.boxes import NEARNESS, BoxTree
from lacuna.functions.hashing import mix64
from lacuna.functions.vectors import zeros
from lacuna.operators import search
from lacuna.operators.search import (
    SEEDS,
    Labelled,
    VectorIndex,
    first_matches,
    seed_matches,
    top_matches,
)
from lacuna.plans.partials import KeyedArrays, aggregate_arrays
from lacuna.settings import SEARCH_GROUP_SIZE
from lacuna.sources.storage import ScratchTables, durable

# Each round shuffles the rows into regions once and builds this many trees per region.
TREES_PER_ROUND = 4

# Number of rows sampled to estimate recall. Their true neighbours are found by brute force.
RECALL_SAMPLE_SIZE = 1000


def find_similar_rows(
    points: DataFrame, length: int, k: int, recall: float = 1.0
) -> DataFrame:
    """Return `i, place, neighbor, distance` for `k` neighbours of each `i, vec` of dimension `length`.

    At least the fraction `recall` of the results, measured on a sample of rows, are true nearest
    neighbours. A recall of 1 is exact for every row, but approaches the cost of an all-pairs comparison
    beyond about ten dimensions. Ties for the k-th neighbour are broken arbitrarily.
    """
    if not 0 < recall <= 1:
        raise InputError(f"the recall must lie above 0 and up to 1, not {recall}")
    if not length:
        points = points.withColumn("vec", zeros(1))
        length = 1
    placeholders = {
        "items": expr(f"array_repeat(0L, {k})"),
        "scores": array_repeat(lit(-math.inf), k),
    }
    seeds = points.selectExpr("BIGINT(i) AS query", "vec").withColumns(placeholders)
    cut_sample = search.sample_for_cuts(points, length)
    with ScratchTables(points.sparkSession) as scratch:
        kth_scores, current_recall = (
            _compute_exact_kth_scores(points, length, k) if recall < 1 else {}
        ), -1.0
        for round_number in numbers():
            seeds = scratch.table(
                "seeds", _refine_neighbors(seeds, cut_sample, k, round_number)
            )
            previous_recall, current_recall = current_recall, (
                _estimate_recall(seeds, kth_scores) if kth_scores else -1.0
            )
            if current_recall >= recall:
                return _listing(seed_matches(seeds).drop("place"), k)
            if current_recall <= previous_recall:
                break
        # Run an exact search, using the neighbours found so far to bound each row's search radius.
        index = VectorIndex(points.withColumnRenamed("i", "item"), length)
        closer_matches = index.matches_above(
            seeds.withColumn("wanted", lit(k + 1).cast("bigint")), NEARNESS
        )
        matches = (
            seed_matches(seeds)
            .drop("place")
            .unionByName(closer_matches.filter("query != item"))
        )
        return _listing(
            matches.groupBy("query", "item").agg(F.max("score").alias("score")), k
        )


def _listing(matches: DataFrame, k: int) -> DataFrame:
    nearest = top_matches(matches.withColumn("score", expr("-sqrt(abs(score))")), k)
    return durable(
        nearest.selectExpr(
            "query AS i", "place", "item AS neighbor", "abs(score) AS distance"
        )
    )


def _compute_exact_kth_scores(
    points: DataFrame, length: int, k: int
) -> dict[int, float]:
    """Compute the score of the true k-th nearest neighbour for a sample of rows, in one scan of all rows."""
    sample = points.orderBy(xxhash64("i")).limit(RECALL_SAMPLE_SIZE).toArrow()
    ids = sample["i"].to_numpy()
    queries = to_matrix(sample["vec"], length)

    def merge_top_k(*scores: np.ndarray) -> np.ndarray:
        return -np.sort(-np.hstack(scores))[:, :k]

    def score_batch(batch: pa.RecordBatch) -> KeyedArrays:
        items = Labelled(batch["i"].to_numpy(), to_matrix(batch["vec"], length))
        matches = first_matches(
            NEARNESS,
            Labelled(ids, queries),
            items,
            np.nonzero(ids[:, None] == items.ids),
            k,
        )
        yield "scores", to_matrix(matches["scores"], k)

    merged = aggregate_arrays(
        points.select("i", "vec"),
        score_batch,
        len(ids) * k,
        merges={"scores": merge_top_k},
    )
    return dict(zip(ids.tolist(), merged["scores"][:, -1].tolist())) if merged else {}


def _estimate_recall(seeds: DataFrame, kth_scores: dict[int, float]) -> float:
    sample = (
        seeds.filter(f"query IN ({', '.join(map(str, kth_scores))})")
        .select("query", "scores")
        .collect()
    )
    return float(
        np.mean(
            [
                score >= kth_scores[query] * (1 + 1e-12)
                for query, scores in sample
                for score in scores
            ]
        )
    )


def _refine_neighbors(
    seeds: DataFrame, cut_sample: search.CutSample, k: int, round_number: int
) -> DataFrame:
    """Run one search round. Oversized regions (e.g. from duplicates) are sharded with a new hash each round."""
    length = cut_sample.vectors.shape[1]
    rotation = _random_rotation(
        np.random.default_rng(round_number), length, first=not round_number
    )
    tree = BoxTree(cut_sample.vectors @ rotation, cut_sample.depth)
    region_sizes = (
        np.bincount(
            tree.leaves(cut_sample.vectors @ rotation),
            minlength=2 * 2**cut_sample.depth,
        )
        / cut_sample.share
    )
    shard_counts = (
        region_sizes // SEARCH_GROUP_SIZE.get(seeds.sparkSession) + 1
    ).astype(np.uint64)

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = tree.leaves(to_matrix(batch["vec"], length) @ rotation)
            shard = (
                mix64(mix64(batch["query"].to_numpy().view(np.uint64)) + round_number)
                % shard_counts[regions]
            )
            yield batch.append_column(
                "region", pa.array(regions + len(shard_counts) * shard.view(np.int64))
            )

    seeds = seeds.select("query", "vec", "items", "scores")
    with_regions = seeds.mapInArrow(
        assign_regions, seeds.schema.toNullable().add("region", "long")
    )
    return with_regions.groupBy("region").applyInArrow(
        lambda group: _search_random_trees(length, k, round_number, group), SEEDS
    )


def _search_random_trees(
    length: int, k: int, round_number: int, group: pa.Table
) -> pa.Table:
    group, random = group.sort_by("query"), np.random.default_rng([round_number, 1])
    ids = group["query"].to_numpy()
    points = to_matrix(group["vec"], length)
    items, scores = (to_matrix(group[name], k).copy() for name in ("items", "scores"))
    for tree_index in range(TREES_PER_ROUND):
        for members in _leaves(
            points
            @ _random_rotation(
                random, length, first=not round_number and not tree_index
            )
        ):
            leaf_points = Labelled(ids[members], points[members])
            matches = first_matches(
                NEARNESS, leaf_points, leaf_points, np.diag_indices(len(members)), k
            )
            new_items, new_scores = (
                to_matrix(matches[name], k) for name in ("items", "scores")
            )
            is_duplicate = (new_items[:, :, None] == items[members, None]) & (
                scores[members, None] > -np.inf
            )
            all_scores = np.hstack(
                [
                    scores[members],
                    np.where(is_duplicate.any(axis=2), -np.inf, new_scores),
                ]
            )
            take_top_k = partial(
                np.take_along_axis,
                indices=np.argsort(-all_scores, kind="stable")[:, :k],
                axis=1,
            )
            items[members], scores[members] = take_top_k(
                np.hstack([items[members], new_items])
            ), take_top_k(all_scores)
    list_columns = {
        "vec": to_list_array(points),
        "items": to_list_array(items),
        "scores": to_list_array(scores),
    }
    return pa.table({"query": ids, **list_columns, "floor": scores[:, -1]})


def _leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    tree = BoxTree(points, (len(points) // search.LEAF_ITEMS).bit_length())
    for _, leaf in group_indices_by_label(tree.leaves(points)):
        yield from np.array_split(leaf, math.ceil(len(leaf) / (2 * search.LEAF_ITEMS)))


def _random_rotation(
    random: np.random.Generator, length: int, first: bool
) -> np.ndarray:
    """Return a random rotation, or the identity for the first tree, as a model's axes already split best."""
    return (
        np.eye(length)
        if first
        else np.linalg.qr(random.normal(size=(length, length)))[0]
    )
