"""K-means clustering of matrix rows."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lacuna.functions.arrays import to_matrix
from lacuna.plans.partials import KeyedArrays, aggregate_arrays
from lacuna.sources.storage import cached

# Initial centroids come from the best of `NUM_INITS` runs on a sample of `SAMPLE_SIZE` rows.
NUM_INITS = 3
SAMPLE_SIZE = 5000

# Lloyd's algorithm stops once the relative decrease in the sum of squared distances is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-4

ClusterStats = dict[str, np.ndarray]


def cluster_rows(points: DataFrame, dim: int, k: int) -> DataFrame:
    """Group the rows `i, vec` into `k` non-empty clusters, or one per distinct vector if there are fewer.

    Returns `i`, the smallest `i` in its cluster as `cluster_id`, and its `distance` from the centroid.
    Sampling is only used for initialization; each later iteration scans all rows once to compute `k` sums.
    """

    def compute_full_stats(centres: np.ndarray) -> ClusterStats:
        def compute_batch_stats(batch: pa.RecordBatch) -> KeyedArrays:
            return _compute_cluster_stats(
                batch["i"].to_numpy(), to_matrix(batch["vec"], dim), centres
            ).items()

        return aggregate_arrays(
            points,
            compute_batch_stats,
            centres.size + 3 * k,
            merges={"first": np.minimum},
        )

    points = points.selectExpr("BIGINT(i)", "vec")
    with cached(points):
        sample = _sample_vectors(points, dim, k)
        if not len(sample):
            return points.selectExpr("i", "i AS cluster_id", "0D AS distance")
        compute_sample_stats = partial(
            _compute_cluster_stats, np.zeros(len(sample), np.int64), sample
        )
        rng = np.random.default_rng(0)
        init_runs = (
            _run_lloyd(_init_kmeans_plus_plus(sample, k, rng), compute_sample_stats)
            for _ in range(NUM_INITS)
        )
        centres, stats = _run_lloyd(
            min(init_runs, key=lambda run: run[1]["cost"])[0], compute_full_stats
        )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["vec"], dim)
            labels = _squared_distances(rows, centres).argmin(axis=0)
            distances = np.linalg.norm(rows - _compute_centroids(stats)[labels], axis=1)
            yield pa.record_batch(
                {
                    "i": batch["i"],
                    "cluster_id": stats["first"][labels],
                    "distance": distances,
                }
            )

    return points.mapInArrow(
        assign_clusters, "i BIGINT, cluster_id BIGINT, distance DOUBLE"
    )


def _sample_vectors(points: DataFrame, dim: int, k: int) -> np.ndarray:
    """Sample vectors, including at least `k` distinct ones if the table has that many."""
    sample = to_matrix(
        points.orderBy(xxhash64("i")).limit(SAMPLE_SIZE).toArrow()["vec"], dim
    )
    if len(set(map(tuple, sample.tolist()))) >= k:
        return sample
    distinct = points.select("vec").distinct().sort("vec").limit(k).toArrow()
    return np.vstack([sample, to_matrix(distinct["vec"], dim)])


def _init_kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw up to `k` distinct centroids, weighted by squared distance to the nearest one already chosen."""
    indices = [rng.integers(len(sample))]
    min_sq_distances = _squared_distances(sample, sample[indices])[0]
    while len(indices) < k and min_sq_distances.any():
        indices.append(
            rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(sample, sample[indices[-1:]])[0]
        )
    return sample[indices]


def _run_lloyd(
    centres: np.ndarray, compute_stats: Callable[[np.ndarray], ClusterStats]
) -> tuple[np.ndarray, ClusterStats]:
    """Run Lloyd's algorithm until it converges or an update would leave a cluster empty."""
    stats = compute_stats(centres)
    while (new_stats := compute_stats(_compute_centroids(stats)))["sizes"].all():
        improvement = stats["cost"] - new_stats["cost"]
        centres = _compute_centroids(stats)
        stats = new_stats
        if improvement <= CONVERGENCE_TOLERANCE * stats["cost"]:
            break
    return centres, stats


def _compute_cluster_stats(
    ids: np.ndarray, rows: np.ndarray, centres: np.ndarray
) -> ClusterStats:
    sq_distances = _squared_distances(rows, centres)
    membership = sq_distances.argmin(axis=0) == np.arange(len(centres))[:, None]
    min_ids = np.where(membership, ids, np.iinfo(np.int64).max).min(axis=1)
    return {
        "sizes": membership.sum(axis=1),
        "sums": membership @ rows,
        "first": min_ids,
        "cost": sq_distances.min(axis=0).sum(),
    }


def _compute_centroids(stats: ClusterStats) -> np.ndarray:
    return stats["sums"] / stats["sizes"][:, None]


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each centroid to each row."""
    return np.stack(
        [np.einsum("ij,ij->i", diff := rows - centre, diff) for centre in centres]
    )
