"""Near-duplicate removal by fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
from pyspark.sql import DataFrame

from lacuna.functions.hashing import mix64, generate_seeds
from lacuna.llm.batches import segment_ids
from lacuna.llm.corpus import wrap_rows_in_struct
from lacuna.llm.linking import SimilarityConfig, cluster_similar_documents
from lacuna.operators.joins import size_aware_join

# This banding has a false negative rate of 3e-7 at the threshold, and 2e-10 at a Jaccard index of 0.8.
DEFAULT_SIMILARITY = SimilarityConfig(bands=56, rows=5)

# Low bits of a bin value that hold the hash. The high bits hold the round, so earlier rounds take precedence.
VALUE_BITS = 40
EMPTY_SENTINEL = np.iinfo(np.uint64).max


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster documents into connected components of the similarity graph.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (true for that id).
    A text shorter than the shingle width forms a single shingle. Null or wordless texts have no shingles and
    never match. Rows with a null id never match either, and are kept. Rows with the same id are all returned,
    in one component. Other columns are ignored, and empty input returns no rows.
    """
    return cluster_similar_documents(docs, fast_sketch, similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return size_aware_join(
        wrap_rows_in_struct(docs), duplicate_ids, "doc_id", "left_anti"
    ).select("row.*")


def fast_sketch(hashes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Sketch each set into `length` bins. Two sets match in a bin with probability equal to their Jaccard index.

    In each of the first `length` rounds, every element is hashed into a bin, which keeps its minimum
    value. In round `length + b` all elements go to bin `b`, so no bin stays empty. A set stops being processed
    once its sketch is full, after O(size + length log length) hashes. Rounds run in batches of doubling size.
    """
    sketches = np.full((len(counts), length), EMPTY_SENTINEL)
    set_ids = segment_ids(counts)
    salts = generate_seeds(2 * length)
    next_round = 0
    while len(hashes):
        rounds = np.arange(
            next_round, min(2 * next_round + 1, 2 * length), dtype=np.uint64
        )[:, None]
        salted_hashes = mix64(hashes + salts[rounds])
        bins = np.where(
            rounds < length,
            (salted_hashes >> VALUE_BITS) * length >> (64 - VALUE_BITS),
            rounds % length,
        )
        values = (rounds << VALUE_BITS) | (salted_hashes & (2**VALUE_BITS - 1))
        np.minimum.at(
            sketches.ravel(),
            (bins.view(np.int64) + set_ids * length).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == EMPTY_SENTINEL)[set_ids]
        hashes = hashes[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches
