"""Document fingerprints using MinHash with a universal hash family (Broder, 1997).

A fingerprint is a signature of 32-bit values packed into a BINARY. It depends only on the text, so it
can be persisted and compared across runs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, size, substring, transform

from lacuna.functions.hashing import generate_seeds
from lacuna.llm.batches import from_bytes, map_text_column, offsets
from lacuna.llm.linking import SimilarityConfig, cluster_similar_documents
from lacuna.llm.shingles import hash_shingles

# 128 hash values. LSH banding misses a pair at the similarity threshold with probability 5e-6.
DEFAULT_SIMILARITY = SimilarityConfig(bands=32, rows=4)

COORDINATE_DTYPE = np.dtype(">u4")


def fingerprint(
    text: Column | str = "text", config: SimilarityConfig = DEFAULT_SIMILARITY
) -> Column:
    """Compute a deterministic MinHash fingerprint of the full text. All bits are set if it is null or has no words."""
    n_hashes = config.bands * config.rows

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = minhash(*hash_shingles(texts, config.width), n_hashes).astype(
            COORDINATE_DTYPE
        )
        return from_bytes(
            signatures, np.arange(len(texts) + 1) * n_hashes * COORDINATE_DTYPE.itemsize
        )

    return map_text_column(text, compute_signatures, "BINARY")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two fingerprints match."""
    width = COORDINATE_DTYPE.itemsize

    def match_fraction(pair: Column) -> Column:
        positions = sequence(lit(1), F.length(pair[0]), lit(width))
        matches = F.filter(
            positions,
            lambda pos: substring(pair[0], pos, width)
            == substring(pair[1], pos, width),
        )
        return size(matches) / size(positions)

    # Spark does not allow Python UDFs inside a lambda, so pass both fingerprints in as its argument.
    return transform(array(array(left, right)), match_fraction)[0]


def match_fingerprints(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Join documents on their fingerprints' LSH bands, and cluster those that meet the Jaccard threshold.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` (true for that id).
    Rows with a null id, null text or no words never match. Rows with the same id are all returned, in the
    same cluster. Extra columns are ignored, and an empty input produces no rows.
    """
    return cluster_similar_documents(docs, minhash, config)


def minhash(hashes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Compute each set's MinHash signature using `length` multiply-add-shift functions (Dietzfelbinger, 1996).

    With an odd multiplier, `a x + b` permutes the 64-bit integers. The upper 32 bits of each minimum are kept.
    """
    starts = offsets(counts)[:-1][counts > 0]
    minima = np.empty((length, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for multiplier, addend, row in zip(
        generate_seeds(length, stream=2) | 1, generate_seeds(length, stream=3), minima
    ):
        np.multiply(hashes, multiplier, out=permuted)
        permuted += addend
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.full((len(counts), length), 2**32 - 1, np.uint64)
    signatures[counts > 0] = minima.T >> 32
    return signatures
