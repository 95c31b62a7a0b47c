"""Word and word n-gram hashing (64-bit) for a batch of texts.

A word is a run of characters other than ASCII whitespace. Ragged results are returned as a pair: the
flattened values of all texts, and the number of values per text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lacuna.functions.arrays import concat_ranges
from lacuna.functions.hashing import mix64, generate_seeds
from lacuna.llm.batches import offsets, segment_ids


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, dictionary-encoded so that each distinct word is processed only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(pc.binary_length(word_lists.values), 0)
    counts = np.diff(
        offsets(non_empty.to_numpy(zero_copy_only=False))[word_lists.offsets.to_numpy()]
    )
    return word_lists.values.dictionary_encode().filter(non_empty), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    return hash_strings(words.dictionary)[words.indices.to_numpy()]


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram of `width` items. A non-empty text with fewer items is hashed as a single n-gram."""
    padded = np.zeros(len(hashes) + (len(counts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + segment_ids(counts) * width] = hashes
    sums = sum(
        padded[shift : shift - width] * factor
        for shift, factor in enumerate(generate_seeds(width) | 1)
    )
    ngram_counts = np.maximum(counts - width + 1, counts > 0)
    return (
        mix64(sums[concat_ranges(offsets(counts + width)[:-1], ngram_counts)]),
        ngram_counts,
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `shingle_set`, in ascending order."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashes, counts = hash_ngrams(hash_words(words), counts, width)
    bounds = offsets(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], np.diff(offsets(is_first_occurrence)[bounds])


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of `width` words, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
