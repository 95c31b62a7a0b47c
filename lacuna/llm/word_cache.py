"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lacuna.llm.batches import from_bytes, to_bytes
from lacuna.llm.shingles import hash_strings

TOKEN_ID_DTYPE = np.dtype("<i4")

# Per-worker cache limits: the maximum word length in bytes, then the array sizes (68 MiB in total).
MAX_CACHED_WORD_BYTES = 48
MAX_CACHED_WORDS = 3 * 2**19
POOL_BYTES = 20 * 2**20
NUM_SLOTS = 2**22

# The highest Unicode whitespace code point.
MAX_WHITESPACE_CODE_POINT = 0x3000

# After a letter, each of these starts a new word, so that "so" and "so," share the cache entry for "so".
PUNCTUATION = ".,;:!?"

SPACE, MARK, LETTER = 1, 2, 3


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def may_be_split(token: str) -> bool:
    """Return whether a `WordCache` could split this token, preventing the tokenizer from matching it."""
    return any(char.isspace() or char in PUNCTUATION for char in token)


class ByteStringPool:
    """A fixed-capacity pool of byte strings, indexed in insertion order. Index 0 is the empty string."""

    def __init__(self) -> None:
        self._data = np.empty(POOL_BYTES, np.uint8)
        self._bounds = np.zeros(MAX_CACHED_WORDS + 2, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        return from_bytes(self._data, self._bounds[: self.count + 1]).take(indices)

    def add(self, strings: pa.BinaryArray) -> bool:
        """Append the strings if they all fit, and return whether they were added."""
        (data, bounds), end = to_bytes(strings), self._bounds[self.count]
        if (
            self.count + len(bounds) > len(self._bounds)
            or len(data) > len(self._data) - end
        ):
            return False
        self._data[end : end + len(data)] = data
        self._bounds[self.count : self.count + len(bounds)] = end + bounds
        self.count += len(strings)
        return True


class WordCache:
    """Encodes texts word by word using a direct-mapped cache. Each word includes its leading whitespace.

    A word hashes to a slot, which holds the pool index of the word most recently cached there and of its
    token ids. This uses a third of the memory of a dict. The cache is cleared when either pool is full.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        self._forget()
        self._kinds = np.zeros(256, np.uint8)
        for char_class, chars in (
            (SPACE, " \n"),
            (MARK, PUNCTUATION),
            (LETTER, string.ascii_letters),
        ):
            self._kinds[list(chars.encode())] = char_class
        self._ends_space = np.zeros((256, 256), bool)
        for space in filter(
            str.isspace, map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))
        ):
            *leading_bytes, last_byte = space.encode()
            self._ends_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = to_bytes(texts)
        char_classes = self._kinds.take(data)
        space_idx = np.flatnonzero(char_classes == SPACE)
        punct_idx = np.flatnonzero(char_classes == MARK)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx] = ~self._ends_space[
            data.take(space_idx - 2, mode="clip"), data[space_idx - 1]
        ]
        is_boundary[punct_idx] = char_classes[punct_idx - 1] == LETTER
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes(self._lookup(words.dictionary).take(words.indices))
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, bounds)]
            // TOKEN_ID_DTYPE.itemsize,
            ids.view(TOKEN_ID_DTYPE),
        )

    def _lookup(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each of the distinct `words` as bytes, encoding any cache misses."""
        slots = hash_strings(words) % NUM_SLOTS
        indices = self._numbers[slots]
        cached_ids = self._ids.take(indices)
        is_miss = pc.not_equal(self._words.take(indices), words)
        new_words = words.filter(is_miss)
        word_strings = (
            new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        id_lists = pa.array(self._encode_words(word_strings), pa.list_(pa.int32()))
        encoded = from_bytes(
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize,
        )

        is_cacheable = pc.binary_length(new_words).to_numpy() <= MAX_CACHED_WORD_BYTES
        start_index = self._words.count
        if self._words.add(new_words.filter(is_cacheable)) and self._ids.add(
            encoded.filter(is_cacheable)
        ):
            self._numbers[slots[np.asarray(is_miss)][is_cacheable]] = np.arange(
                start_index, self._words.count
            )
        else:
            self._forget()
        return pc.replace_with_mask(cached_ids, is_miss, encoded)

    def _forget(self) -> None:
        self._numbers, self._words, self._ids = (
            np.zeros(NUM_SLOTS, np.int32),
            ByteStringPool(),
            ByteStringPool(),
        )
