"""Byte-level BPE using dynamic programming over prefixes. Produces the same ids as pairwise merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one possible last token: the
one that ends at that position and is compatible with the last token of the preceding prefix.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lacuna.errors import InputError
from lacuna.llm.batches import (
    SLICE_BYTES,
    from_bytes,
    map_texts,
    offsets,
    cache_per_worker,
    split_by_size,
    to_bytes,
)
from lacuna.llm.word_cache import WordCache, may_be_split

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into `doc_id, ids` using the byte-level BPE JSON file at `tokenizer_path`.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty
    text produces an empty array, and nothing is truncated. Duplicate rows and null ids are preserved.
    Extra columns are ignored, and an empty input produces no rows.
    """
    get_codec = _get_cached_codec(docs, tokenizer_path)
    return map_texts(docs, lambda texts: [get_codec().encode(texts)], "ids ARRAY<INT>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `doc_id, ids` rows into `doc_id, text`, including special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _get_cached_codec(encoded, tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_by_size(
                pc.list_value_length(batch["ids"]).to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": get_codec().decode(batch["ids"][rows]),
                    }
                )

    ids_df = encoded.selectExpr("BIGINT(doc_id)", "coalesce(ids, array()) AS ids")
    return ids_df.mapInArrow(decode_partition, "doc_id BIGINT, text STRING")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass. Return `doc_id, ids, decoded` and `lossless`, true if the text is unchanged."""
    get_codec = _get_cached_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        decoded = get_codec().decode(ids)
        return [ids, decoded, pc.equal(decoded, texts)]

    return map_texts(
        docs, encode_and_decode, "ids ARRAY<INT>, decoded STRING, lossless BOOLEAN"
    )


class PrefixEncoder:
    """BPE encoder for a single pre-token that is already mapped to the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        # Maps each reachable token to (merge rank, left token, right token). Single characters rank first.
        self._origin = {
            token: (-1, token, token)
            for text, token in vocabulary.items()
            if len(text) == 1
        }
        self._merge_rank: dict[tuple[int, int], int] = {}
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            if (
                left in self._origin
                and right in self._origin
                and self._compatible(left, right)
            ):
                self._merge_rank[left, right] = rank
                self._origin[vocabulary[left_text + right_text]] = (rank, left, right)
        self._suffixes = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in self._origin:
                self._suffixes.add_word(text, (token, len(text)))
        self._suffixes.make_automaton()

    def encode(self, pre_token: str) -> list[int]:
        backpointers: list[tuple[int, int] | None] = [None] * len(pre_token)
        for end, (token, length) in self._suffixes.iter(pre_token):
            if backpointers[end] is None and (
                length > end or self._compatible(backpointers[end - length][0], token)
            ):
                backpointers[end] = (token, end - length)
        ids, end = [], len(pre_token) - 1
        while end >= 0:
            token, end = backpointers[end]
            ids.append(token)
        return ids[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have a merge
        that takes priority over the one just undone. Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Codec:
    """Encoder and decoder for Arrow arrays, built from the contents of a tokenizer JSON file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        vocabulary = spec["model"]["vocab"]
        self._pieces = PrefixEncoder(vocabulary, _parse_merges(spec))
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = WordCache(lambda words: map(self._encode_word, words))

        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(non_printable, start=256))
        id_to_bytes = {token: text.encode() for text, token in self._special.items()}
        for text, token in vocabulary.items():
            if token not in id_to_bytes:
                id_to_bytes[token] = text.translate(code_point_to_byte).encode(
                    "latin-1"
                )
        self._unknown = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._words.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, bounds = to_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            )
        )
        texts = from_bytes(
            data, bounds[offsets(pc.list_value_length(id_lists).to_numpy())]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._around_special.split(word)):
            if index % 2:
                ids.append(self._special[part])
            else:
                for pre_token, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._pieces.encode(pre_token)
        return ids


def _get_cached_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise InputError(f"{tokenizer_path} is not a plain byte-level BPE")
    return cache_per_worker(df.sparkSession, Codec, tokenizer_json)


def _parse_merges(spec: dict) -> list[tuple[str, str]]:
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in spec["model"]["merges"]
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether a tokenizer covers all bytes, lists merges in training order and sets no extra options."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            may_be_split(token["content"]),
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    ranks = {
        left + right: rank for rank, (left, right) in enumerate(_parse_merges(spec))
    }
    in_order = all(
        ranks.get(part, -1) < rank
        for rank, merge in enumerate(_parse_merges(spec))
        for part in merge
    )
    return in_order and model["vocab"].keys() >= set(ByteLevel.alphabet())
