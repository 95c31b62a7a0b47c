"""File storage for token ids, bit-packed to the minimum width that the vocabulary needs.

A store is a directory of two Parquet tables, so it works with Spark's committer and any Hadoop file system:

- `blocks`: one file per shard, sorted by `doc_id` within and across files. Each row is a block of whole
  documents: `packed` holds their token ids at `bits` bits each, least significant bit first, unpadded;
  `doc_ids` and `ends` give each document's end offset; `offset` is the block's token offset in the shard.
- `shards`: each shard's global token offset, `base`, and its token count, `n_tokens`.

Token `k` of a block starts at bit `k * bits`, so any range can be unpacked without the preceding tokens.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from tokenizers import Tokenizer

from lacuna.errors import InputError
from lacuna.llm.batches import (
    byte_windows,
    from_bytes,
    offsets,
    cache_per_worker,
    split_by_size,
    iter_text_slices,
)
from lacuna.llm.corpus import sanitize_text
from lacuna.llm.word_cache import TOKEN_ID_DTYPE, WordCache, may_be_split
from lacuna.operators.joins import size_aware_join
from lacuna.sources.storage import replacing

# Target tokens per block. A block ends with the document that crosses this threshold.
BLOCK_TOKENS = 2**16

BLOCK_SCHEMA = "offset BIGINT, first_id BIGINT, last_id BIGINT, doc_ids ARRAY<BIGINT>, ends ARRAY<BIGINT>, packed BINARY"
SHARD_SCHEMA = "shard INT, base BIGINT, n_tokens BIGINT"

# Store packed ids uncompressed, in row groups small enough for a lookup to skip most of a file.
FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

# Tokenizer steps that process each `WordCache` word independently of its context.
WORD_LEVEL_STEPS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "Lowercase", "Whitespace", "BertPreTokenizer")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize each text with the JSON tokenizer at `tokenizer_path`, append `end_id`, and write a store atomically.

    A null or empty text yields only `end_id`, and nothing is truncated. Null `doc_id`s sort first. Rows with
    duplicate `doc_id`s are all written, ordered by text. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    description = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id <= np.iinfo(TOKEN_ID_DTYPE).max:
        raise InputError(f"{end_id} cannot be a token id")
    bits = max(
        1, end_id, *Tokenizer.from_str(description).get_vocab().values()
    ).bit_length()
    texts = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        "doc_id"
    )
    texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "text", sanitize_text()
    )
    blocks = texts.mapInArrow(
        partial(
            _pack_shard,
            cache_per_worker(spark, _build_encoder, description),
            end_id,
            bits,
        ),
        BLOCK_SCHEMA,
    )
    blocks = blocks.select(
        spark_partition_id().alias("shard"), lit(bits).alias("bits"), "*"
    )
    with replacing(spark, path) as staging_path:
        blocks.write.options(**FILE_OPTIONS).parquet(f"{staging_path}/blocks")
        shard_sizes = (
            _blocks(spark, staging_path)
            .groupBy("shard")
            .agg(expr("sum(element_at(ends, -1)) AS n_tokens"))
        )
        base = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_sizes.select("shard", base.alias("base"), "n_tokens").write.parquet(
            f"{staging_path}/shards"
        )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: range | None = None, raw: bool = False
) -> DataFrame:
    """Read `doc_id, start, n_tokens, ids` for each stored document, where `start` is its global token offset.

    With `doc_ids`, only the blocks and bytes of that range of documents are unpacked. With `raw`, `ids`
    is a BINARY of little-endian 32-bit integers instead of an array.
    """
    blocks = _blocks(spark, path)
    if doc_ids is not None:
        blocks = blocks.filter(
            (col("last_id") >= doc_ids.start) & (col("first_id") < doc_ids.stop)
        )
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if raw else 'ARRAY<INT>'}"
    return size_aware_join(blocks, _read_shards(spark, path), "shard").mapInArrow(
        partial(_unpack_documents, doc_ids, raw), schema
    )


def read_window(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Read one training window: the token ids at global offsets `[start, stop)`, across document boundaries."""
    shards = (
        _read_shards(spark, path)
        .filter(f"base < {stop} AND base + n_tokens > {start}")
        .orderBy("shard")
        .collect()
    )
    chunks = [np.empty(0, TOKEN_ID_DTYPE)]
    for shard in shards:
        local_start = start - shard.base
        local_stop = stop - shard.base
        predicate = f"shard = {shard.shard} AND offset < {local_stop} AND offset + element_at(ends, -1) > {local_start}"
        for block in sorted(
            _blocks(spark, path).filter(predicate).collect(), key=lambda row: row.offset
        ):
            bounds = max(local_start - block.offset, 0), min(
                local_stop - block.offset, block.ends[-1]
            )
            chunks.append(unpack_ids(block.packed, block.bits, *bounds))
    return np.concatenate(chunks)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the lowest `bits` bits of each id into a contiguous bit stream."""
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions `[start, stop)` of `pack_ids` output, reading only the bytes that hold them."""
    first_byte, first_bit = divmod(start * bits, 8)
    windows = byte_windows(
        np.frombuffer(packed, np.uint8)[first_byte : (stop * bits + 7) // 8]
    )
    bit_offsets = first_bit + bits * np.arange(stop - start)
    return (
        (windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)) & (2**bits - 1)
    ).astype(TOKEN_ID_DTYPE)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard INT, bits INT, {BLOCK_SCHEMA}").parquet(
        f"{path}/blocks"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _build_encoder(description: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder from tokenizer JSON, using a `WordCache` when that produces the same ids."""
    # Each task has one core, so stop the tokenizers library from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        batches = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        return [encoding.ids for batch in batches for encoding in batch]

    if _supports_word_cache(json.loads(description)):
        return WordCache(encode).encode
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))


def _supports_word_cache(spec: dict) -> bool:
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"]
    if not pre_tokenizer or spec["model"].get("dropout"):
        return False
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    steps = [
        *(normalizer.get("normalizers", [normalizer]) if normalizer else []),
        *pre_tokenizers,
    ]
    return (
        all(
            any(supported.items() <= step.items() for supported in WORD_LEVEL_STEPS)
            for step in steps
        )
        and bool(pre_tokenizers and pre_tokenizers[0].get("use_regex", True))
        and not any(
            token["rstrip"] or may_be_split(token["content"])
            for token in spec["added_tokens"]
        )
    )


def _pack_shard(
    encoder: Callable[[], Callable],
    end_id: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in iter_text_slices(batches):
        id_lists = encoder()(batch["text"])
        counts = pc.list_value_length(id_lists).to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets(counts)[1:], end_id)
        bounds = offsets(counts + 1)
        for block in split_by_size(counts + 1, BLOCK_TOKENS):
            doc_ids = batch["doc_id"][block]
            start = bounds[block.start]
            stop = bounds[block.stop]
            yield pa.record_batch(
                {
                    "offset": [tokens_written + start],
                    "first_id": [pc.min(doc_ids)],
                    "last_id": [pc.max(doc_ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "ends": [bounds[1:][block] - start],
                    "packed": [pack_ids(ids[start:stop], bits)],
                }
            )
        tokens_written += len(ids)


def _unpack_documents(
    wanted: range | None, raw: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            doc_ids = block["doc_ids"].values
            bounds = np.concatenate([[0], block["ends"].values.to_numpy()])
            if wanted is not None:
                doc_id_bounds = [wanted.start, max(wanted.start, wanted.stop)]
                start, stop = doc_ids.null_count + np.searchsorted(
                    doc_ids.drop_null().to_numpy(), doc_id_bounds
                )
                doc_ids = doc_ids[start:stop]
                bounds = bounds[start : stop + 1]
            ids = unpack_ids(
                block["packed"].as_buffer(),
                block["bits"].as_py(),
                bounds[0],
                bounds[-1],
            )
            doc_offsets = bounds - bounds[0]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block["base"].as_py()
                    + block["offset"].as_py()
                    + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": (
                        from_bytes(ids, doc_offsets * TOKEN_ID_DTYPE.itemsize)
                        if raw
                        else pa.ListArray.from_arrays(doc_offsets, ids)
                    ),
                }
            )
