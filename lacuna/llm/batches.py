"""Helpers for running NumPy and Arrow code over text in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from lacuna.llm.corpus import sanitize_text

Built = TypeVar("Built")

# Approximate amount of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2**20

# Fixed overhead added to each row's size, which caps the row count of a slice of short texts.
ROW_BYTES = 2**10


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in slices containing roughly `SLICE_BYTES` of `text`."""
    for batch in batches:
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        yield from (batch[row_slice] for row_slice in _slice_by_bytes(batch["text"]))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to each slice of texts, returning the `keep` columns plus the computed `schema` columns."""
    output_schema = StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(schema)]
    ).toNullable()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *func(batch["text"])], output_schema.names
            )

    return docs.select(*keep, sanitize_text().alias("text")).mapInArrow(
        process_partition, output_schema
    )


def map_text_column(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF. Intended for fixed-size results."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_by_bytes(texts)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` and return a getter for tasks that calls `factory` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"ingredients": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["ingredients"])
        return cache["built"]

    return get_or_create


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the offsets. The array must not contain nulls."""
    _, byte_offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def from_bytes(data: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32, copy=False)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    return split_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, SLICE_BYTES)
