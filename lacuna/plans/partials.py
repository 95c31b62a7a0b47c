"""Aggregation of fixed-size arrays, such as Gram matrices, over all partitions of a DataFrame."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Number of partial results per key that one merge task combines.
FAN_IN = 64

# Partial results are merged on the executors until they total no more than this, or one set is left.
MAX_COLLECT_BYTES = 64 * 2**20

PARTIAL_SCHEMA = "key STRING, group BIGINT, total BINARY"

KeyedArrays = Iterable[tuple[str, np.ndarray]]
Partial = tuple[str, int, np.ndarray]
MergeFunctions = Mapping[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]


def aggregate_arrays(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], KeyedArrays],
    size: int,
    n_partitions: int | None = None,
    merges: MergeFunctions | None = None,
) -> dict[str, np.ndarray]:
    """Apply `func` to each batch of a DataFrame and sum the resulting arrays by key.

    The amount collected to the driver does not grow with the input: each task sums its own batches,
    and a tree aggregation merges the task results.

    size: the total number of doubles across all keys.
    n_partitions: the partition count of `df`. If omitted, `df` should be stored or cached, since
        looking up the count triggers its shuffles.
    merges: optional per-key functions that combine two arrays in place of addition.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_partials(
            _merge_partials(
                (
                    partial
                    for batch in batches
                    for partial in _deserialize_partials(batch)
                ),
                merges,
            )
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        return _serialize_partials(
            _merge_partials(
                (
                    (key, partition_id, array)
                    for batch in batches
                    for key, array in func(batch)
                ),
                merges,
            )
        )

    n_partials = df.rdd.getNumPartitions() if n_partitions is None else n_partitions
    partials_df = df.mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
    while n_partials > FAN_IN or (
        n_partials > 1 and n_partials * size * 8 > MAX_COLLECT_BYTES
    ):
        partials_df = partials_df.repartition("key", "group").mapInArrow(
            merge_partition, PARTIAL_SCHEMA
        )
        n_partials = math.ceil(n_partials / FAN_IN)
    collected_partials = (
        (key, 0, array)
        for key, _, array in _deserialize_partials(partials_df.toArrow())
    )
    return {key: total for key, _, total in _merge_partials(collected_partials, merges)}


def _merge_partials(
    partials: Iterable[Partial], merges: MergeFunctions | None
) -> Iterator[Partial]:
    totals = {}
    for key, group, array in partials:
        merge = (merges or {}).get(key, np.add)
        totals[key, group] = (
            merge(totals[key, group], array) if (key, group) in totals else array
        )
    return ((key, group, total) for (key, group), total in totals.items())


def _serialize_partials(partials: Iterable[Partial]) -> Iterator[pa.RecordBatch]:
    """Serialize each partial result and assign it to its merge group at the next tree level."""
    for key, group, total in partials:
        yield pa.record_batch(
            {"key": [key], "group": [group // FAN_IN], "total": [_to_bytes(total)]}
        )


def _deserialize_partials(partials: pa.RecordBatch | pa.Table) -> Iterator[Partial]:
    for key, group, total in zip(*partials.columns):
        yield key.as_py(), group.as_py(), _from_bytes(total.as_buffer())


def _to_bytes(total: np.ndarray) -> bytes:
    """Serialize an array, using a sparse encoding if it is mostly zeros, as when a task touches few columns."""
    indices = (
        np.flatnonzero(total)
        if 2 * np.count_nonzero(total) < np.size(total)
        else slice(None)
    )
    return pickle.dumps((np.shape(total), indices, np.ravel(total)[indices]))


def _from_bytes(content: pa.Buffer) -> np.ndarray:
    shape, indices, values = pickle.loads(content)
    total = np.zeros(math.prod(shape), values.dtype)
    total[indices] = values
    return total.reshape(shape)
