"""DataFrames of NumPy messages keyed by logical partition id, so shuffles move whole arrays instead of cells."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from lacuna.functions.arrays import to_list_array
from lacuna.plans.partials import MergeFunctions, KeyedArrays, aggregate_arrays
from lacuna.session import BATCH_BYTES

MESSAGE_SCHEMA = "part INT, kind STRING, content BINARY"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"part": pa.int32(), "kind": pa.string(), "content": pa.binary()}
)

# Parquet options for vector payloads. Dictionary encoding and compression do not shrink them and add several copies.
PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(BATCH_BYTES),
}

# (partition id, kind, payload) tuples. Payloads consist of arrays and built-in types.
Messages = Iterable[tuple[int, str, object]]

# The payloads received by one partition, grouped by message kind.
Inbox = dict[str, list]


def serialize_messages(messages: Messages) -> pa.Table:
    return pa.Table.from_batches(_batches(messages), MESSAGE_ARROW_SCHEMA)


def deserialize_messages(rows: pa.Table | pa.RecordBatch) -> Messages:
    for partition_id, kind, payload in zip(
        rows["part"].to_pylist(), rows["kind"].to_pylist(), rows["content"]
    ):
        yield partition_id, kind, pickle.loads(payload.as_buffer())


def partition_and_cache(messages_df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition messages by `part` and eagerly cache them, so later cogroups shuffle only the incoming side."""
    cached_df = messages_df.repartition(n_partitions, "part").persist()
    cached_df.write.format("noop").mode("append").save()
    return cached_df


def build_cached_groups(
    df: DataFrame, n_partitions: int, kind: str, build: Callable[..., object]
) -> DataFrame:
    """Group by `part`, aggregate the other columns with `build` and cache the result, using a single shuffle."""

    @arrow_udf("BINARY")
    def build_payload(*columns: pa.Array) -> bytes:
        return pickle.dumps(build(*columns))

    payloads_df = (
        df.repartition(n_partitions, "part")
        .groupBy("part")
        .agg(build_payload(*df.drop("part").columns).alias("content"))
    )
    return partition_and_cache(
        payloads_df.select("part", lit(kind).alias("kind"), "content"), n_partitions
    )


def build_cached_from_messages(
    messages_df: DataFrame,
    n_partitions: int,
    kind: str,
    build: Callable[[list], object],
) -> DataFrame:
    """Apply `build` to the payloads each partition receives and cache the result."""

    def build_from_payloads(payloads: pa.Array) -> object:
        return build([pickle.loads(payload.as_buffer()) for payload in payloads])

    return build_cached_groups(
        messages_df.select("part", "content"), n_partitions, kind, build_from_payloads
    )


def map_messages(
    messages_df: DataFrame, func: Callable[[int, object], Messages]
) -> DataFrame:
    """Flat-map `func` over each message's partition id and payload, without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, _, payload in deserialize_messages(batch):
                yield from _batches(func(partition_id, payload))

    return messages_df.mapInArrow(map_batches, MESSAGE_SCHEMA)


def deliver(
    cached_df: DataFrame,
    incoming_df: DataFrame,
    n_partitions: int,
    func: Callable[[int, Inbox], Messages],
) -> DataFrame:
    """Cogroup incoming and cached messages by `part`, and return the messages `func` produces from each inbox."""

    def process_cogroup(cached: pa.Table, incoming: pa.Table) -> pa.Table:
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        inbox = defaultdict(list)
        for partition_id, kind, payload in (
            *deserialize_messages(cached),
            *deserialize_messages(incoming),
        ):
            inbox[kind].append(payload)
        return serialize_messages(func(partition_id, inbox))

    # `toDF` assigns new attribute ids, avoiding self-join ambiguity when `incoming_df` derives from `cached_df`.
    grouped_incoming = (
        incoming_df.toDF(*MESSAGE_ARROW_SCHEMA.names)
        .repartition(n_partitions, "part")
        .groupBy("part")
    )
    return (
        cached_df.toDF(*MESSAGE_ARROW_SCHEMA.names)
        .groupBy("part")
        .cogroup(grouped_incoming)
        .applyInArrow(process_cogroup, MESSAGE_SCHEMA)
    )


def total(
    messages_df: DataFrame,
    func: Callable[[int, object], Messages],
    size: int,
    n_partitions: int,
    merges: MergeFunctions | None = None,
) -> dict[str, np.ndarray]:
    """Apply `func` to each partition id and payload, and reduce its output by kind with `aggregate_arrays`."""

    def key_by_kind(batch: pa.RecordBatch) -> KeyedArrays:
        return (
            (kind, array)
            for partition_id, _, payload in deserialize_messages(batch)
            for _, kind, array in func(partition_id, payload)
        )

    return aggregate_arrays(messages_df, key_by_kind, size, n_partitions, merges)


def to_vector_table(
    messages_df: DataFrame, key: str, extract: Callable[[object], tuple]
) -> DataFrame:
    """Build a `key, vec` DataFrame from the ids and vectors that `extract` returns for each payload."""

    def unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, payload in deserialize_messages(batch):
                ids, vectors = extract(payload)
                yield pa.record_batch({key: ids, "vec": to_list_array(vectors)})

    return messages_df.mapInArrow(unpack_vectors, f"{key} BIGINT, vec ARRAY<DOUBLE>")


def _batches(messages: Messages) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `BATCH_BYTES`, so neither Python nor the JVM copies a whole partition at once."""
    rows, n_bytes = [], 0
    for partition_id, kind, payload in messages:
        rows.append(
            {"part": partition_id, "kind": kind, "content": pickle.dumps(payload)}
        )
        n_bytes += len(rows[-1]["content"])
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, MESSAGE_ARROW_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, MESSAGE_ARROW_SCHEMA)
