"""Conversions between Spark array columns, Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target number of doubles per output batch of `map_vectors`.
BATCH_ELEMENTS = 2**21


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have `width` elements."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_padded_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert lists of up to `width` elements to a matrix. Missing, null and non-finite elements become 0."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    elements = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < lengths[:, None]] = np.where(
        np.isfinite(elements), elements, 0.0
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records. Using Arrow gives Spark size statistics for the relation."""
    struct_type = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_vector_df(
    spark: SparkSession, key_col: str, ids: np.ndarray, vectors: np.ndarray
) -> DataFrame:
    """Create a DataFrame from a local matrix, with the ids in `key_col` and the matrix rows in `vec`."""
    return spark.createDataFrame(
        pa.table({key_col: ids, "vec": to_list_array(vectors)})
    )


def collect_vectors(
    df: DataFrame, key_col: str, ids: np.ndarray, width: int
) -> np.ndarray:
    """Collect each id's `vec` into a matrix, with zeros for missing ids. `ids` must be sorted ascending."""
    ids_df = df.sparkSession.createDataFrame(pa.table({key_col: ids}))
    matched = df.join(ids_df, key_col, "left_semi").toArrow()
    vectors = np.zeros((len(ids), width))
    vectors[np.searchsorted(ids, matched[key_col].to_numpy())] = to_matrix(
        matched["vec"], width
    )
    return vectors


def map_vectors(
    df: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    width: int,
    output_width: int,
) -> DataFrame:
    """Apply `transform` to the `vec` column, passing each batch as a matrix. Other columns are unchanged."""
    vec_index = df.columns.index("vec")
    batch_size = max(1, BATCH_ELEMENTS // max(1, output_width))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                yield chunk.set_column(
                    vec_index,
                    "vec",
                    to_list_array(transform(to_matrix(chunk["vec"], width))),
                )

    return df.mapInArrow(transform_batches, df.schema.toNullable())


def times(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Right-multiply every `vec` by a small local matrix."""
    return map_vectors(df, lambda rows: rows @ matrix, *matrix.shape)


def rebatch(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's numeric columns as NumPy arrays, in batches of about `target_rows` rows."""

    def to_numpy_columns(buffer: list[pa.RecordBatch]) -> list[np.ndarray]:
        return [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield to_numpy_columns(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield to_numpy_columns(buffer)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a `(label, indices)` pair for each distinct integer label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )
