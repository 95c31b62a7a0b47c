"""Map sparse ids to contiguous indices while preserving their order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from lacuna.operators.joins import skew_join
from lacuna.sources.storage import durable

# Maximum number of hot columns whose indices are broadcast, regardless of matrix size.
MAX_HOT_COLUMNS = 1024


def build_index_map(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Map each distinct `key` to its zero-based position in sort order, stored in `index_col`.

    The ids are range-partitioned and numbered within each partition. Only the partition sizes, one row
    each, go through a cumulative sum and are broadcast. A sort reads its input twice, so the distinct ids
    are checkpointed first. The second checkpoint keeps the sampled range boundaries stable.
    """
    sorted_keys = durable(df.select(key).distinct()).orderBy(key)
    ids = durable(
        sorted_keys.selectExpr(
            key, "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
        )
    )
    partition_stats = ids.groupBy("part").agg(
        F.max("id").alias("last"), count("*").alias("n")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - 1 - col("last")
    with_offsets = ids.join(
        broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets.select(key, expr("id + shift").alias(index_col))


def add_dense_indices(
    cells: DataFrame, row_map: DataFrame, column_map: DataFrame
) -> DataFrame:
    """Add `row_index` and `col_index` to materialized cells by joining the index maps for `i` and `j`.

    Both maps grow with the matrix, so they need shuffle joins. Only the indices of hot columns are broadcast,
    which lets their cells skip the second shuffle. The choice of hot columns does not affect the result.
    """
    is_hot = col("j").isin(_find_hot_columns(cells))
    hot_cells, cold_cells = (
        skew_join(cells.filter(predicate), row_map, "i")
        for predicate in (is_hot, ~is_hot)
    )
    indexed = hot_cells.join(broadcast(column_map.filter(is_hot)), "j").unionByName(
        skew_join(cold_cells, column_map, "j")
    )
    return indexed.select("i", "j", "row_index", "col_index", "value")


def restore_ids(
    predictions: DataFrame, row_map: DataFrame, column_map: DataFrame
) -> DataFrame:
    """Map the dense indices in `i` and `j` back to the original ids."""
    indexed = predictions.withColumnsRenamed({"i": "row_index", "j": "col_index"})
    return skew_join(
        skew_join(indexed, row_map, "row_index"), column_map, "col_index"
    ).select(*predictions.columns)


def _find_hot_columns(cells: DataFrame) -> list[int]:
    """Find the most frequent columns using a fixed-size approximate top-k sketch. The result may be empty."""
    (columns,) = cells.selectExpr(
        f"approx_top_k(j, {MAX_HOT_COLUMNS}, {MAX_HOT_COLUMNS}).item"
    ).first()
    return [j for j in columns if j is not None]
