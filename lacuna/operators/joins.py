"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, expr, struct

from lacuna.settings import BROADCAST_BYTES

# Conservative size estimate for a row of a few numeric columns in a broadcast hash table.
BROADCAST_ROW_BYTES = 128

# Number of time buckets per as-of join tolerance window. Each key's buckets are sorted independently.
BUCKETS_PER_WINDOW = 360


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed table to a lookup table with unique keys. The first join key must be an integer.

    Spark broadcasts `lookup_df` if it is small. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only if no upstream or downstream aggregation shares the join's
    partitioning. Recomputing the key before and after the join guarantees that. The recomputed lookup
    key is non-nullable, which avoids an inferred filter on `lookup_df` that would prevent shuffle reuse.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key = keys[0]
    rekeyed = lookup_df.filter(f"{key} IS NOT NULL").withColumn(
        key, expr(f"coalesce({key} | 0, 0)")
    )
    return df.join(rekeyed, keys, how).withColumn(key, expr(f"{key} | 0"))


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast `lookup_df` if it fits in `spark.lacuna.broadcastBytes`, otherwise fall back to `skew_join`.

    Use this when the rows of `df` are large enough that avoiding a shuffle justifies an extra count.
    `lookup_df` should have only a few numeric columns and be cheap to count, such as a stored table.
    """
    if lookup_df.count() * BROADCAST_ROW_BYTES <= BROADCAST_BYTES.get(df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)
    return skew_join(df, lookup_df, key, how)


def asof_join_forward(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Join each probe to the first event with the same key at or up to `tolerance` after the probe's time.

    Both tables have an integer timestamp in `at`. The matched event is added as the struct `next`,
    containing `at` and its other non-key columns, which also break ties. Unmatched probes are dropped.

    To avoid a range join, rows with equal timestamps are merged and the next event is looked up within
    a short time bucket, falling back to a summary with one row per bucket.
    """
    payload_columns = [name for name in events.columns if name not in (*keys, "at")]
    timeline = (
        events.select(*keys, "at", struct("at", *payload_columns).alias("event"))
        .unionByName(probes.select(*keys, "at"), allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(F.min("event").alias("event"))
        .withColumn("bucket", expr(f"at DIV {max(1, tolerance // BUCKETS_PER_WINDOW)}"))
    )
    within_bucket = Window.partitionBy(*keys, "bucket").orderBy(desc("at"))
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc("bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = timeline.groupBy(*keys, "bucket").agg(F.min("event").alias("event"))
    buckets = buckets.select(
        *keys, "bucket", F.min("event").over(later_buckets).alias("later")
    )
    timeline = skew_join(
        timeline.withColumn("event", F.min("event").over(within_bucket)),
        buckets,
        [*keys, "bucket"],
    )
    matched = timeline.select(*keys, "at", coalesce("event", "later").alias("next"))
    return skew_join(
        probes, matched.filter(expr("next.at - at") <= tolerance), [*keys, "at"]
    )
