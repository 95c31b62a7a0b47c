"""SparkSession setup and the default configuration for Lacuna jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Size at which an Arrow batch of large rows is flushed between the JVM and Python.
BATCH_BYTES = 2**21

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Iterative jobs repeat the same stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("lacuna").config(
        map={**DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Each matrix block is one large row. By default Spark sends a worker so many rows per batch that its
    memory usage scales with partition size, even though it processes one block at a time.
    """
    return _with_default_conf(spark, ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it.

    By default shuffle files remain until garbage collection, so they accumulate across iterations and fill the disks.
    """
    return _with_default_conf(spark, SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def _with_default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
