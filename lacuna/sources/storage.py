"""Shared storage for checkpoints and for job output that has no explicit path.

Everything is stored under `spark.checkpoint.dir`, so completed work survives executor loss.
"""

import io
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lacuna.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Empty marker file that identifies a directory as job output, which a later run may overwrite.
OUTPUT_MARKER = "_LACUNA"


class Location:
    """A path on a Hadoop-compatible file system. Intended for directory listings and small files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def hidden_sibling(self, label: str) -> str:
        """Return a unique sibling path, prefixed with an underscore so that Spark readers ignore it."""
        path = self._files.makeQualified(self._path)
        return self._hadoop.fs.Path(
            path.getParent(), f"_{path.getName()}.{label}-{uuid.uuid4().hex}"
        ).toString()

    def rename(self, path: str) -> None:
        if not self._files.rename(self._path, self._hadoop.fs.Path(path)):
            raise OSError(f"could not rename {self._path} to {path}")

    def write(self, content: bytes = b"") -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_arrays(self, **arrays: np.ndarray) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self.write(buffer.getvalue())

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def read_arrays(self) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(self.read())))


class _ScratchFolder(Location):
    """A uniquely named temporary directory. This is the only kind of `Location` that supports deletion."""

    def __init__(self, spark: SparkSession, name: str, beside: Location | None = None):
        self.path = (
            beside.hidden_sibling(name) if beside else make_unique_path(spark, name)
        )
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lacuna-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/lacuna/{name}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_path: str | None, name: str) -> str:
    """Return `output_path` if provided, otherwise a unique path under the shared directory."""
    return output_path or make_unique_path(spark, name)


def durable(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. An already cached DataFrame stays cached."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class ScratchTables:
    """Temporary tables for iterative jobs, written to the shared directory and deleted on exit.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so estimation
    errors do not compound across the joins of successive iterations.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, _ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def table(self, name: str, frame: DataFrame, **options: str) -> DataFrame:
        """Write a table with the given Parquet options and read it back, replacing any table of the same name."""
        scratch_dir = _ScratchFolder(self._spark, f"scratch-{name}")
        try:
            frame.write.options(**options).parquet(scratch_dir.path)
        except BaseException:
            scratch_dir.remove()
            raise
        if name in self._folders:
            self._folders[name].remove()
        self._folders[name] = scratch_dir
        return self._spark.read.schema(frame.schema).parquet(scratch_dir.path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces `path` only if the `with` block succeeds.

    Raises `InputError` unless the path is new, empty or a previous job output. The previous output
    stays readable during staging, so the new output may be derived from it. On commit it is moved to
    a hidden sibling directory as a backup, not deleted.
    """
    target = Location(spark, path)
    if (existing_names := target.names()) and OUTPUT_MARKER not in existing_names:
        raise InputError(
            f"{path} holds files that are not an earlier output; choose another path"
        )
    staging_dir = _ScratchFolder(spark, "draft", beside=target)
    backup_path = target.hidden_sibling("replaced")
    try:
        Location(spark, f"{staging_dir.path}/{OUTPUT_MARKER}").write()
        yield staging_dir.path
        if target.exists():
            target.rename(backup_path)
        staging_dir.rename(path)
    except BaseException:
        if not target.exists() and Location(spark, backup_path).exists():
            Location(spark, backup_path).rename(path)
        staging_dir.remove()
        raise


def replace_output(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite `path` through a staging directory, so a failed write leaves the previous output intact."""
    with replacing(spark, path) as staging_path:
        writer.mode("append").save(staging_path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back."""
    spark = frame.sparkSession
    replace_output(spark, frame.write.format("parquet"), path)
    return spark.read.schema(frame.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table to `<output_dir>/<name>.parquet`, replacing any previous output in a single commit."""
    with replacing(spark, output_dir) as staging_path:
        for name, frame in tables.items():
            frame.write.parquet(f"{staging_path}/{name}.parquet")
            Location(spark, f"{staging_path}/{name}.parquet/{OUTPUT_MARKER}").write()
