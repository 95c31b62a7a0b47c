"""Versioned directories and tables with atomic, idempotent commits.

Each version is written to its own directory and then committed with an empty marker file. Readers only
see committed versions, so partial writes are invisible and a write retried after a crash applies once.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lacuna.functions.arrays import create_local_df
from lacuna.sources.storage import Location

# A `PartedTable` partition is compacted once it has this many sorted runs.
MOST_RUNS = 32


class Versions:
    """A store of committed versions under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folders(self) -> dict[int, str]:
        """Map each committed version to its directory, oldest first."""
        names = sorted(Location(self.spark, f"{self.path}/_finished").names())
        return {int(name.partition("-")[0]): f"{self.path}/{name}" for name in names}

    def newest(self, before: int | None = None) -> str | None:
        """Return the directory of the latest committed version (lower than `before`, if given), or None."""
        paths = [
            path
            for version, path in self.folders().items()
            if before is None or version < before
        ]
        return paths[-1] if paths else None

    def next_number(self) -> int:
        return max(self.folders(), default=-1) + 1

    def add(self, version: int, write_fn: Callable[[str], object]) -> None:
        """Call `write_fn` with a new directory path and commit it as `version`, which must not exist yet."""
        name = f"{version:012d}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{name}")
        Location(self.spark, f"{self.path}/_finished/{name}").write()

    def publish(self, version: int, write_fn: Callable[[str], object]) -> None:
        """Add a version unless it is already committed."""
        if version not in self.folders():
            self.add(version, write_fn)


class VersionedTable(Versions):
    """A versioned Parquet table with a fixed schema. Versions are either full snapshots or incremental batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def write(self, df: DataFrame, version: int) -> None:
        self.publish(version, df.write.parquet)

    def read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_newest(self, before: int | None = None) -> DataFrame:
        version_dir = self.newest(before)
        return self.read([version_dir] if version_dir else [])

    def read_all(self) -> DataFrame:
        return self.read(list(self.folders().values()))


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size rather than table size.

    Batches are appended as they arrive, and `merge` deduplicates them to one row per key at read time.
    It receives each row's batch ID in the `batch` column. The merged rows are periodically written as
    a snapshot, which bounds the number of batches a reader has to open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = 32,
    ):
        self._batches = VersionedTable(
            spark, f"{path}/batches", f"{schema}, batch BIGINT"
        )
        self._snapshots = VersionedTable(
            spark, f"{path}/snapshots", self._batches.schema
        )
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        self._batches.write(
            df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % self._batches_per_snapshot == 0:
            self._snapshots.write(self._merge(self._stored()), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self._stored()).drop("batch")

    def _stored(self) -> DataFrame:
        snapshots = self._snapshots.folders()
        snapshot_id = max(snapshots, default=-1)
        delta_paths = [
            path
            for batch_id, path in self._batches.folders().items()
            if batch_id > snapshot_id
        ]
        return self._batches.read(
            [snapshots[snapshot_id], *delta_paths] if snapshots else delta_paths
        )


class PartedTable:
    """An incrementally written table where each batch reads and compacts only the partitions it affects.

    `part` is an integer partition expression. Each batch appends one sorted run of files to each affected
    partition, and each version has a manifest of all runs. Once a partition has `MOST_RUNS` runs, `merge`
    compacts them into one. Rows are sorted by `order` within each file to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        order: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._versions = VersionedTable(spark, path, schema)
        self._part = part
        self._order = order
        self._merge = merge

    def add(self, df: DataFrame, version: int) -> list[int]:
        """Write a batch unless it is already committed, and return the affected partitions."""

        def write_version(version_dir: str) -> None:
            runs, added_runs = self._listing(self._versions.newest())[
                "runs"
            ], self._write_runs(df, f"{version_dir}/added")
            runs |= {
                partition: runs.get(partition, []) + new_runs
                for partition, new_runs in added_runs.items()
            }
            if runs_to_compact := [
                run
                for partition in added_runs
                if len(runs[partition]) >= MOST_RUNS
                for run in runs.pop(partition)
            ]:
                runs |= self._write_runs(
                    self._merge(self._read_runs(runs_to_compact)),
                    f"{version_dir}/merged",
                )
            self._listing_file(version_dir).write(
                json.dumps({"touched": list(added_runs), "runs": runs}).encode()
            )

        self._versions.publish(version, write_version)
        return [
            int(partition)
            for partition in self._listing(self._versions.folders()[version])["touched"]
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without merging their rows."""
        runs = self._listing(self._versions.newest())["runs"]
        selected = runs if partitions is None else set(map(str, partitions))
        return self._read_runs(
            [run for partition in selected for run in runs.get(partition, [])]
        )

    def _write_runs(self, df: DataFrame, output_dir: str) -> dict[str, list[str]]:
        partitioned = df.withColumn("part", self._part).hint("rebalance", "part")
        partitioned.sortWithinPartitions("part", self._order).write.partitionBy(
            "part"
        ).parquet(output_dir)
        relative_dir = output_dir.removeprefix(f"{self._versions.path}/")
        names = (
            name
            for name in Location(self._versions.spark, output_dir).names()
            if name.startswith("part=")
        )
        return {
            name.removeprefix("part="): [f"{relative_dir}/{name}"] for name in names
        }

    def _read_runs(self, runs: Sequence[str]) -> DataFrame:
        return self._versions.read([f"{self._versions.path}/{run}" for run in runs])

    def _listing(self, version_dir: str | None) -> dict:
        return (
            json.loads(self._listing_file(version_dir).read())
            if version_dir
            else {"runs": {}}
        )

    def _listing_file(self, version_dir: str) -> Location:
        return Location(self._versions.spark, f"{version_dir}/listing.json")
