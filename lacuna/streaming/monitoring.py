"""Streaming evaluation of a model against measurements that arrive after it was fitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lacuna.functions.cells import is_finite
from lacuna.functions.times import MICROS_PER_SECOND, period_index, utc_date
from lacuna.operators.joins import skew_join, asof_join_forward
from lacuna.operators.model import Model
from lacuna.sources.storage import ScratchTables
from lacuna.sources.versions import PartedTable, VersionedTable
from lacuna.streaming.job import StreamJob

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

ERROR_SUMS_SCHEMA = (
    "change_date DATE, j BIGINT, n_scored BIGINT, error DOUBLE, square DOUBLE"
)
EVENT_SCHEMA = "i BIGINT, j BIGINT, slot BIGINT, at BIGINT, request_id BIGINT, update_id BIGINT, measured DOUBLE"
OUTCOME_SCHEMA = (
    "request_id BIGINT, at BIGINT, update_id BIGINT, measured DOUBLE, estimate DOUBLE"
)


def _filter_measurements(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter(~col("deleted") & is_finite(col("value"))).dropna(
        subset=["i", "j", "changed_at"]
    )


class ErrorMonitor(StreamJob):
    """Tracks model error on the non-zero values in an update stream, by UTC change date and column.

    An update may be redelivered at any time, so the deduplication state retains every id. Unless the session
    configures a state store provider, state is kept on disk in RocksDB, and each batch accesses only its own ids.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model
        self._sums = VersionedTable(spark, f"{folder}/errors", ERROR_SUMS_SCHEMA)

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        change_date = utc_date(updates_df, "changed_at").alias("change_date")
        measurements_df = (
            _filter_measurements(updates_df)
            .filter("value != 0")
            .select("update_id", "i", "j", "value", change_date)
        )
        return measurements_df.dropDuplicates(["update_id"]).writeStream.foreachBatch(
            self.process
        )

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        if self.spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            return super().start(*streams, interval=interval)
        # A query copies the session config on startup, so the provider only needs to be set during this call.
        self.spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return super().start(*streams, interval=interval)
        finally:
            self.spark.conf.unset(STATE_STORE_PROVIDER_KEY)

    def process(self, measurements_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution. Materializing the batch moves the joins to the
        # main session, which can split a skewed row key, and commits the state even when the batch is replayed.
        with ScratchTables(self.spark) as scratch:
            errors_df = self._model.predict(
                scratch.table("batch", measurements_df), "estimate"
            ).selectExpr(
                "change_date",
                "j",
                "1L AS n_scored",
                "estimate - value AS error",
                "pow(estimate - value, 2) AS square",
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("n_scored", "error", "square")
            )
            totals_df = (
                self._sums.read_newest(before=batch_id)
                .unionByName(errors_df)
                .groupBy("change_date", "j")
                .agg(*sum_exprs)
            )
            self._sums.write(totals_df, batch_id)

    def errors(self) -> DataFrame:
        """Return `change_date, j, n_scored, bias, rmse`, where error is the estimate minus the measured value."""
        return self._sums.read_newest().selectExpr(
            "change_date",
            "j",
            "n_scored",
            "error / n_scored AS bias",
            "sqrt(square / n_scored) AS rmse",
        )


class OutcomeMonitor(StreamJob):
    """Joins each request to the first measurement of its cell within `seconds` after the request time.

    A stream-stream join would keep both sides in state indefinitely and match every request for a hot cell
    with every update to it. Instead, both streams are written to a table with one partition per `slots_per_part`
    time slots of length `seconds`. A batch reads only the partitions around its own events, no matter how late
    they arrive. Every measurement matched to a request is a valid candidate, so the earliest across batches is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        seconds: int = 3600,
        slots_per_part: int = 24,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._reach = seconds * MICROS_PER_SECOND
        self._part = period_index(col("slot"), slots_per_part)
        self._events = PartedTable(
            spark,
            f"{folder}/events",
            EVENT_SCHEMA,
            self._part,
            "slot",
            DataFrame.distinct,
        )
        time_partition = period_index(col("at"), self._reach * slots_per_part)
        self._outcomes = PartedTable(
            spark,
            f"{folder}/outcomes",
            OUTCOME_SCHEMA,
            time_partition,
            "request_id",
            _get_earliest_outcomes,
        )

    def writer(self, requests_df: DataFrame, updates_df: DataFrame) -> DataStreamWriter:
        valid_requests_df = requests_df.selectExpr(
            "i", "j", "unix_micros(asked_at) AS at", "request_id"
        ).dropna()
        measurements_df = _filter_measurements(updates_df).selectExpr(
            "i", "j", "unix_micros(changed_at) AS at", "update_id", "value AS measured"
        )
        events_df = valid_requests_df.unionByName(
            measurements_df, allowMissingColumns=True
        )
        return events_df.withColumn(
            "slot", period_index(col("at"), self._reach)
        ).writeStream.foreachBatch(self.process)

    def process(self, events_df: DataFrame, batch_id: int) -> None:
        with ScratchTables(self.spark) as scratch:
            batch_df = scratch.table("batch", events_df)
            self._events.add(batch_df, batch_id)
            affected_keys_df = batch_df.selectExpr(
                "i", "j", "explode(array(slot - 1, slot, slot + 1)) AS slot"
            )
            stored_df = self._events.read(
                partition
                for (partition,) in affected_keys_df.select(self._part)
                .distinct()
                .collect()
            )
            candidates_df = scratch.table(
                "nearby",
                skew_join(
                    stored_df,
                    affected_keys_df.distinct(),
                    ["i", "j", "slot"],
                    "left_semi",
                ),
            )
            requests_df = candidates_df.filter("request_id IS NOT NULL").select(
                "i", "j", "at", "request_id"
            )
            measurements_df = candidates_df.filter("update_id IS NOT NULL").select(
                "i", "j", "at", "update_id", "measured"
            )
            matched_df = self._model.predict(
                asof_join_forward(
                    requests_df, measurements_df, ["i", "j"], self._reach
                ),
                "estimate",
            )
            self._outcomes.add(
                matched_df.select("request_id", "next.*", "estimate"), batch_id
            )

    def outcomes(self) -> DataFrame:
        """Return `request_id, update_id, measured, estimate` for requests with a measurement and an estimate so far."""
        return _get_earliest_outcomes(self._outcomes.read()).drop("at")


def _get_earliest_outcomes(outcomes: DataFrame) -> DataFrame:
    earliest = F.min(struct("at", "update_id", "measured", "estimate")).alias("first")
    return outcomes.groupBy("request_id").agg(earliest).select("request_id", "first.*")
