"""Exactly-once model serving for a stream of `request_id, i, j` requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lacuna.errors import InputError
from lacuna.operators.model import Model
from lacuna.sources.versions import VersionedTable, Versions
from lacuna.streaming.job import StreamJob

REQUEST_COLUMNS = ("request_id", "i", "j")
RESPONSE_SCHEMA = "request_id BIGINT, i BIGINT, j BIGINT, status STRING, value DOUBLE"


class RequestServer(StreamJob):
    """Appends responses from a fixed model to a Parquet directory. See `Model.answer` for the status values."""

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        responses_df = self._model.answer(requests_df.select(*REQUEST_COLUMNS))
        return responses_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/answers"
        )

    def answers(self) -> DataFrame:
        return self.spark.read.schema(RESPONSE_SCHEMA).parquet(f"{self.folder}/answers")


class LatestModelServer(StreamJob):
    """Serves each batch from the latest committed model version and records the version used.

    It shares only a directory with the job that publishes the versions, so refitting never blocks serving.
    """

    def __init__(self, spark: SparkSession, folder: str, model_store: Versions):
        super().__init__(spark, folder)
        self._models = model_store
        self._answers = VersionedTable(
            spark, f"{folder}/answers", f"{RESPONSE_SCHEMA}, model_version INT"
        )

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        if not self._models.newest():
            raise InputError(
                f"{self._models.path} has no finished model to answer from"
            )
        return requests_df.select(*REQUEST_COLUMNS).writeStream.foreachBatch(
            self.process
        )

    def process(self, requests_df: DataFrame, batch_id: int) -> None:
        version, model_path = max(self._models.folders().items())
        responses_df = Model.load(self.spark, model_path).answer(requests_df)
        self._answers.write(
            responses_df.withColumn("model_version", lit(version)), batch_id
        )

    def answers(self) -> DataFrame:
        return self._answers.read_all()
