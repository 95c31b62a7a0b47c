"""Corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(
    spark: SparkSession, base_path: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<base_path>/<table_name>.parquet` and conform it to its schema. Missing columns are null."""
    return spark.read.parquet(f"{base_path}/{table_name}.parquet").to(
        StructType.fromDDL(SCHEMAS[table_name])
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training. False for null ids."""
    return expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a `row` struct of all columns, so input names cannot collide with intermediate columns."""
    return docs.select("doc_id", struct("*").alias("row"))
