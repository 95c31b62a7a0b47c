"""Prepare a training corpus: turn raw documents into the token ids of a deduplicated, balanced sample.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lacuna.llm import stages
from lacuna.llm.corpus import read_corpus
from lacuna.session import build_session
from lacuna.sources.storage import resolve_output_path, write_table

STAGES = [
    ("language_id", stages.keep_identified),
    ("exact_dedup", stages.drop_copies),
    ("near_dedup", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("bpe", stages.tokenize),
]


def run_pipeline(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in the `tables` directory and return the final result.

    Each stage's result is written as Parquet under `output` and read back, so that it can be inspected
    and losing an executor only requires recomputing part of one stage.
    """
    output_dir = resolve_output_path(spark, output, "corpus")
    docs_df = read_corpus(spark, tables)
    for name, stage in STAGES:
        docs_df = write_table(stage(spark, docs_df, tables), f"{output_dir}/{name}")
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
