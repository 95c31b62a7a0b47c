"""Corpus preparation stages. Each takes `(spark, docs, tables)` and processes all of `docs`.

Every stage but the last filters its input and preserves the schema. `docs` must contain `doc_id`,
`text`, `lang` and `source`. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lacuna.llm import bpe, domains, exact_dedup, language, mixing, near_dedup
from lacuna.llm.word_cache import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"

# Rebalance languages and sources by downsampling only, since upsampling would undo the deduplication.
TRAINING_MIX = mixing.MixConfig(domains=0.7, sources=0.7, size=0.65, max_rate=1.0)


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from rows with a `lang` label."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Null texts are treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are always kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sample according to `TRAINING_MIX`, using predicted languages as domains. Rows with a null id are kept."""
    model = domains.fit_domain_model(
        docs.selectExpr("doc_id", "text", "lang AS domain")
    )
    return mixing.apply_mix(docs, mixing.plan_mix(docs, model, TRAINING_MIX))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize each row, returning `doc_id, n_tokens, ids, lossless`.

    `lossless` indicates whether the ids decode back to the text. A null text has no tokens.
    """
    encoded_df = bpe.round_trip(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return encoded_df.selectExpr(
        "doc_id", "BIGINT(size(ids)) AS n_tokens", "ids", "lossless"
    )
