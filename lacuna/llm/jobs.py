"""Predefined jobs that run on a directory of corpus tables matching `corpus.SCHEMAS`.

Each job is a function `(spark, tables)` that applies one operator to a whole table and reports on every
row. Where the result can be expressed in plain SQL, a constant holds the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from lacuna.llm import (
    bpe,
    chat,
    domains,
    exact_dedup,
    fingerprints,
    language,
    mixing,
    near_dedup,
    pii,
    quality,
)
from lacuna.llm.corpus import held_out, read_corpus
from lacuna.llm.stages import BYTE_TOKENIZER
from lacuna.llm.token_files import read_tokens, write_tokens
from lacuna.llm.word_cache import get_tokenizer_path
from lacuna.sources.storage import resolve_output_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = min(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
    WINDOW same AS (PARTITION BY plain)
"""

NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1)),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
        WHERE 100 * shared >= 75 * (p.n + q.n - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, tables))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    return near_dedup.find_near_duplicates(read_corpus(spark, tables))


def fingerprint_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of verified fingerprint matches."""
    return fingerprints.match_fingerprints(read_corpus(spark, tables))


def mixing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Plan how often to sample each document, weighting languages and sources by the square root of their size."""
    docs = read_corpus(spark, tables)
    return mixing.plan_mix(
        docs,
        domains.fit_domain_model(docs.selectExpr("doc_id", "text", "lang AS domain")),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = pii.detect_pii(read_corpus(spark, tables))
    pii_df = pii_df.withColumn(
        "plain", expr("filter(spans, span -> NOT span.disguised)")
    )
    counts = (
        expr(f"BIGINT(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in pii.PII_KINDS
    )
    digest = sha2(format_spans(col("plain")), 256)
    return pii_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_tokens(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read it back and report each document's offset and checksum."""
    path = resolve_output_path(spark, output, "tokens")
    write_tokens(
        read_corpus(spark, tables), path, get_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return read_tokens(spark, path, raw=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a quality classifier on labels outside the holdout set, and score every document."""
    docs = read_corpus(spark, tables)
    model = quality.fit_quality_model(
        docs, read_corpus(spark, tables, "labels").filter(~held_out())
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Identify each document's language using a model trained on documents outside the holdout set."""
    docs = read_corpus(spark, tables)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and decoded text."""
    return bpe.round_trip(
        read_corpus(spark, tables), get_tokenizer_path(BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Format all conversations as training text with loss spans."""
    return chat.format_conversations(read_corpus(spark, tables, "conversations"))
