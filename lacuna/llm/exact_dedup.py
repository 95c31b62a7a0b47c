"""Exact deduplication in pure Spark SQL: group by a 128-bit hash, then compare bytes within each group.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Only
hashes are aggregated over the whole corpus. Full texts are grouped only for documents that share a hash.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    md5,
    regexp_replace,
    sha2,
    xxhash64,
)

from lacuna.llm.corpus import wrap_rows_in_struct
from lacuna.operators.joins import skew_join, size_aware_join
from lacuna.sources.storage import durable

# Duplicate groups are salted to limit skew: target rows per salt, and maximum salts per group.
ROWS_PER_SALT = 64
MAX_SALTS = 2**14

ContentHash = Callable[[Column], Column]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    # Nearly all runs are single spaces, so the pattern skips those to avoid needless copying.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def find_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5
) -> DataFrame:
    """Map each row to the smallest id with the same normalised text.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of the normalised text. Null text
    is treated as empty, and null ids sort last. Every row is returned and counts towards its group, so
    duplicate rows with the smallest id are all marked `kept`. Extra columns are ignored, and an empty
    input produces no rows. Collisions in `content_hash` affect performance but not correctness.
    """
    texts = docs.select(
        "doc_id", _null_safe_row_key(), normalize_whitespace("text").alias("text")
    )
    hash_col = content_hash(col("text")).alias("hash")
    keys = durable(
        texts.select(
            "doc_id", "row_key", hash_col, sha2("text", 256).alias("text_sha256")
        )
    )
    candidate_keys = _find_duplicate_candidates(keys)
    unique_docs = size_aware_join(keys, candidate_keys, "row_key", "left_anti")
    unique_docs = unique_docs.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
    )

    candidates = size_aware_join(
        docs.select("doc_id", _null_safe_row_key(), "text"), candidate_keys, "row_key"
    )
    candidates = candidates.withColumn("text", normalize_whitespace("text")).select(
        "*", hash_col, expr("pmod(row_key, lanes) AS lane")
    )
    groups = candidates.groupBy("hash", "text").agg(
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        F.max("lane").alias("last_lane"),
    )
    groups = groups.withColumn("text_sha256", sha2("text", 256))
    groups = groups.withColumn("lane", expr("explode(sequence(0L, last_lane))"))
    matched_docs = skew_join(candidates, groups, ["lane", "hash", "text"]).select(
        *unique_docs.columns
    )
    result = unique_docs.union(matched_docs)
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns: the one `find_exact_duplicates` marks `kept`."""
    rows = wrap_rows_in_struct(docs).select("*", _null_safe_row_key())
    candidate_keys = _find_duplicate_candidates(
        durable(
            rows.select(
                "row_key", content_hash(normalize_whitespace("row.text")).alias("hash")
            )
        )
    )
    candidates = size_aware_join(
        rows, candidate_keys, "row_key", "left_semi"
    ).withColumn("text", normalize_whitespace("row.text"))
    first_row = expr(
        "min_by(row, struct(doc_id IS NULL, doc_id, xxhash64(row.text))) AS row"
    )
    deduped = candidates.groupBy(content_hash(col("text")), "text").agg(first_row)
    return (
        size_aware_join(rows, candidate_keys, "row_key", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _null_safe_row_key() -> Column:
    """Hash `doc_id` into a join key that is non-null even when the id is null."""
    return xxhash64("doc_id").alias("row_key")


def _find_duplicate_candidates(keys: DataFrame) -> DataFrame:
    """Return the `row_key` of each document with a non-unique `hash`, and its group's salt count as `lanes`."""
    keys = keys.select("row_key", xxhash64("hash").alias("slot"), "hash")
    duplicate_hashes = keys.groupBy("slot", "hash").count().filter("count > 1")
    n_salts = least(ceil(F.max("count") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("lanes")
    return durable(
        skew_join(keys, duplicate_hashes, ["slot", "hash"])
        .groupBy("row_key")
        .agg(n_salts)
    )
