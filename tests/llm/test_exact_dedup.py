"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, md5

from lacuna.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

pytestmark = pytest.mark.usefixtures("no_python_tasks")

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\nb",
    "a \t\x0b\x0c\r\n b",
    "a b ",
    " a b",
    "A b",
    "a b",
    "ab",
    "b a",
    "",
    " ",
    "\n\n",
]
ROWS = list(enumerate([*WHITESPACE_VARIANTS, *["one hot text"] * 300]))[::-1]


def expected(rows):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    ids_by_text = defaultdict(list)
    for (doc_id, _), text in zip(rows, normalized_texts):
        ids_by_text[text].append(doc_id)
    for (doc_id, _), text in zip(rows, normalized_texts):
        canonical_id = min(set(ids_by_text[text]) - {None}, default=None)
        yield doc_id, canonical_id, len(
            ids_by_text[text]
        ), doc_id == canonical_id, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("content_hash", [md5, length], ids=["md5", "colliding"])
def test_groups_by_normalized_text_despite_hash_collisions(
    spark, either_join, content_hash
):
    docs = make_documents_df(spark, ROWS)
    assert_rows(find_exact_duplicates(docs, content_hash), expected(ROWS))
    deduplicated_rows = [
        row for row, expected_row in zip(ROWS, expected(ROWS)) if expected_row[3]
    ]
    assert_rows(
        drop_exact_duplicates(docs, content_hash).select("doc_id", "text"),
        deduplicated_rows,
    )


def test_handles_edge_case_rows(odd_docs):
    assert_rows(find_exact_duplicates(odd_docs), expected(EDGE_CASE_TEXTS))
    assert_rows(
        drop_exact_duplicates(odd_docs),
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 5)").distinct().collect(),
    )


def test_duplicate_id_with_different_texts(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (None, "x"), (None, "z")]
    assert_rows(find_exact_duplicates(make_documents_df(spark, rows)), expected(rows))
    assert_rows(
        drop_exact_duplicates(make_documents_df(spark, rows)).select("doc_id", "text"),
        [(1, "x"), (2, "y"), (None, "z")],
    )


def test_empty_table(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
