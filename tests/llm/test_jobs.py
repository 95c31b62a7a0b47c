"""Tests for the built-in corpus jobs and the pipeline, using sample tables and edge-case rows."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lacuna.llm import jobs, stages
from lacuna.llm.corpus import read_corpus
from lacuna.llm.word_cache import get_tokenizer_path
from tests.helpers import assert_rows
from tests.llm.corpora import CLASHING_COLUMNS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return lambda query: connection.sql(query).fetchall()


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.exact_copies, jobs.EXACT_DUPLICATES_SQL),
        (jobs.near_copies, jobs.NEAR_DUPLICATES_SQL),
        (jobs.fingerprint_matches, jobs.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near", "fingerprints"],
)
def test_job_matches_reference_sql(spark, folder, sql, job, query):
    assert_rows(job(spark, folder), sql(query))


def test_token_digests_match_reference_tokenizer(spark, folder, sql):
    doc_ids, texts = zip(*sql("SELECT doc_id, text FROM documents ORDER BY doc_id"))
    token_ids = get_reference_token_ids(stages.BYTE_TOKENIZER, texts)
    digests = (sha256(",".join(map(str, ids))) for ids in token_ids)
    assert_rows(
        jobs.bpe_round_trip(spark, folder),
        zip(doc_ids, map(len, token_ids), digests, map(sha256, texts)),
    )
    token_ids = [
        np.array([*ids, jobs.END_ID], "<u4")
        for ids in get_reference_token_ids(jobs.WORD_TOKENIZER, texts)
    ]
    offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    assert_rows(
        jobs.packed_tokens(spark, folder),
        zip(doc_ids, offsets, map(len, token_ids), map(zlib.crc32, token_ids)),
    )


@pytest.mark.parametrize(
    ("job", "truth", "column", "least"),
    [
        (jobs.languages, "SELECT doc_id, lang FROM documents", "lang_pred", 0.98),
        (jobs.quality_scores, "SELECT doc_id, quality FROM labels", "predicted", 0.92),
    ],
    ids=["language", "quality"],
)
def test_held_out_accuracy(spark, folder, sql, job, truth, column, least):
    rows, truth = job(spark, folder).collect(), dict(sql(truth))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row[column] == truth[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in truth
            ]
        )
        >= least
    )


def test_pii_report(spark, tmp_path):
    # The email addresses and card number are synthetic.
    text = "é 4111111111111111@example.com, jo [at] example [dot] com"
    spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    unobfuscated_spans = "email:2:30,card:2:18"
    assert_rows(
        jobs.personal_data(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                0,
                sha256(unobfuscated_spans),
                f"{unobfuscated_spans},email:32:57",
            )
        ],
    )


def test_mixing_and_chat_jobs_cover_all_input_records(spark, folder):
    plan_pdf = jobs.mixing_plan(spark, folder).toPandas()
    assert len(plan_pdf) == read_corpus(spark, folder).count()
    assert (plan_pdf.rate * plan_pdf.n_tokens).sum() == pytest.approx(
        plan_pdf.n_tokens.sum(), rel=0.01
    )
    conv_ids_df = (
        read_corpus(spark, folder, "conversations").select("conv_id").distinct()
    )
    assert_rows(
        jobs.formatted_chats(spark, folder).where("first_turn = 0").select("conv_id"),
        conv_ids_df.collect(),
    )


def test_pipeline_end_to_end(spark, folder, sql, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, folder, str(tmp_path)).collect()
    stage_outputs = {
        name: spark.read.parquet(f"{tmp_path}/{name}").toPandas()
        for name, _ in corpus_pipeline.STAGES
    }
    doc_ids = {
        name: sorted(output_pdf.doc_id) for name, output_pdf in stage_outputs.items()
    }
    assert len(doc_ids["language_id"]) == read_corpus(spark, folder).count()
    assert doc_ids["exact_dedup"] == sorted(
        row[0] for row in sql(jobs.EXACT_DUPLICATES_SQL) if row[3]
    )
    assert doc_ids["near_dedup"] == sorted(
        row[0] for row in sql(jobs.NEAR_DUPLICATES_SQL) if row[3]
    )
    assert set(doc_ids["mixing"]) < set(doc_ids["near_dedup"]) and doc_ids[
        "bpe"
    ] == sorted(set(doc_ids["mixing"]))
    max_share_before, max_share_after = (
        stage_outputs[name].lang.value_counts(normalize=True).max()
        for name in ("near_dedup", "mixing")
    )
    assert max_share_after < max_share_before - 0.05 and all(
        row.lossless and row.n_tokens == len(row.ids) for row in result
    )


@pytest.mark.parametrize(
    ("name", "present", "absent"),
    [
        ("language_id", {4, 5, None}, {1, 2, 3}),
        ("exact_dedup", {1, 3, 4, None}, {2, 5}),
        ("near_dedup", {1, 2, 3, 4, None}, {5}),
        ("mixing", {None}, set()),
        ("bpe", {1, 2, 3, 4, 5, None}, set()),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name, present, absent
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, folder)
    rows = result_df.collect()
    assert {row.doc_id for row in rows} & (present | absent) == present
    if name != "bpe":
        assert result_df.columns == odd_docs.columns
        assert all(
            row[column] == "untouched" for row in rows for column in CLASHING_COLUMNS
        )
    assert stage(spark, no_docs, folder).collect() == []
