"""Tests for language identification and quality scoring, based on accuracy on held-out documents."""

import random
import string

import numpy as np
import pytest

from lacuna.functions.arrays import create_local_df
from lacuna.llm import language, quality
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)


def make_multilingual_rows(doc_ids, n_words):
    return [
        (doc_id, generate_prose(doc_id, n_words, lang), lang)
        for doc_id in doc_ids
        for lang in [list(SYLLABLES)[doc_id % 3]]
    ]


def make_quality_labelled_rows(doc_ids):
    """Yield `(doc_id, text, label)` for clean prose (label 1) and three kinds of corrupted prose (label 0)."""
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: words[:1] * 80,
        " | ".join,
    ]
    for doc_id in doc_ids:
        words, variant = generate_prose(doc_id, 20 + doc_id % 100).split(), doc_id % 10
        yield doc_id, " ".join(
            corruptions[variant](words) if variant < 3 else words
        ), int(variant >= 3)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def languages(spark):
    mislabelled = [
        (-1, generate_prose(1, 60, "bb"), "aa"),
        (-2, generate_prose(2, 60, "cc"), None),
        (-3, None, "aa"),
    ]
    return language.fit_language_model(
        make_documents_df(spark, make_multilingual_rows(range(150), 60) + mislabelled)
    )


def test_identifies_language_of_unseen_short_texts(spark, languages):
    rows = make_multilingual_rows(range(1000, 1300), 4)
    uppercase_df = make_documents_df(
        spark, [(doc_id, text.upper()) for doc_id, text, _ in rows]
    )
    predictions_df = language.identify_languages(uppercase_df, languages)
    assert_rows(
        predictions_df.filter("score > 0.5").select("doc_id", "lang_pred"),
        [(row[0], row[2]) for row in rows],
    )


def test_identifies_many_languages_with_saturated_bloom_filters(spark, monkeypatch):
    """The last language's filter matches almost anything, so it scores highest without false positive correction."""
    monkeypatch.setattr(language, "SLOT_BITS", 14)

    def generate_text(seed, alphabet):
        return "".join(random.Random(seed).choices(alphabet, k=20_000))

    alphabets = {
        f"l{index}": string.ascii_lowercase[2 * index : 2 * index + 2]
        for index in range(10)
    }
    alphabets["rich"] = "αβγδεζηθικλμνξοπρστυφχψωабвгдежзиклмнопрст"
    model = language.fit_language_model(
        make_documents_df(
            spark,
            [
                (0, generate_text(0, alphabet), lang)
                for lang, alphabet in alphabets.items()
            ],
        )
    )
    assert model.false_rates[-1] > 0.6
    unseen_alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    rows = [
        (doc_id, generate_text(1, alphabet) + generate_text(2, unseen_alphabet))
        for doc_id, alphabet in enumerate(alphabets.values())
    ]
    predictions_df = language.identify_languages(make_documents_df(spark, rows), model)
    assert_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(alphabets))


def test_language_identification_handles_edge_case_rows(odd_docs, languages):
    predictions = language.identify_languages(odd_docs, languages).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_TEXTS
    ]
    assert [tuple(row[1:]) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert all(row.lang_pred == "aa" and 0 <= row.score <= 1 for row in predictions[3:])


def test_language_filter_keeps_only_target_languages(spark, languages):
    texts = [
        generate_prose(7, 30),
        generate_prose(7, 30, "bb"),
        "12 345 ...",
        None,
        "这是一段编造的文字",
        "xqz wvx qqj",
    ]
    docs = with_clashing_columns(make_documents_df(spark, list(enumerate(texts))))
    assert_rows(language.filter_by_language(docs, languages), docs.collect()[:2])
    assert_rows(
        language.filter_by_language(docs, languages, ["bb"]), docs.collect()[1:2]
    )


def test_language_model_handles_empty_training_set(odd_docs, no_docs):
    model = language.fit_language_model(no_docs)
    assert {
        row.lang_pred for row in language.identify_languages(odd_docs, model).collect()
    } == {"und"}
    assert (
        language.filter_by_language(odd_docs, model).count() == len(EDGE_CASE_TEXTS) - 3
    )
    assert language.identify_languages(no_docs, model).collect() == []


def test_quality_model_is_robust_to_label_noise(spark, either_join):
    rows = list(make_quality_labelled_rows(range(900)))
    docs = make_documents_df(spark, [row[:2] for row in rows])
    noisy_labels_df = labels(
        spark, [(doc_id, label ^ (doc_id % 23 == 0)) for doc_id, _, label in rows[:600]]
    )
    scores_df = quality.score_quality(
        docs,
        quality.fit_quality_model(
            docs, noisy_labels_df, quality.TrainingConfig(sample_rows=400)
        ),
    )
    is_correct = [
        row.predicted == rows[row.doc_id][2]
        for row in scores_df.filter("doc_id >= 600").collect()
    ]
    assert len(is_correct) == 300 and np.mean(is_correct) > 0.97


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 8)) < 0.4
    ratios = rng.normal(size=8)
    targets = rng.choice([-1.0, 1.0], 60)
    config = quality.TrainingConfig(tolerance=1e-9, epochs=20_000)
    fitted_weights = np.append(
        *quality.fit_linear_svm(
            [np.flatnonzero(row) for row in feature_mask], targets, ratios, config
        )
    )
    scaled = feature_mask * ratios
    features = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300),
            np.ones(60),
        ]
    )

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - targets * (features @ weights), 0).sum()
        )

    assert all(
        loss(fitted_weights) <= loss(fitted_weights + step) + 1e-7
        for step in rng.normal(scale=1e-3, size=(2000, 9))
    )


@pytest.mark.parametrize(
    ("marks", "predicted"),
    [([], 1), ([(4, 0), (4, 0), (5, 1), (5, 0), (None, 1), (2, None)], 0)],
)
def test_quality_scoring_handles_edge_case_rows_and_labels(
    spark, odd_docs, marks, predicted
):
    scores_df = quality.score_quality(
        odd_docs,
        quality.fit_quality_model(
            odd_docs, with_clashing_columns(labels(spark, marks))
        ),
    )
    expected = [(doc_id, predicted) for doc_id, _ in EDGE_CASE_TEXTS]
    assert_rows(
        scores_df.filter("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        expected,
    )


def test_quality_scoring_handles_empty_table(spark, no_docs):
    assert (
        quality.score_quality(
            no_docs, quality.fit_quality_model(no_docs, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
