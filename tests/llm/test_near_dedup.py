"""Test sketches, fingerprints and near-duplicate clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.functions.hashing import generate_seeds
from lacuna.llm import linking
from lacuna.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    match_fingerprints,
    minhash,
)
from lacuna.llm.near_dedup import (
    EMPTY_SENTINEL,
    drop_near_duplicates,
    fast_sketch,
    find_near_duplicates,
)
from lacuna.llm.shingles import hash_shingles, shingle_set
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    brute_force_near_duplicates,
    generate_prose,
)


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of edited copies around the similarity threshold, a transitive chain, boilerplate and short texts."""
    tokens = [f"w{number}" for number in range(400)]
    texts = [
        apply_random_edits(generate_prose(base, 150), seed % 7, 100 * base + seed)
        for base in range(4)
        for seed in range(20)
    ]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_prose(50, 100)} {generate_prose(60 + extra, extra)}"
        for extra in range(0, 120, 3)
    ]
    texts += [
        " ".join(f"v{number}" for number in range(length)) for length in (6, 7, 8)
    ]
    texts += [
        "Two Words",
        "two\nwords ",
        "words two",
        "two words two",
        "École",
        "école",
    ]
    random.Random(0).shuffle(texts)
    return [(7 * index - 100, text) for index, text in enumerate(texts)]


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \n\x0b\x1c \0", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, counts = hash_shingles(pa.array(["skipped", *texts])[1:], width)
    hash_sets = [
        set(chunk.tolist()) for chunk in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    shingle_sets = [shingle_set(text.encode(), width) for text in texts]
    assert counts.tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@pytest.mark.parametrize("sketch", [fast_sketch, minhash])
@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_estimate_jaccard_similarity(sketch, size):
    sets = generate_seeds(200 * size, stream=9).reshape(200, size)
    full_sketches = sketch(sets.ravel(), np.full(200, size), 128)
    subset_sketches = sketch(
        sets[:, : size * 3 // 4].ravel(), np.full(200, size * 3 // 4), 128
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (
        abs(estimates.mean() - 0.75) < 0.01
        and estimates.std() < 1.2 * (0.75 * 0.25 / 128) ** 0.5
    )


def test_fast_sketch_fills_all_bins_independently_of_batch():
    batch_sketches = fast_sketch(generate_seeds(1001), np.array([1, 0, 1000]), 64)
    assert (batch_sketches[[0, 2]] != EMPTY_SENTINEL).all() and (
        batch_sketches[1] == EMPTY_SENTINEL
    ).all()
    assert (
        batch_sketches[0] == fast_sketch(generate_seeds(1), np.array([1]), 64)
    ).all()


def test_near_duplicate_clusters_match_brute_force(spark, either_join):
    assert_rows(
        find_near_duplicates(make_documents_df(spark, make_edge_case_corpus())),
        brute_force_near_duplicates(make_edge_case_corpus()),
    )


def test_fingerprint_clusters_match_brute_force(spark):
    assert_rows(
        match_fingerprints(make_documents_df(spark, make_edge_case_corpus())),
        brute_force_near_duplicates(make_edge_case_corpus()),
    )


def test_single_bucket_clustering_matches_brute_force(spark):
    def constant_sketch(_, counts, length):
        return np.zeros((len(counts), length), np.uint64)

    clusters_df = linking.cluster_similar_documents(
        make_documents_df(spark, make_edge_case_corpus()),
        constant_sketch,
        linking.SimilarityConfig(1, 1, percent=60),
    )
    assert_rows(clusters_df, brute_force_near_duplicates(make_edge_case_corpus(), 60))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each text comparison step."""
    pair_counts = []
    original_confirmed = linking._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(linking, "_confirmed", count_and_confirm)
    return pair_counts


def test_documents_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    rows = [
        (seed, apply_random_edits(generate_prose(1, 200), 5, seed))
        for seed in range(600)
    ]
    expected = brute_force_near_duplicates(rows)
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows + rows[:300])),
        expected + expected[:300],
    )
    assert 300 < sum(is_kept for *_, is_kept in expected) < 600 and compared[
        -1
    ] < 2 * len(rows)


def test_comparison_count_is_linear_for_skewed_buckets(spark, compared):
    texts = [
        apply_random_edits(generate_prose(1, 200), 1 + seed % 3, seed)
        for seed in range(1000)
    ]
    texts += [
        f"{generate_prose(2, 120)} {generate_prose(10 + seed, 60)}"
        for seed in range(1000)
    ] + [generate_prose(3, 50)] * 1000
    assert (
        find_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
        .filter("kept")
        .count()
        == 1002
    )
    assert sum(compared) < 5 * len(texts)


def test_deduplicates_edge_case_rows(odd_docs):
    assert_rows(
        find_near_duplicates(odd_docs), brute_force_near_duplicates(EDGE_CASE_TEXTS)
    )
    assert_rows(
        match_fingerprints(odd_docs), brute_force_near_duplicates(EDGE_CASE_TEXTS)
    )
    assert_rows(
        drop_near_duplicates(odd_docs), odd_docs.filter("NOT doc_id <=> 5").collect()
    )


def test_fingerprints_of_edge_case_rows(odd_docs):
    fingerprints = dict(odd_docs.select("doc_id", fingerprint()).collect())
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] == b"\xff" * 512
    assert fingerprints[4] == fingerprints[5] and len(set(fingerprints.values())) == 5


def test_estimate_jaccard_approximates_text_overlap(spark):
    text = generate_prose(0, 2000)
    other_texts = [
        text.upper(),
        f"{generate_prose(0, 1500)} {generate_prose(1, 500)}",
        generate_prose(2, 2000),
        None,
    ]
    pairs_df = make_documents_df(
        spark, [(doc_id, text, other) for doc_id, other in enumerate(other_texts)]
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(fingerprint("text"), fingerprint("lang"))
        ).collect()
    ]
    assert similarities == [1.0, pytest.approx(0.6, abs=0.12), 0.0, 0.0]


def test_empty_table(no_docs):
    assert (
        drop_near_duplicates(no_docs).collect()
        == match_fingerprints(no_docs).collect()
        == []
    )
