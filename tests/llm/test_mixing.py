"""Tests for data mixing: fitted sampling rates must give each domain and source its target token share."""

import numpy as np
import pytest

from lacuna.errors import InputError
from lacuna.llm import mixing
from lacuna.llm.domains import fit_domain_model
from lacuna.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents_df, generate_prose

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def with_domain(docs):
    return docs.selectExpr("doc_id", "text", "lang AS domain")


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus: two thirds from one source, mostly one language, and every tenth document bilingual."""
    rows = []
    for doc_id in range(3000):
        lang = "bb" if doc_id % 7 < 2 else "aa"
        source = "hot" if doc_id % 3 else f"small{doc_id % 2}"
        text = (
            generate_prose(doc_id, 5 + doc_id % 50, lang)
            if doc_id % 10
            else f"{generate_prose(doc_id, 1)} {generate_prose(doc_id, 1, 'bb')}"
        )
        rows.append((doc_id, text, lang if doc_id % 10 else None, source))
    return make_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(docs):
    return fit_domain_model(with_domain(docs), sample_rows=1000)


def test_expected_and_sampled_token_shares_match_targets(docs, model):
    config = MixConfig(
        {"aa": 1, "bb": 1, "absent": 5},
        {"hot": 2, "small0": 1, "small1": 1},
        size=1.2,
        tolerance=1e-4,
    )
    plan_df = plan_mix(docs, model, config)
    plan_pdf = plan_df.toPandas()
    posteriors = np.stack(plan_pdf.posterior)
    token_budget = 1.2 * plan_pdf.n_tokens.sum()
    assert (
        np.allclose(posteriors.sum(axis=1), 1)
        and ((posteriors > 0.2) & (posteriors < 0.8)).any()
    )
    for multipliers, tolerance in ((plan_pdf.rate, 1e-3), (plan_pdf.copies, 0.05)):
        token_shares = multipliers * plan_pdf.n_tokens / token_budget
        assert token_shares.to_numpy() @ posteriors == pytest.approx(
            [0.5, 0.5], rel=tolerance
        )
        assert token_shares.groupby(plan_pdf.source).sum().tolist() == pytest.approx(
            [0.5, 0.25, 0.25], rel=tolerance
        )
    assert plan_df.join(docs, "doc_id").where("domain != lang").count() == 0
    expected_counts = plan_df.where("copies > 0").select("doc_id", "copies").collect()
    assert_rows(apply_mix(docs, plan_df).groupBy("doc_id").count(), expected_counts)


def test_rates_stay_in_bounds_for_infeasible_targets(docs, model):
    plan_pdf = plan_mix(
        docs, model, MixConfig({"bb": 1}, 1.0, size=0.5, max_rate=1.0)
    ).toPandas()
    long_doc_rates = plan_pdf[plan_pdf.n_tokens > 10].groupby("domain").rate
    assert (
        plan_pdf.rate.between(0, 1).all()
        and long_doc_rates.min()["bb"] == 1
        and long_doc_rates.max()["aa"] < 0.2
    )


def test_joined_and_inlined_source_rates_match(docs, model, monkeypatch):
    docs = docs.replace("small0", None, "source")
    config = MixConfig(domains=1.0, sources=0.0, tolerance=0.01)
    inlined_rates = plan_mix(docs, model, config).select("doc_id", "rate").collect()
    monkeypatch.setattr(mixing, "LISTED_SOURCES", 1)
    assert_rows(
        plan_mix(docs, model, config).select("doc_id", "rate"), inlined_rates, 1e-9
    )


def test_meets_per_source_targets_with_thousands_of_sources(spark, model, either_join):
    sources = [
        "hot" if doc_id % 3 == 0 else f"host{doc_id}" for doc_id in range(3000)
    ] + [None]
    rows = [
        (doc_id, generate_prose(doc_id, 20 + doc_id % 20), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    plan_pdf = plan_mix(
        make_documents_df(spark, rows), model, MixConfig(domains=1.0, sources=0.9)
    ).toPandas()
    by_source = plan_pdf.assign(expected=plan_pdf.rate * plan_pdf.n_tokens).groupby(
        "source", dropna=False
    )
    token_counts = by_source.n_tokens.sum()
    targets = token_counts.sum() * token_counts**0.9 / (token_counts**0.9).sum()
    assert (
        len(token_counts) == 2002
        and ((by_source.expected.sum() - targets).abs() / token_counts).max()
        < MixConfig().tolerance
    )


def test_handles_many_domains(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"word{doc_id % 100} " * 9, f"lang{doc_id % 100}")
            for doc_id in range(200)
        ],
    )
    assert (
        plan_mix(docs, fit_domain_model(with_domain(docs)))
        .join(docs, "doc_id")
        .where("domain = lang")
        .count()
        == 200
    )


def test_handles_edge_case_rows(odd_docs, either_join):
    docs = odd_docs.replace("web", None, "source")
    plan_df = plan_mix(docs, fit_domain_model(with_domain(docs)), MixConfig(size=2.0))
    token_counts = {1: 0, 2: 0, 3: 0, 4: 6, 5: 3, -(2**63): 150_000, 2**63 - 1: 1}
    assert_rows(
        plan_df,
        [
            (doc_id, None, count, "aa", [1.0], 2.0, 2)
            for doc_id, count in token_counts.items()
        ],
    )
    assert_rows(
        apply_mix(docs, plan_df), docs.union(docs.where("doc_id IS NOT NULL")).collect()
    )


def test_handles_empty_training_set_and_empty_input(docs, no_docs):
    model = fit_domain_model(with_domain(no_docs))
    assert apply_mix(no_docs, plan_mix(no_docs, model)).collect() == []
    assert plan_mix(docs, model).where("domain IS NULL AND rate > 0").count() == 3000


def test_rejects_negative_weights():
    with pytest.raises(InputError):
        MixConfig(sources={"hot": -1})
