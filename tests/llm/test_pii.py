"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.llm import pii
from lacuna.llm.deobfuscation import transducers
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

TRANSDUCERS = transducers()

FRAGMENTS = [
    *"aZ_%+-.@ ()é019",
    "255",
    "256",
    "1.2.3.4",
    "4111 1111",
    "11111111",
    "x@y.z",
    "+44 20",
    "0000",
]
OBFUSCATIONS = [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    " one",
    "two ",
    "plus ",
    "о",
    "１",
    "​",
    "O",
    " point ",
    "%40",
]


def reference_scan(text):
    """Find plain PII spans with an unoptimized reference implementation of the detectors."""

    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


def scan_spans(text):
    return pii.scan_texts(pa.array([text]), TRANSDUCERS)[0]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = scan_spans(text)
    assert {span[:3] for span in spans if not span.disguised} == reference_scan(text)
    assert spans == pii._find_spans(text, TRANSDUCERS)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] mail [dot] example [dot] com"),
        ("email", "jo(AT)example(.)org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo.81 at mail7.example.com"),
        ("email", "jo AT example.com"),
        ("email", "jо@ехample.cоm"),
        ("email", "jo＠exam​ple．com"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("ip", "10[.]0[.]0[.]２５５"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ 𝟏𝟏𝟏𝟏"),
        ("card", "55OO 0000 0000 0004"),
        ("phone", "plus one five five five zero one zero two nine four two"),
    ],
)
def test_obfuscated_span_offsets_refer_to_original_text(kind, disguise):
    text = f"🙂 ﬁrst​, write: {disguise}; thanks"
    assert scan_spans(text) == [(kind, text.index(disguise), text.index(";"), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for one or two of them.",
        "We met at noon. Then one of us left at four.",
        "LOOK AT EXAMPLE.COM",
        "Version 1.2.3 costs 1,299.00 and 300.1.1.1 is no address.",
        "Это обычный текст.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert scan_spans(text) == []


def test_long_repetitive_inputs_scan_in_linear_time():
    texts = (
        "a" * 500_000 + "@",
        "1" * 500_000,
        "9" * 10_000 + ".1.1.1",
        " at a." * 50_000,
        "a1" * 30 + "! at b.cd",
    )
    start_time = time.monotonic()
    for text in texts:
        assert scan_spans(text) == []
    assert time.monotonic() - start_time < 20


def test_redaction_merges_overlapping_spans(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "Mail 1.2.3.4@example.com or jo [at] example [dot] com."), (2, None)],
    )
    assert_rows(pii.redact(docs_df), [(1, "Mail <email> or <email>."), (2, "")])


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    assert_rows(
        pii.detect_pii(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_TEXTS]
    )
    assert pii.detect_pii(no_docs).collect() == []
