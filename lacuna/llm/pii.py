"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again after deobfuscation. New matches from the second pass
are mapped back to offsets in the original text. Total running time is linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lacuna.llm.batches import map_texts, cache_per_worker
from lacuna.llm.deobfuscation import Alignment, Transducer, transducers

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, disguised: BOOLEAN>>"
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id, spans` for each row. Spans are half-open code point ranges, sorted by start, then kind.

    A span is `disguised` if it only matches after normalising homoglyphs, spelled-out digits and "at" or "dot".
    Spans may overlap. Null or empty texts have no spans. Duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    get_passes = cache_per_worker(docs.sparkSession, transducers)
    return map_texts(
        docs,
        lambda texts: [pa.array(scan_texts(texts, get_passes()), pa.list_(SPAN_TYPE))],
        SPANS_SCHEMA,
    )


def redact(docs: DataFrame, mask: Callable[[str], str] = "<{}>".format) -> DataFrame:
    """Return `doc_id, text` with each PII span replaced by `mask(kind)`.

    Overlapping spans are merged and use the first span's kind.
    """
    get_passes = cache_per_worker(docs.sparkSession, transducers)

    def mask_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], mask(span.kind)]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(mask_spans, texts.to_pylist(), scan_texts(texts, get_passes())),
                pa.string(),
            )
        ]

    return map_texts(docs, redact_batch, "text STRING")


def scan_texts(texts: pa.Array, passes: list[Transducer]) -> list[list[Span]]:
    """Return the PII spans of each text. A vectorised regex prefilter skips texts that cannot match."""
    is_candidate = pc.match_substring_regex(
        texts, "|".join(["[0-9@]", *(transducer.clue for transducer in passes)])
    )
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
        spans[i] = _find_spans(texts[i].as_py(), passes)
    return spans


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost, non-overlapping matches of each PII kind, skipping those that fail validation."""
    # A regex search for the local part would be quadratic on long words, so scan backwards from the domain.
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spans(text: str, passes: list[Transducer]) -> list[Span]:
    obfuscated_by_span = dict.fromkeys(find_identifiers(text), False)
    alignment = Alignment(text)
    for transducer in passes:
        alignment.apply(transducer)
    if alignment.edits:
        for kind, start, end in find_identifiers(alignment.text):
            obfuscated_by_span.setdefault(
                (kind, *alignment.source_span(start, end)), True
            )
    spans = [
        Span(*key, is_obfuscated) for key, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
