"""Transducers that deobfuscate text while tracking character offsets into the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic letters, Greek letters and punctuation, paired with their ASCII lookalikes.
HOMOGLYPHS = (
    ("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅ", "aeopcyxijsdhlABEKMHOPCTXIJS"),
    ("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX"),
    ("。｡−", "..-"),
)

# Unicode has no digits or ASCII compatibility forms at or above this code point.
FOLD_CODE_POINT_LIMIT = 0x20000

# Matches "at" or "dot" in brackets or between underscores, as in "jo [at] mail(.)example_dot_com".
OBFUSCATION_TEMPLATE = r" {0,3}[\[({<] ?(?:%s) ?[\])}>] {0,3}|_%s_"
OBFUSCATED_AT_PATTERN = OBFUSCATION_TEMPLATE % ("at|@", "at") + "|&#64;|%40"
OBFUSCATED_DOT_PATTERN = OBFUSCATION_TEMPLATE % (r"dot|\.", "dot") + "|&#46;"


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule for matches of `pattern`. `clue` is an RE2 prefilter: text that does not match is unchanged."""

    clue: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]


@dataclass
class Alignment:
    """Rewritten text. `edits` records each pass's changes as (new_start, new_end, old_start, old_end)."""

    text: str
    edits: list[list[tuple[int, int, int, int]]] = field(default_factory=list)

    def apply(self, transducer: Transducer) -> None:
        edits = []

        def rewrite_and_record(match: re.Match) -> str:
            if (replacement := transducer.rewrite(match)) != match[0]:
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(rewrite_and_record, self.text)
        if edits:
            self.edits.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the original text."""
        for edits in reversed(self.edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def transducers() -> list[Transducer]:
    """Build the deobfuscation passes in execution order: homoglyphs, then digits, then "at" and "dot"."""
    char_map = _build_homoglyph_map()
    homoglyph = (
        "["
        + "".join(char for char in char_map if char <= "￿")
        + "\U00010000-\U0001ffff]"
    )
    digit = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
    digits = {word: str(value) for value, word in enumerate(DIGIT_WORDS)} | {
        "o": "0",
        "l": "1",
        "i": "1",
    }
    host = r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
    obfuscated_dot = rf"(?: dot |{OBFUSCATED_DOT_PATTERN})[a-z0-9]"

    def rule(
        prefilter: str, pattern: str, rewrite: Callable[[re.Match], str]
    ) -> Transducer:
        return Transducer(
            f"(?i:{prefilter})", re.compile(pattern, re.IGNORECASE | re.ASCII), rewrite
        )

    return [
        Transducer(
            homoglyph,
            re.compile(homoglyph),
            lambda match: char_map.get(match[0], match[0]),
        ),
        rule(
            digit,
            rf"({digit})(?:[ ,-]{{1,3}}(?={digit}))?",
            lambda match: digits[match[1].lower()],
        ),
        rule(
            "[0-9][oli]",
            "(?<=[0-9])[oli]{1,3}(?![a-z])",
            lambda match: "".join(map(digits.get, match[0].lower())),
        ),
        rule("plus ?[0-9]", r"\bplus ?(?=[0-9])", lambda _: "+"),
        rule(
            r" at [a-z0-9-]+\.[a-z0-9]",
            rf" at (?=[a-z0-9-]++\.{host}(?<=[a-z][a-z])(?![@_%+]))",
            _replace_ambiguous_at,
        ),
        rule(
            f" dot |{OBFUSCATED_DOT_PATTERN}",
            rf" at (?={host}{obfuscated_dot})",
            lambda _: "@",
        ),
        rule(
            f" @ |{OBFUSCATED_AT_PATTERN}",
            f" @ |{OBFUSCATED_AT_PATTERN}",
            lambda _: "@",
        ),
        rule(
            f" dot | point |{OBFUSCATED_DOT_PATTERN}",
            f" dot |(?<=[0-9]) point (?=[0-9])|{OBFUSCATED_DOT_PATTERN}",
            lambda _: ".",
        ),
    ]


def _replace_ambiguous_at(match: re.Match) -> str:
    """Replace "at" before a plain hostname only if it follows a likely email local part or is "AT" after lowercase."""
    prev_word = (
        match.string[max(match.start() - 64, 0) : match.start()]
        .rpartition(" ")[2]
        .rpartition("\n")[2]
    )
    is_uppercase_at = match[0] == " AT " and prev_word.islower()
    return (
        "@"
        if is_uppercase_at
        or re.fullmatch(r"[A-Za-z]++(?:[._]?[A-Za-z0-9]++)++", prev_word)
        else match[0]
    )


def _build_homoglyph_map() -> dict[str, str]:
    """Map lookalike characters to their ASCII equivalents, and invisible characters to an empty string."""
    char_map = {}
    for char in map(chr, range(0x80, FOLD_CODE_POINT_LIMIT)):
        category, normalized = unicodedata.category(char), unicodedata.normalize(
            "NFKC", char
        )
        if category == "Nd":
            char_map[char] = str(unicodedata.decimal(char))
        elif category in ("Cf", "Pd"):
            char_map[char] = "-" if category == "Pd" else ""
        elif normalized.isascii():
            char_map[char] = normalized
    return char_map | {
        char: normalized
        for pair in HOMOGLYPHS
        for char, normalized in zip(*pair, strict=True)
    }


def _get_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at `position` in one pass's output to its span in that pass's input."""
    index = bisect_right(edits, position, key=lambda edit: edit[0])
    _, new_end, old_start, old_end = edits[index - 1] if index else (0, 0, 0, 0)
    if position < new_end:
        return old_start, old_end
    return position + old_end - new_end, position + old_end - new_end + 1
