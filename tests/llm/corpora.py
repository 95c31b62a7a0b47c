"""Small test corpora. All texts are synthetic."""

import itertools
import random
import re
import string

from pyspark.sql.functions import lit

from lacuna.functions.arrays import create_local_df
from lacuna.llm.corpus import SCHEMAS

SYLLABLES = {
    "aa": "ta ne ki ro mu sa hi yo".split(),
    "bb": "sch ung ber keit pf tz ei ö".split(),
    "cc": "при ве то мир да ско жи ль".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = "a b row row_key label hash bucket lanes found score copies rate slot domain ids kept size col a.b".split()

# Null, empty, blank and very long texts, one text under two ids, a duplicate row and a null id.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Tane kiro musa."),
    (4, "Tane kiro musa."),
    (5, "Tane kiro musa."),
    (None, "Hiyo tata nene."),
    (-(2**63), " ".join(f"ki{number}ro" for number in range(150_000))),
    (2**63 - 1, "a" * 200_000),
]


def generate_prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_documents_df(spark, rows):
    """Create a `documents` DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.withColumns({name: lit("untouched") for name in CLASHING_COLUMNS})


def brute_force_near_duplicates(rows, threshold_percent=75):
    """Compute `doc_id, n_shingles, component_id, kept` from all-pairs Jaccard similarity."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table)
        )
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles.keys() - {None}, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, _ in rows
    ]
