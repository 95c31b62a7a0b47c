"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are bit-packed with one bit per language in each slot, so a single lookup returns a bitmask of the
languages containing an n-gram. The prediction is the language with the highest n-gram hit rate,
corrected for false positives.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bit_or, col, lit

from lacuna.errors import InputError
from lacuna.functions.hashing import generate_seeds
from lacuna.llm.batches import (
    byte_windows,
    map_text_column,
    offsets,
    segment_ids,
    iter_text_slices,
    to_bytes,
)
from lacuna.llm.corpus import sanitize_text
from lacuna.sources.storage import ScratchTables

UNDETERMINED = "und"

# N-gram lengths in bytes. The language index is packed into the bits above the longest n-gram.
NGRAM_ORDERS = (3, 5)
NGRAM_BITS = 8 * max(NGRAM_ORDERS)

# The filters use 512 KiB per language, so at most 128 MiB in total.
SLOT_BITS = 22
NUM_BLOOM_HASHES = 2
MAX_LANGUAGES = 256

# A task flushes its partial counts once it has buffered more than this many distinct n-grams.
MAX_BUFFERED_COUNTS = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    `filters` has one row of slots per eight `languages`. `false_rates` holds each filter's false positive rate.
    """

    languages: tuple[str, ...]
    filters: Broadcast
    false_rates: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred` and `score`, the text's n-gram hit rate for that language.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
        has no languages. Ties are broken by language name.
        """
        return map_text_column(text, self._predict, "lang_pred STRING, score DOUBLE")

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        scores = np.column_stack([self._shares(texts), np.zeros(len(texts))])
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letters, scores.argmax(axis=1), len(self.languages))
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [names, scores[np.arange(len(texts)), best]], ["lang_pred", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        filters = self.filters.value
        mask_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(filters), 8))
        totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts):
            slots, bin_offsets = _hash_to_slots(ngrams), 256 * segment_ids(counts)
            totals += counts
            for i, row in enumerate(filters):
                masks = np.bitwise_and.reduce([row.take(probe) for probe in slots])
                hits[:, i] += (
                    np.bincount(
                        bin_offsets + masks, minlength=256 * len(texts)
                    ).reshape(-1, 256)
                    @ mask_to_bits
                )
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return np.clip((hit_rates - self.false_rates) / (1 - self.false_rates), 0, 1)


def fit_language_model(
    docs: DataFrame, min_rate: float = 1e-6, min_ratio: float = 0.1
) -> LanguageModel:
    """Build Bloom filters from the `text` and `lang` columns, skipping rows with a null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`, and at
    least `min_ratio` times its relative frequency in any other language. The first threshold bounds the
    filter's fill ratio regardless of corpus size. The second excludes quotations and mislabelled texts.
    N-grams are counted once per text, so a long, repetitive text cannot dominate the counts.
    """
    spark = docs.sparkSession
    labelled = docs.filter(col("lang").isNotNull())
    names = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(names) > MAX_LANGUAGES:
        raise InputError(f"one model holds at most {MAX_LANGUAGES} languages")
    filters = np.zeros((-(-len(names) // 8), 2**SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(names))
    if names:
        texts = labelled.select(
            (array_position(lit(names), col("lang")) - 1).alias("language"),
            sanitize_text(),
        )
        counts = texts.toDF("language", "text").mapInArrow(
            _count_ngrams, "key BIGINT, n BIGINT"
        )
        for language, bitmap in enumerate(
            _build_bloom_filters(counts, len(names), min_rate, min_ratio)
        ):
            bits = np.unpackbits(bitmap.view(np.uint8), bitorder="little")
            filters[language // 8] |= bits << (language % 8)
            fill_ratios[language] = bits.mean()
    return LanguageModel(
        tuple(names),
        spark.sparkContext.broadcast(filters),
        fill_ratios**NUM_BLOOM_HASHES,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, lang_pred, score` for each row, based only on its full text; see `LanguageModel.predict`.

    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input returns
    no rows.
    """
    return docs.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with a score of at least `min_score`.

    All columns are preserved. Texts that are null or contain no letters are always dropped. If the model
    has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = model.predict()
    languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(languages))
        & (prediction["score"] >= min_score)
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams and the n-gram count per text, for each n-gram order.

    Texts are lowercased and padded with spaces, and each run of non-letter ASCII is collapsed to one space.
    """
    data, bounds = to_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    is_letter = (data > 0x7F) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
    windows = byte_windows(np.where(is_letter, data, ord(" "))[keep_mask])
    ends = offsets(lengths)[1:]
    for order in NGRAM_ORDERS:
        in_bounds = np.ones(len(windows), bool)
        in_bounds[np.maximum(ends[:, None] - np.arange(1, order), 0)] = False
        yield (windows & (256**order - 1))[in_bounds], np.maximum(
            lengths - order + 1, 0
        )


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        ((ngrams * factor) >> (64 - SLOT_BITS)).view(np.int64)
        for factor in generate_seeds(NUM_BLOOM_HASHES) | 1
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial document frequencies by `key`, an n-gram packed with its language index."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    buffer: list[pa.Table] = []
    for chunk in iter_text_slices(batches):
        for ngrams, counts in _extract_ngrams(chunk["text"]):
            postings = np.sort(
                ngrams.view(np.int64) | segment_ids(counts) << NGRAM_BITS
            )
            postings = postings[np.diff(postings, prepend=-1) > 0]
            keys = (
                postings & (2**NGRAM_BITS - 1)
                | chunk["language"].to_numpy()[postings >> NGRAM_BITS] << NGRAM_BITS
            )
            buffer.append(pa.table(list(np.unique_counts(keys)), ["key", "n"]))
        if sum(map(len, buffer)) > 2 * MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _build_bloom_filters(
    counts: DataFrame, n_languages: int, min_rate: float, min_ratio: float
) -> np.ndarray:
    """Build each language's Bloom filter as a row of 64-bit words, merging the tasks' bitmasks with `bit_or`."""

    def emit_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _hash_to_slots(batch["gram"].to_numpy().view(np.uint64)):
                yield pa.record_batch(
                    {
                        "language": batch["language"],
                        "word": slots >> 6,
                        "bit": 1 << (slots & 63),
                    }
                )

    with ScratchTables(counts.sparkSession) as scratch:
        counts = counts.groupBy("key").agg(F.sum("n").alias("n"))
        counts = counts.selectExpr(
            f"INT(key >> {NGRAM_BITS}) AS language",
            f"key % {2**NGRAM_BITS} AS gram",
            "n",
        )
        counts = scratch.table("counts", counts)
        totals = dict(counts.groupBy("language").sum("n").collect())
        total = lit(
            [float(totals.get(language, 1)) for language in range(n_languages)]
        )[col("language")]
        rates = counts.withColumn("rate", col("n") / total).filter(
            col("rate") >= min_rate
        )
        rates = rates.withColumn(
            "highest", F.max("rate").over(Window.partitionBy("gram"))
        )
        selected_ngrams = rates.filter(
            col("rate") >= min_ratio * col("highest")
        ).select("language", "gram")
        bits = selected_ngrams.mapInArrow(
            emit_bitmasks, "language INT, word BIGINT, bit BIGINT"
        )
        languages, words, masks = (
            bits.groupBy("language", "word").agg(bit_or("bit")).toArrow().columns
        )
    bitmaps = np.zeros((n_languages, 2**SLOT_BITS // 64), "<i8")
    bitmaps[languages.to_numpy(), words.to_numpy()] = masks.to_numpy()
    return bitmaps
