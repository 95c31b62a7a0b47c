"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are
scaled by their log-count ratio between the two classes, and the vector is L2-normalised so that text
length does not determine the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, xxhash64

from lacuna.functions.hashing import mix64
from lacuna.llm.batches import (
    map_texts,
    map_text_column,
    offsets,
    segment_ids,
    iter_text_slices,
    to_bytes,
)
from lacuna.llm.corpus import sanitize_text
from lacuna.llm.shingles import hash_words, hash_ngrams, split_words
from lacuna.operators.joins import size_aware_join
from lacuna.sources.storage import ScratchTables

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
WORD_NGRAM_ORDERS = (1, 2)
SHAPE_NGRAM_ORDERS = (1, 2, 3)

# The score is sigmoid(SCORE_SLOPE * margin), which maps the support vectors to 0.05 and 0.95.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the quality classifier.

    Log-count ratios use all labelled rows. The SVM is trained on at most `sample_rows` rows, sampled by
    a hash of the id, and fewer if their estimated n-gram count would exceed `sample_features`.
    """

    sample_rows: int = 10_000
    sample_features: int = 2**23
    smoothing: float = 10.0
    cost: float = 1.0
    tolerance: float = 0.05
    epochs: int = 100


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `weights` has two rows: the log-count ratios and the SVM coefficients."""

    weights: Broadcast
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where higher favours label 1. Null or wordless texts use only the bias."""
        return map_text_column(text, self._score, "DOUBLE")

    def _score(self, texts: pa.Array) -> pa.Array:
        (ratios, coefs), (features, counts) = self.weights.value, _extract_features(
            texts
        )
        text_ids = segment_ids(counts)
        scaled = ratios[features]
        norms = np.sqrt(np.bincount(text_ids, scaled**2, len(texts)))
        margins = (
            np.bincount(text_ids, scaled * coefs[features], len(texts))
            / np.where(norms, norms, 1)
            + self.bias
        )
        return pa.array((1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on the documents that have a `quality` of 0 or 1 in `labels`.

    Null or invalid labels, null ids and ids with conflicting labels are skipped, and labels are deduplicated.
    With no labels, all scores are 0.5; with a single class, every text is predicted as that class.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = valid_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        valid_labels = scratch.table(
            "marks", valid_labels.selectExpr("doc_id", "BIGINT(label)")
        )
        texts = docs.select("doc_id", "text")
        counts = _count_features_by_class(
            size_aware_join(texts, valid_labels, "doc_id")
        )
        max_rows = int(
            config.sample_features * valid_labels.count() / max(counts.sum(), 1)
        )
        sample_ids = valid_labels.orderBy(xxhash64("doc_id")).limit(
            max(1, min(config.sample_rows, max_rows))
        )
        sample = (
            texts.join(broadcast(sample_ids), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
        )
        examples = _collect_examples(sample)
    ratios = log_count_ratios(counts, config.smoothing)
    coefs, bias = fit_linear_svm(*examples, ratios, config)
    return QualityModel(
        docs.sparkSession.sparkContext.broadcast(np.stack([ratios, coefs])), bias
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id, score, predicted` for each row, based only on its full text. Scores >= 0.5 predict 1.

    Null and empty texts are also scored. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "predicted", expr("INT(score >= 0.5)")
    )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing is split between the classes in proportion to their size, so unseen features favour neither.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + smoothing / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    examples: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Each example is an array of distinct feature indices, labelled -1 or +1. Returns the coefficients and
    the bias, which is fitted as the weight of an extra constant feature equal to 1.
    """
    coefs = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, label, dual = examples[i], labels[i], duals[i]
            vector = ratios.take(features) / (norms[i] or 1)
            gradient = label * (vector @ coefs.take(features) + bias) - 1
            duals[i] = min(max(dual - gradient / (1 + (norms[i] > 0)), 0), config.cost)
            if step := (duals[i] - dual) * label:
                max_violation = max(max_violation, abs(gradient))
                coefs[features] += step * vector
                bias += step
        if max_violation < config.tolerance:
            break
    return coefs, float(bias)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the feature count per text."""
    words, counts = split_words(texts)
    keys = []
    for token_hashes, orders in (
        (hash_words(words), WORD_NGRAM_ORDERS),
        (_shapes(words, counts), SHAPE_NGRAM_ORDERS),
    ):
        for order in orders:
            hashes, ngram_counts = hash_ngrams(token_hashes, counts, order)
            keys.append(
                (segment_ids(ngram_counts) << FEATURE_BITS)
                | (hashes % NUM_FEATURES).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & (NUM_FEATURES - 1), np.bincount(
        keys >> FEATURE_BITS, minlength=len(texts)
    )


def _shapes(words: pa.DictionaryArray, counts: np.ndarray) -> np.ndarray:
    """Hash each word's language-independent shape.

    The shape covers case, character class, trailing punctuation and whether the word repeats the previous one.
    """
    data, bounds = to_bytes(words.dictionary)
    punctuation = np.array(
        [0 if byte > 0x7F or chr(byte).isalnum() else byte for byte in range(256)],
        np.uint64,
    )
    shapes = punctuation[np.append(data, 0)[bounds[1:] - 1]] + 1
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(words.dictionary).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    is_repeat = codes == np.roll(codes, 1)
    is_repeat[offsets(counts)[:-1][counts > 0]] = False
    return mix64(2 * shapes[codes] + is_repeat)


def _count_features_by_class(labelled: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature per class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * NUM_FEATURES, np.int64)
        for chunk in iter_text_slices(batches):
            features, counts = _extract_features(chunk["text"])
            np.add.at(
                totals,
                features + np.repeat(chunk["label"].to_numpy() * NUM_FEATURES, counts),
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = labelled.select("label", sanitize_text().alias("text")).mapInArrow(
        count_partition, "cell BIGINT, n BIGINT"
    )
    flat_indices, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    return np.bincount(
        flat_indices.to_numpy(), sums.to_numpy(), 2 * NUM_FEATURES
    ).reshape(2, NUM_FEATURES)


def _collect_examples(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the sample's features and -1/+1 labels to the driver, sorted by id so training is deterministic."""

    def build_feature_lists(texts: pa.Array) -> list[pa.Array]:
        features, counts = _extract_features(texts)
        return [pa.ListArray.from_arrays(offsets(counts), features.astype(np.int32))]

    table = map_texts(
        sample, build_feature_lists, "features ARRAY<INT>", keep=("doc_id", "label")
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    examples = [features.values.to_numpy() for features in table["features"]]
    return [examples[i] for i in order], 2.0 * table["label"].to_numpy()[order] - 1
