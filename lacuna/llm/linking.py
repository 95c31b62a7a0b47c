"""Cluster similar documents with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents
   them in later steps.
2. Signatures are split into bands and bucketed by band hash. Each member is compared with the bucket's
   hub, the member with the most bucket collisions. This resolves a near-duplicate cluster in linear time.
3. Buckets that still span several connected components may contain more edges. An exact prefix filter
   over their documents finds all of them, and prunes documents that share only boilerplate before pairing.

Every edge is verified against the full word shingle sets, so there are no false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    row_number,
    when,
    xxhash64,
)

from lacuna.errors import InputError
from lacuna.functions.arrays import to_list_array
from lacuna.functions.hashing import mix64, generate_seeds
from lacuna.llm.batches import map_texts, offsets
from lacuna.llm.corpus import sanitize_text
from lacuna.llm.shingles import hash_shingles, shingle_set
from lacuna.operators.graph import components
from lacuna.operators.joins import skew_join, size_aware_join
from lacuna.sources.storage import ScratchTables, durable

# Maps (flattened shingle hashes, shingle count per text, signature length) to one signature per text.
Sketch = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

# Target tile size for the prefix filter join, and the size above which a component is tiled separately.
TEXTS_PER_TILE = 256
LARGE_GROUP_THRESHOLD = 64

# Number of 64-bit words in a text's parity bitmap.
PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters.

    Two texts are similar if their `width`-word shingles have a Jaccard index of at least `percent`.
    With `bands` bands of `rows` values, LSH misses a pair of index J with probability (1 - J^rows)^bands.
    """

    bands: int
    rows: int
    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if min(self.bands, self.rows, self.width) < 1 or not 0 < self.percent <= 100:
            raise InputError(
                "bands, rows and width must be positive, and percent from 1 to 100"
            )

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Check whether sets of these sizes with `overlap` common shingles meet the Jaccard threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def cluster_similar_documents(
    docs: DataFrame, sketch: Sketch, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each row.

    `component_id` is the smallest id in the document's connected component.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        schema = "n_shingles BIGINT, digest BIGINT, bands ARRAY<BIGINT>"
        sketches = scratch.table(
            "sketches",
            map_texts(docs, partial(_compute_band_hashes, sketch, similarity), schema),
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        identical_pairs = scratch.table(
            "copies", _find_identical_set_pairs(valid_sketches)
        )
        deduplicated = size_aware_join(
            valid_sketches,
            identical_pairs.selectExpr("a AS doc_id"),
            "doc_id",
            "left_anti",
        )
        members = scratch.table("members", _find_shared_buckets(deduplicated))

        pairs = scratch.table(
            "pairs", _generate_hub_pairs(members).union(identical_pairs)
        )
        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id")
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        texts = scratch.table(
            "texts",
            size_aware_join(
                texts, scratch.table("ids", candidate_ids.distinct()), "doc_id"
            ),
        )
        edges = scratch.table("hub-links", _confirmed(pairs, texts, similarity))
        labels = components(edges, scratch)

        unresolved = size_aware_join(
            texts,
            scratch.table("ids", _find_unresolved_members(members, labels)),
            "doc_id",
        )
        prefixes = scratch.table(
            "prefixes", _extract_prefix_shingles(unresolved, similarity)
        )
        pairs = scratch.table("pairs", _generate_prefix_pairs(prefixes, similarity))
        if not pairs.isEmpty():
            edges = edges.union(
                scratch.table("prefix-links", _confirmed(pairs, texts, similarity))
            )
            labels = components(edges, scratch)

        min_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
        component_ids = skew_join(labels, min_ids, "label").selectExpr(
            "node AS doc_id", "smallest"
        )
        rows = skew_join(
            sketches.select("doc_id", "n_shingles"), component_ids, "doc_id", "left"
        )
        rows = rows.selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )
        return durable(rows.withColumn("kept", expr("doc_id <=> component_id")))


def _compute_band_hashes(
    sketch: Sketch, similarity: SimilarityConfig, texts: pa.Array
) -> list:
    """Return each text's shingle count, shingle set digest and LSH band hashes."""
    hashes, counts = hash_shingles(texts, similarity.width)
    digests = np.diff(offsets(hashes.view(np.int64))[offsets(counts)])
    length = similarity.bands * similarity.rows
    signatures = mix64(
        sketch(hashes, counts, length) + generate_seeds(length, stream=1)
    )
    bands = signatures.reshape(len(texts), similarity.bands, similarity.rows).sum(
        axis=2
    )
    return [counts, digests, to_list_array(bands.view(np.int64))]


def _find_identical_set_pairs(sketches: DataFrame) -> DataFrame:
    """Pair each duplicate `a` with the smallest id `b` that has the same shingle set."""
    keys = ["digest", "n_shingles"]
    sets = (
        sketches.groupBy(*keys)
        .agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
        .filter("b < last")
    )
    return (
        skew_join(sketches.selectExpr(*keys, "doc_id AS a"), sets, keys)
        .filter("a != b")
        .select("a", "b")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket, doc_id, size` for LSH buckets with more than one member."""
    members = sketches.select(explode("bands").alias("bucket"), "doc_id")
    return skew_join(
        members,
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "bucket",
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each document `a` with the hub `b` of each of its buckets, giving at most one pair per band."""
    ranked = skew_join(
        members, members.groupBy("doc_id").agg(F.sum("size").alias("company")), "doc_id"
    )
    hubs = ranked.groupBy("bucket").agg(
        expr("max(struct(company, doc_id)).doc_id AS b")
    )
    return (
        skew_join(members, hubs, "bucket")
        .filter("doc_id != b")
        .selectExpr("doc_id AS a", "b")
        .distinct()
    )


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id, label` for members of buckets that still have unchecked cross-component pairs."""
    labelled = skew_join(
        members.filter("size > 2"), labels.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "doc_id"))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(expr("min(label) < max(label) AS mixed"))
        .filter("mixed")
    )
    return (
        skew_join(labelled, mixed_buckets, "bucket")
        .select("doc_id", "label")
        .distinct()
    )


def _extract_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix: shingles that could be the rarest it shares with a match in another component.

    Only the `n_shared` shingles that also occur in other components are considered. `rest` counts them
    from the current shingle to the most frequent, which bounds the overlap of any pair whose rarest common
    shingle is the current one (Xiao et al., 2008). Each also flips one bit of `parity`, so the Hamming distance
    between two bitmaps is a lower bound on the sets' symmetric difference (Sandes, Teodoro and Melo, 2017).
    """

    def build_shingle_lists(chunk: pa.Array) -> list:
        hashes, counts = hash_shingles(chunk, similarity.width)
        return [
            counts,
            pa.ListArray.from_arrays(offsets(counts), hashes.view(np.int64)),
        ]

    texts = texts.distinct().withColumn("text_id", xxhash64("doc_id", "text"))
    sets = map_texts(
        texts,
        build_shingle_lists,
        "size BIGINT, shingles ARRAY<BIGINT>",
        keep=("doc_id", "text_id", "label"),
    )
    postings = sets.withColumn("shingle", explode("shingles")).drop("shingles")
    stats = postings.groupBy("shingle").agg(
        count("*").alias("uses"), expr("min(label) < max(label) AS mixed")
    )

    text_window = Window.partitionBy("text_id")
    word = expr(f"pmod(shingle >> 6, {PARITY_WORDS})")
    bit = expr("1L << INT(shingle & 63)")
    masks = [when(word == i, bit).otherwise(0) for i in range(PARITY_WORDS)]
    ranked = skew_join(postings, stats.filter("mixed"), "shingle").select(
        *("shingle", "doc_id", "label", "size"),
        row_number()
        .over(text_window.orderBy(desc("uses"), "shingle"))
        .cast("bigint")
        .alias("rest"),
        count("*").over(text_window).alias("n_shared"),
        array(*(bit_xor(mask).over(text_window) for mask in masks)).alias("parity"),
    )
    return ranked.filter(similarity.reached(col("rest"), col("size"), col("rest")))


def _generate_prefix_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component candidate pairs `a, b` that pass the positional and parity filters.

    Each shingle's texts are hash-partitioned into tiles. Large components get dedicated tiles, which their
    own members do not probe. The smaller set of a pair must meet the threshold against a set of its own size,
    which keeps the probe side small. Both filters run in the join, so rejected pairs are never materialised.
    """

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        renames = {
            column: f"{column}_{side}"
            for column in ("label", "size", "rest", "n_shared", "parity")
        }
        return df.withColumnsRenamed({"doc_id": side, **renames})

    def meets_threshold(overlap: Column) -> Column:
        return similarity.reached(overlap, col("size_a"), col("size_b"))

    large_groups = (
        prefixes.groupBy("shingle", "label")
        .count()
        .filter(col("count") > LARGE_GROUP_THRESHOLD)
    )
    block_key = expr(
        "struct(count IS NOT NULL AS large, nvl2(count, label, 0) AS label)"
    )
    keyed = (
        skew_join(prefixes, large_groups, ["shingle", "label"], "left")
        .withColumn("crowd", block_key)
        .drop("count")
    )
    bounds = F.min("size").alias("size"), F.max("rest").alias("rest")
    blocks = keyed.groupBy("shingle", "crowd").agg(
        *bounds, ceil(count("*") / TEXTS_PER_TILE).alias("tiles")
    )
    indexed = skew_join(keyed, blocks.drop("size", "rest"), ["shingle", "crowd"])
    indexed = indexed.withColumn("tile", expr("pmod(xxhash64(doc_id), tiles)")).drop(
        "tiles"
    )

    positional_filter = meets_threshold(least("rest_a", "rest_b"))
    probe_prefixes = prefixes.filter(
        similarity.reached(col("rest"), col("size"), col("size"))
    )
    probes = skew_join(
        rename_for_join(probe_prefixes, "a"), rename_for_join(blocks, "b"), "shingle"
    )
    probes = probes.filter(
        positional_filter & ~expr("crowd.large AND crowd.label = label_a")
    ).drop("size_b", "rest_b")
    probes = probes.withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))

    hamming_sql = " + ".join(
        f"bit_count(parity_a[{word}] ^ parity_b[{word}])"
        for word in range(PARITY_WORDS)
    )
    parity_filter = meets_threshold(
        expr(f"(n_shared_a + n_shared_b - ({hamming_sql})) DIV 2")
    )
    pair_filter = expr(
        "label_a != label_b AND (size_a < size_b OR size_a = size_b AND a < b)"
    )
    candidates = skew_join(
        probes, rename_for_join(indexed, "b"), ["shingle", "crowd", "tile"]
    )
    return (
        candidates.filter(pair_filter & positional_filter & parity_filter)
        .select("a", "b")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs `a, b` that meet the Jaccard threshold on exact word shingles rather than hashes."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(
            partial(shingle_set, width=similarity.width)
        )

        def is_similar(text_a: bytes, text_b: bytes) -> bool:
            if text_a == text_b:
                return bool(text_a.strip())
            set_b = get_shingles(text_b)
            set_a = get_shingles(text_a)
            return bool(set_a) and similarity.reached(
                len(set_a & set_b), len(set_a), len(set_b)
            )

        for batch in batches:
            mask = [
                is_similar(a.as_py(), b.as_py())
                for a, b in zip(batch["text_a"], batch["text_b"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))

    for side in "ab":
        pairs = skew_join(
            pairs,
            texts.selectExpr(
                f"doc_id AS {side}", f"CAST(text AS BINARY) AS text_{side}"
            ),
            side,
        )
    return pairs.selectExpr("BIGINT(a)", "BIGINT(b)", "text_a", "text_b").mapInArrow(
        verify_pairs, "a BIGINT, b BIGINT"
    )
