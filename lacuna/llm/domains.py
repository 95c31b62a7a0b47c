"""A naive Bayes domain classifier in pure Spark SQL that assigns domain probabilities to each document."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    pmod,
    split,
    sqrt,
    xxhash64,
    zeroifnull,
)

from lacuna.errors import InputError
from lacuna.sources.storage import durable

# A model has one weight per word hash bucket and domain. Models with many domains use fewer buckets,
# so that they stay within 64 MiB and can be broadcast.
MAX_BUCKETS = 2**17
MAX_WEIGHTS = 2**23
MAX_DOMAINS = 256

# Additive smoothing pseudocount per bucket, split across domains in proportion to their size.
SMOOTHING = 1.0


@dataclass(frozen=True)
class DomainModel:
    """A fitted classifier. `weights` holds the `log_rates` of each observed word `bucket`, in `domains` order."""

    domains: tuple[str | None, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, source, n_tokens, posterior` per distinct id. Tokens are whitespace-separated words.

        Words are far from independent, so the log-likelihood is divided by the square root of the token
        count to avoid overconfidence on short or mixed-domain texts. A text with no words gets the prior.
        """
        words = _words(docs.filter("doc_id IS NOT NULL"), "doc_id", len(self.domains))
        indices = range(len(self.domains))
        sums = words.join(broadcast(self.weights), "bucket", "left").groupBy("doc_id")
        sums = sums.agg(
            count("bucket").alias("n_tokens"),
            *(expr(f"sum(log_rates[{d}]) AS e{d}") for d in indices),
        )
        scale = sqrt(greatest("n_tokens", lit(1)))
        logits = array(
            *(zeroifnull(f"e{d}") / scale + self.log_priors[d] for d in indices)
        )
        return (
            sums.select("doc_id", "n_tokens", logits.alias("logits"))
            .withColumn(
                "odds", expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .withColumn(
                "posterior",
                expr(
                    "transform(odds, x -> x / aggregate(odds, 0D, (sum, y) -> sum + y))"
                ),
            )
            .join(docs.groupBy("doc_id").agg(F.min("source").alias("source")), "doc_id")
            .select("doc_id", "source", "n_tokens", "posterior")
        )


def fit_domain_model(
    labelled_docs: DataFrame, sample_rows: int = 50_000
) -> DomainModel:
    """Fit a model on `doc_id, text, domain` rows, downsampling larger inputs to about `sample_rows` by id hash.

    Rows with a null domain are skipped. If no rows remain, the model has a single null domain.
    """
    labelled_docs = labelled_docs.filter("domain IS NOT NULL")
    fraction = sample_rows / max(labelled_docs.count(), 1)
    sample = labelled_docs.filter(pmod(xxhash64("doc_id"), 2**40) < fraction * 2**40)
    domain_sizes = sorted(
        sample.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
    ) or [(None, 1)]
    if len(domain_sizes) > MAX_DOMAINS:
        raise InputError(f"one model holds at most {MAX_DOMAINS} domains")
    domains = tuple(name for name, _ in domain_sizes)
    indices = range(len(domain_sizes))

    indexed = sample.select(
        "text", array_position(lit(list(domains)).cast("array<string>"), col("domain"))
    )
    words = _words(indexed.toDF("text", "number"), "number", len(domains)).filter(
        "bucket IS NOT NULL"
    )
    counts = durable(
        words.groupBy("bucket").agg(
            *(expr(f"count_if(number = {d + 1}) AS n{d}") for d in indices)
        )
    )
    totals = [
        total or 1 for total in counts.agg(*(F.sum(f"n{d}") for d in indices)).first()
    ]
    log_rates = array(
        *(log(col(f"n{d}") / totals[d] + SMOOTHING / sum(totals)) for d in indices)
    )
    log_priors = tuple(math.log(size) for _, size in domain_sizes)
    return DomainModel(
        domains, log_priors, counts.select("bucket", log_rates.alias("log_rates"))
    )


def _words(docs: DataFrame, key_col: str, n_domains: int) -> DataFrame:
    """Explode text into one row per word with its hash `bucket`. A text with no words keeps a null-bucket row."""
    n_buckets = min(MAX_BUCKETS, MAX_WEIGHTS // n_domains)
    words = docs.select(key_col, explode_outer(split("text", r"\s+")).alias("word"))
    return words.selectExpr(
        key_col, f"IF(word != '', pmod(hash(word), {n_buckets}), NULL) AS bucket"
    )
