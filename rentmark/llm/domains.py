"""A naive Bayes classifier that predicts a text's domain, with training and inference entirely in Spark SQL."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.llm.tables import bounded_sample, text_or_empty
from rentmark.sources.scratch import checkpoint_to_parquet
from rentmark.sources.tables import collect_small

MAX_TRAINING_ROWS = 20_000
# Limits on the model's rows and weights per row, which cap its broadcast size at 17 MB.
_WORD_BUCKETS, MAX_DOMAINS = 1 << 16, 32
# Interpolation weight of a word's overall probability when smoothing its per-domain probability.
_SMOOTHING_FACTOR = 0.1


def _words(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode text into one hashed ``bucket`` row per word. Empty tokens get a null bucket, so no document is lost."""
    word = F.explode(
        F.split(F.regexp_replace(text_or_empty(), r"[\x09-\x0D]", " "), " ")
    )
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(_WORD_BUCKETS))
    )
    return docs.select(*keep_cols, word.alias("word")).select(
        *keep_cols, bucket.alias("bucket")
    )


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier. ``evidence`` has a row per word ``bucket`` and a log-likelihood ratio column per domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return the minimum ``source``, word count ``n_tokens`` and ``posteriors`` (in domain order) per ``doc_id``.

        Summed log-likelihood ratios are divided by the square root of the word count. Words are not independent, so a
        long mixed-domain text would otherwise saturate on one domain. Texts with no known words get the priors.
        """
        domain_cols = self.evidence.columns[1:]
        words = _words(docs, "doc_id", "source").join(
            F.broadcast(self.evidence), "bucket", "left"
        )
        sum_exprs = [F.sum(name).alias(name) for name in domain_cols]
        # Pre-aggregate by source to keep a string out of the word-level aggregation buffer.
        partial_sums = words.groupBy("doc_id", "source").agg(
            F.count("bucket").alias("n_tokens"), *sum_exprs
        )
        totals = partial_sums.groupBy("doc_id").agg(
            F.expr("min(source) source"), F.expr("sum(n_tokens) n_tokens"), *sum_exprs
        )
        damping = F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = F.array(
            *[
                prior + F.coalesce(name, F.lit(0)) / damping
                for name, prior in zip(domain_cols, self.log_priors)
            ]
        )
        odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        totals = totals.withColumn("logits", logits.cast("array<double>")).withColumn(
            "odds", odds
        )
        posteriors = F.transform("odds", lambda x: x / total_odds)
        return totals.select(
            "doc_id", "source", "n_tokens", posteriors.alias("posteriors")
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Fit the classifier on up to ``max_rows`` documents that have a ``doc_id`` and ``domain`` in ``labels``.

    Null ids and domains are ignored, and a document with multiple labels counts towards each. The model's domains are
    those with at least one labelled word, sorted alphabetically; there may be none.
    """
    valid_labels = labels.select(
        "doc_id", F.col("domain").cast("string").alias("domain")
    ).dropna()
    train_docs = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, max_rows)), "doc_id"
    )
    counts = checkpoint_to_parquet(
        _words(train_docs, "domain")
        .dropna()
        .groupBy("bucket", "domain")
        .agg(F.count("*").alias("n"))
    )
    totals = dict(
        sorted(collect_small(counts.groupBy("domain").agg(F.sum("n")), "domains"))
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"expected at most {MAX_DOMAINS} domains, found {len(totals)}")

    n_words = sum(totals.values())
    agg_exprs = []
    for index, (domain, total) in enumerate(totals.items()):
        lift = (
            F.sum(F.when(F.col("domain") == domain, F.col("n")).otherwise(0))
            / F.sum("n")
            * (n_words / total)
        )
        agg_exprs.append(
            F.log((1 - _SMOOTHING_FACTOR) * lift + _SMOOTHING_FACTOR).alias(
                f"domain_{index}"
            )
        )
    evidence = (
        counts.groupBy("bucket").agg(*agg_exprs)
        if agg_exprs
        else counts.select("bucket")
    )
    return DomainClassifier(
        tuple(totals),
        tuple(math.log(total / n_words) for total in totals.values()),
        evidence,
    )
