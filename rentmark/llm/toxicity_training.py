"""Train a toxicity model (terms, term strengths and score coefficients) on a bounded sample of labelled documents."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmark.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from rentmark.llm.shingles import compute_minhash_signatures, compute_shingle_sets
from rentmark.llm.tables import bounded_sample, text_or_empty
from rentmark.llm.texts import make_text_udf
from rentmark.llm.toxicity import (
    ToxicityModel,
    evidence,
    find_matches,
    logistic,
    tokenize_words,
)
from rentmark.sources.scratch import checkpoint_to_parquet
from rentmark.sources.tables import create_small_df

# Common English insults that seed the lexicon.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "nitwit",
    "scumbag",
    "shithead",
)
MAX_TRAINING_ROWS = 20_000
MAX_LEARNED_TERMS = 2000

_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio of a term against the base rate. Set high because the entire vocabulary is tested.
_MIN_SIGNIFICANCE = 10.0
_SEED_PSEUDOCOUNT = 9
# Priors for the strength of misspellings, by edit distance, and for the score coefficients.
_PRIOR_SHARE_BY_EDITS = np.array([1.0, 0.7, 0.5])
_PRIOR_MATCHES = 2
_PRIOR_COEFFICIENTS = np.array([-4.0, 5.0, 0.5, 1.0, 0.5])
_DEDUP_BANDS = 4
_NEWTON_STEPS = 40


def _extract_words_and_hashes(texts: pa.Array) -> tuple:
    """Return each text's distinct words and its MinHash LSH bands. Near-duplicates are likely to share a band."""
    words = tokenize_words(texts)
    packed_keys, _ = np.unique(words.rows << 32 | words.codes, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    signatures = compute_minhash_signatures(
        compute_shingle_sets(texts, 2), 2 * _DEDUP_BANDS
    )
    bands = signatures[:, :_DEDUP_BANDS] << 31 | signatures[:, _DEDUP_BANDS:]
    return pa.ListArray.from_arrays(
        offsets, words.distinct.take(packed_keys & 0xFFFFFFFF)
    ), list(bands)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, float]:
    """Return a deduplicated sample of labelled texts and its smoothed toxic rate.

    Near-duplicates count only once; otherwise every word in a repeated toxic text would appear toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "doc_id", "boolean(toxic) AS toxic"
    )
    sampled_labels = dict(bounded_sample(valid_labels, max_rows).collect())
    sampled_labels = F.broadcast(
        create_small_df(
            docs.sparkSession, sampled_labels.items(), "doc_id bigint, toxic boolean"
        )
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    profile_col = make_text_udf(
        _extract_words_and_hashes, "words array<string>, bands array<bigint>"
    )(F.col("text"))
    sample = checkpoint_to_parquet(
        texts.withColumn("profile", profile_col).select(
            "doc_id", "toxic", "text", "profile.*"
        )
    )

    seen_keys, deduped_labels = set(), {}
    for doc_id, toxic, bands in sorted(
        sample.select("doc_id", "toxic", "bands").collect()
    ):
        keys = {(toxic, band) for band in bands}
        if seen_keys.isdisjoint(keys):
            deduped_labels[doc_id] = toxic
        seen_keys |= keys
    ids_df = create_small_df(
        docs.sparkSession, [(doc_id,) for doc_id in deduped_labels], "doc_id bigint"
    )
    return sample.join(F.broadcast(ids_df), "doc_id"), (
        sum(deduped_labels.values()) + 1
    ) / (len(deduped_labels) + 2)


def _learn_terms(
    sample: DataFrame, toxic_rate: float, seeds: tuple[str, ...], max_terms: int
) -> dict[str, float]:
    """Return the seeds plus the words and stems significantly associated with toxic labels, by descending strength."""
    occurrences = sample.selectExpr(
        "toxic", "if(toxic, doc_id, NULL) AS id", "explode(words) AS word"
    )
    words = occurrences.where("word != '\"'").groupBy("word")
    words = words.agg(
        *map(
            F.expr,
            [
                "count_if(toxic) bad",
                "count_if(NOT toxic) good",
                "min(id) lo",
                "max(id) hi",
            ],
        )
    )
    stems = [
        F.expr(f"if(length(word) >= {n}, left(word, {n}) || '{SUFFIX_WILDCARD}', NULL)")
        for n in _STEM_LENGTHS
    ]
    terms = (
        words.withColumn("term", F.explode(F.array("word", *stems)))
        .where("term IS NOT NULL")
        .groupBy("term")
    )
    # A term must occur in at least two toxic documents, and a stem in at least two distinct words from them.
    min_support_sql = (
        "min(lo) < max(hi) AND (count_if(bad > 0) > 1 OR min(word) = term) AS is_varied"
    )
    terms = terms.agg(*map(F.expr, ["sum(bad) bad", "sum(good) good", min_support_sql]))

    toxic_count = F.col("bad")
    clean_count = F.col("good")
    is_seed = F.col("term").isin(*seeds)
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / (toxic_count + clean_count) / base_rate)).otherwise(
            0
        )
        for n, base_rate in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    )
    is_predictive = (
        F.col("is_varied")
        & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
        & (toxic_count / (toxic_count + clean_count) > (1 + toxic_rate) / 2)
    )
    top_terms = (
        terms.where(is_seed | is_predictive)
        .orderBy(~is_seed, -log_likelihood_ratio, "term")
        .limit(len(seeds) + max_terms)
    )
    counts = dict.fromkeys(seeds, (0, 0)) | {
        row.term: (row.bad, row.good) for row in top_terms.collect()
    }
    strengths = {}
    for term, (n_toxic, n_clean) in counts.items():
        n_toxic += _SEED_PSEUDOCOUNT * (term in seeds)
        strengths[term] = n_toxic / (n_toxic + n_clean + 1)
    return dict(sorted(strengths.items(), key=lambda entry: (-entry[1], entry[0])))


def _collect_sample_matches(sample: DataFrame, terms: tuple[str, ...]) -> pd.DataFrame:
    """Collect one row per document and matched spelling. A document without matches gets one null-spelling row."""
    lexicon_broadcast = sample.sparkSession.sparkContext.broadcast(FuzzyLexicon(terms))

    def match_batch(texts: pa.Array) -> tuple:
        words = tokenize_words(texts)
        rows, *fields = find_matches(words, lexicon_broadcast.value)
        matches = pa.StructArray.from_arrays(
            fields, ["spelling", "term", "edits", "context"]
        )
        return words.counts, pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), matches
        )

    schema = "n_words bigint, matches array<struct<spelling: string, term: bigint, edits: bigint, context: double>>"
    matches_df = sample.withColumn(
        "found", make_text_udf(match_batch, schema)(F.col("text"))
    )
    exploded_df = matches_df.select(
        "doc_id", "toxic", "found.n_words", F.inline_outer("found.matches")
    )
    spellings_df = exploded_df.groupBy(*exploded_df.drop("context").columns).agg(
        F.expr("avg(context) context"), F.expr("count(*) n")
    )
    return spellings_df.toArrow().to_pandas().sort_values(["doc_id", "spelling"])


def _looks_harmless(n_clean: pd.Series, n_toxic: pd.Series) -> pd.Series:
    return (n_clean > 0) & (n_clean >= n_toxic)


def _fit_coefficients(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the prior.

    All coefficients except the intercept are constrained to be non-negative, so no feature can lower a score.
    """
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(features @ coefficients)
        gradient = features.T @ (is_toxic - probabilities) - (
            coefficients - _PRIOR_COEFFICIENTS
        )
        is_free = np.append(True, (coefficients[1:] > 0) | (gradient[1:] > 0))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] += step / (1 + np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return coefficients


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seeds: tuple[str, ...] = SEED_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_LEARNED_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents. ``labels`` provides ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and ids are ignored. Conflicting labels resolve to 1, and duplicate ids use the lexicographically
    smallest text. With no labels, the model contains only the ``seeds``, at their prior strengths.
    """
    sample, toxic_rate = _build_training_sample(docs, labels, max_rows)
    term_strengths = _learn_terms(sample, toxic_rate, seeds, max_terms)
    terms = tuple(term_strengths)
    matches = _collect_sample_matches(sample, terms)
    documents = matches.drop_duplicates("doc_id")
    matches = matches.dropna().astype({"term": int, "edits": int})

    labels_by_spelling = matches.groupby("spelling").toxic
    n_toxic = labels_by_spelling.transform("sum")
    n_clean = labels_by_spelling.transform("size") - n_toxic
    is_variant = ~matches.spelling.isin(terms)
    allowlist = sorted(
        set(matches.spelling[is_variant & _looks_harmless(n_clean, n_toxic)])
    )
    # Leave-one-out: treat each document as unseen, so only other documents determine if its spellings are harmless.
    matches = matches[
        ~(
            is_variant
            & _looks_harmless(n_clean - ~matches.toxic, n_toxic - matches.toxic)
        )
    ]

    # Estimate misspelling strengths only from documents with no exact match that could explain the label.
    fuzzy_only = matches[matches.groupby("doc_id").edits.transform("min") > 0]
    n_true_positives, n_matches = np.zeros((2, len(terms), len(_PRIOR_SHARE_BY_EDITS)))
    np.add.at(
        n_true_positives,
        (fuzzy_only.term, fuzzy_only.edits),
        fuzzy_only.toxic.to_numpy(float),
    )
    np.add.at(n_matches, (fuzzy_only.term, fuzzy_only.edits), 1)
    prior = np.outer(list(term_strengths.values()), _PRIOR_SHARE_BY_EDITS)
    strengths = (n_true_positives + _PRIOR_MATCHES * prior) / (
        n_matches + _PRIOR_MATCHES
    )

    weights = strengths[matches.term, matches.edits] * matches.context.to_numpy()
    rows = np.searchsorted(documents.doc_id, matches.doc_id)
    features = evidence(
        documents.n_words.to_numpy(), rows, weights, matches.n.to_numpy()
    )
    coefficients = _fit_coefficients(features, documents.toxic.to_numpy(float))
    return ToxicityModel(
        terms, strengths, pa.array(allowlist, pa.large_string()), coefficients
    )
