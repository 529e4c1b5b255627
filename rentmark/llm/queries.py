"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmark.llm.embedding_duplicates import find_embedding_duplicate_groups
from rentmark.llm.licenses import scan_licenses
from rentmark.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from rentmark.llm.packing import pack_documents
from rentmark.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from rentmark.llm.presets import (
    CONTEXT_TOKENS,
    is_held_out,
    fit_language_mixture,
    train_toxicity_model,
    default_sequence_config,
)
from rentmark.llm.quality import apply_quality_rules
from rentmark.llm.secret_examples import generate_synthetic_examples
from rentmark.llm.secret_scan import PATTERNS, find_secrets, fit_secret_tagger
from rentmark.llm.tables import read_corpus
from rentmark.llm.token_counts import count_tokens
from rentmark.llm.tokenizing import tokenizer_path
from rentmark.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _summarize_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a checksum for spans of ``base_kinds``, plus all spans serialized as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return detections.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes. ``score`` is the highest phrase or template coverage."""
    matches = scan_licenses(read_corpus(spark, data_dir))
    best_coverage = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return matches.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _join_distinct_labels(F.col("phrases.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best_coverage).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether enough text remains after removing source boilerplate."""
    quality_df = apply_quality_rules(read_corpus(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("bigint")
    return quality_df.withColumn("n_removed_lines", n_removed_lines).drop(
        "removed_lines", "clean_text"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus(spark, data_dir), tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, access keys and other credentials in each document."""
    docs = read_corpus(spark, data_dir)
    return _summarize_spans(
        find_secrets(docs, fit_secret_tagger(generate_synthetic_examples(docs))),
        list(PATTERNS),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document: email and network addresses, and card, phone and account numbers."""
    detections = find_personal_data(read_corpus(spark, data_dir))
    return _summarize_spans(
        detections, [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's neighbor count and duplicate group at a cosine similarity of at least 0.9."""
    return find_embedding_duplicate_groups(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scored.columns[2:],
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document sampling rates needed to reach the target language and source proportions."""
    docs = read_corpus(spark, data_dir)
    return fit_language_mixture(
        docs, docs, read_corpus(spark, data_dir, "labels")
    ).rates


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of documents that share at least 80 percent of their four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir), default_sequence_config())
