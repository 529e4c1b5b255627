"""Quality filters: remove per-host boilerplate lines and reject documents with too little remaining content.

Lines are shuffled only as hashes. Counts are partially aggregated map-side, so a very large host or a very common
line does not cause task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.expressions import let
from rentmark.llm.tables import materialize_lookup, text_or_empty
from rentmark.llm.texts import (
    Words,
    byte_class,
    byte_mask,
    segment_sums,
    make_text_udf,
    to_utf8_buffer,
)
from rentmark.sources.scratch import checkpoint_to_parquet

_WORD_CHARACTER_START = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 8
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_PAGE_KEY = ("id_hash", "host", "text_hash")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the original text, per-host line frequency, and the content left after boilerplate removal."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Maximum fraction of a host's documents that may contain a line, capped at max_line_documents.
    # Two documents are always allowed.
    max_line_share: float = 0.02
    max_line_documents: int = 25
    min_words_left: int = 10
    min_share_left: float = 0.25


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(
        np.arange(len(words.codes)) + _REPEAT_WINDOW <= words.bounds[words.rows + 1]
    )
    window_hashes = (
        words.window_hashes(_REPEAT_WINDOW) + words.rows.astype(np.uint64)
    )[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _compute_metrics(texts: pa.Array) -> tuple:
    words = Words.split(texts)
    data, offsets = to_utf8_buffer(texts)
    return (
        words.counts,
        segment_sums(byte_mask(data, _WORD_CHARACTER_START), offsets),
        segment_sums(byte_mask(data, _SYMBOL_BYTES), offsets),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        _count_repeated_words(words),
    )


def _normalize_line(line: Column) -> Column:
    """Lowercase a line, strip whitespace and punctuation, and replace numbers (e.g. dates and counters) with 0."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}0-9]+", ""), "[0-9]+", "0"
    )


def _page_key_columns(host_col: str) -> list[Column]:
    return [
        F.xxhash64(column).alias(name)
        for name, column in zip(_PAGE_KEY, ["doc_id", host_col, text_or_empty()])
    ]


def _find_boilerplate_lines(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return the line numbers and total word count of lines over the frequency limit, per affected document."""
    lines = docs.select(*_page_key_columns(host_col), "text").select(
        *_PAGE_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = checkpoint_to_parquet(
        lines.filter(F.col("line").rlike(r"\p{L}")).select(
            *_PAGE_KEY,
            "line_no",
            F.xxhash64(_normalize_line(F.col("line"))).alias("line_hash"),
            F.regexp_count("line", F.lit(_WORD_PATTERN)).alias("n_words"),
        )
    )
    n_texts = F.count_distinct("text_hash")
    host_limits = lines.groupBy("host").agg(
        F.least(n_texts * rules.max_line_share, F.lit(rules.max_line_documents)).alias(
            "limit"
        )
    )
    line_counts = checkpoint_to_parquet(
        lines.groupBy("host", "line_hash")
        .agg(n_texts.alias("n_texts"))
        .filter("n_texts > 2")
    )
    frequent_lines = (
        materialize_lookup(host_limits, "host")
        .attach(line_counts)
        .filter("n_texts > limit")
        .drop("limit")
    )
    boilerplate = (
        materialize_lookup(frequent_lines, "host", "line_hash")
        .attach(lines)
        .filter("n_texts IS NOT NULL")
        .distinct()
    )
    return boilerplate.groupBy(*_PAGE_KEY).agg(
        F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
        F.sum("n_words").alias("n_removed_words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from a text. ``line_numbers`` must be sorted in ascending order."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(line_numbers, -1)
        upper_bounds = F.array_append(line_numbers, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(lines, low + 2, high - low - 1),
            )
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute each document's quality metrics, filter flags and ``clean_text`` (text without host boilerplate).

    Metrics are computed on the original text, split on ASCII whitespace: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    8-gram). ``base_failed`` flags a text that is too short or repetitive. ``removed_lines`` holds zero-based line
    numbers, and ``depleted`` flags a text that is too short after their removal. ``kept`` means neither flag is set.

    Identical texts count once per host, so exact duplicates do not turn each other's lines into boilerplate. Lines
    with no letters or exactly at the frequency limit are never removed. Null hosts are grouped as one host. Every
    input row produces an output row, including duplicates and rows with a null id; null or empty text fails as too
    short. No text is shuffled unless ``clean_text`` is selected.
    """
    metrics_udf = make_text_udf(_compute_metrics, _METRICS_SCHEMA)
    pages = docs.select(
        "doc_id",
        *_page_key_columns(host_col),
        text_or_empty().alias("text"),
        metrics_udf(text_or_empty()).alias("measures"),
    )
    pages = materialize_lookup(
        _find_boilerplate_lines(docs, rules, host_col), *_PAGE_KEY
    ).attach(pages)

    n_words = F.col("measures.n_words")
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    too_repetitive = (
        100 * F.col("measures.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    min_remaining_words = F.greatest(
        F.lit(rules.min_words_left), rules.min_share_left * n_words
    )
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining_words)
    return pages.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_removed.alias("n_removed_words"),
        removed_lines.alias("removed_lines"),
        _remove_lines(F.col("text"), removed_lines).alias("clean_text"),
    )
