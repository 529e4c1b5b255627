"""Detect credentials in documents.

A conditional random field (CRF) assigns each token a BIO tag (begin, inside, outside). It detects formats that no
regex covers and passwords that are identifiable only from context. Matches of three fixed regexes are also reported.
The scan requires no shuffle.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentmark.llm.crf import LinearChainCRF, fit_crf
from rentmark.llm.secret_features import N_FEATURES, Tokens
from rentmark.llm.tables import bounded_sample, text_or_empty
from rentmark.llm.texts import make_text_udf

OUTSIDE, BEGIN, INSIDE = range(3)
MAX_TRAINING_ROWS = 2000
TAGGED_KIND = "tagged"
MIN_TAGGED_LENGTH = 6

# Maps each kind to (regex, minimum length of its capture group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each pattern's leftmost non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def fit_secret_tagger(
    labeled_docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LinearChainCRF:
    """Fit the tagger on at most ``max_rows`` documents whose ``spans`` give the ``start`` and ``end`` of each secret.

    Null ``spans`` are treated as empty. A tagger fitted on no tokens predicts no secrets.
    """
    sample = bounded_sample(
        labeled_docs.select("doc_id", text_or_empty().alias("text"), "spans"), max_rows
    ).toArrow()
    tokens = Tokens(sample["text"].combine_chunks())
    words = tokens.words
    starts = tokens.code_points(words.starts, words.rows)
    tags = np.full(len(starts), OUTSIDE)
    for doc_start, doc_end, spans in zip(
        words.bounds, words.bounds[1:], sample["spans"].to_pylist()
    ):
        for span in spans or ():
            start, end = doc_start + np.searchsorted(
                starts[doc_start:doc_end], [span["start"], span["end"]]
            )
            if start < end:
                tags[start], tags[start + 1 : end] = BEGIN, INSIDE
    return fit_crf(list(tokens.features()), tokens.line_lengths, tags, (N_FEATURES, 3))


def _find_tagged_spans(texts: pa.Array, tagger: LinearChainCRF) -> list[list[int]]:
    """Return [row, start, end] for each predicted secret of at least ``MIN_TAGGED_LENGTH`` code points."""
    tokens = Tokens(texts)
    tags = tagger.decode(tokens.features(), tokens.line_lengths)
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & tokens.beside(is_secret, -1)
    first = np.flatnonzero(is_secret & ~continues_span)
    last = np.flatnonzero(is_secret & ~tokens.beside(continues_span, 1))
    rows = np.searchsorted(tokens.words.bounds, first, side="right") - 1
    starts, ends = tokens.code_points(
        np.stack([tokens.words.starts[first], tokens.ends[last]]), rows
    )
    return np.column_stack([rows, starts, ends])[
        ends - starts >= MIN_TAGGED_LENGTH
    ].tolist()


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans by start offset and drop tagged spans that are contained in a regex match."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            deduplicated.append((kind, start, end))
        max_end = max(max_end, end)
    return deduplicated


def _scan_texts(texts: pa.Array, tagger: LinearChainCRF) -> tuple:
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_PATTERN)
    ).to_pylist():
        spans[row] = find_pattern_spans(texts[row].as_py())
    for row, start, end in _find_tagged_spans(texts, tagger):
        spans[row].append((TAGGED_KIND, start, end))
    return ([_sort_and_deduplicate_spans(row_spans) for row_spans in spans],)


def find_secrets(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are in code points. ``kind`` is a key of ``PATTERNS``, or ``tagged`` for additional spans found by the
    tagger. Spans are sorted by start offset, with ties broken by kind in that order.

    Rows are scanned independently, so duplicate rows and null ids are preserved. Null or empty text produces no
    spans.
    """
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    scan_udf = make_text_udf(lambda texts: _scan_texts(texts, tagger), schema)
    return docs.select("doc_id", scan_udf(text_or_empty())["spans"].alias("spans"))
