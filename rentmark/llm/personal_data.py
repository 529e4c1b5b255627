"""Detect and redact personal data (PII) using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words raise or lower their score.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.expressions import let, prefix_scan
from rentmark.llm.tables import text_or_empty

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.25
# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|build|isbn|sku|tracking|ticket|sample|dummy"
)
_CARD_CONTEXT_WORDS = "card|credit|debit|visa|mastercard|amex"
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|fax"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over the digits, counting positions from the right."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, position: term_fn(F.ascii(digit) - 48, position),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.length(_extract_digits(value)).between(12, 19) & (
        _digit_sum(_extract_digits(value), luhn_term) % 10 == 0
    )


def is_routing_number(value: Column) -> Column:
    """Check the ABA routing number checksum, which uses weights 3, 7 and 1."""
    return (
        _digit_sum(
            value, lambda digit, position: digit * F.lit([1, 7, 3])[position % 3]
        )
        % 10
        == 0
    )


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters and a valid IBAN checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code >= 65, remainder * 100 + code - 55).otherwise(
                remainder * 10 + code - 48
            )
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_ip_address(value: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. All string fields except ``kind`` are Java regular expressions.

    ``telltale`` is a prefilter pattern that every match contains, so texts without it can be skipped. If ``yields`` is
    set, this recognizer's spans are dropped when nested inside another span.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    score: float
    supporting_words: str
    telltale: str = "[0-9]"
    yields: bool = False


# Quantifiers are possessive and matches are anchored to the start of a character run. This finds the same spans as the
# backtracking equivalents, but in linear time and without deep recursion on very long runs.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.9,
        "e-?mail|mailto|contact|write",
        telltale="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        0.8,
        "ip|address|host|client|server",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", is_card_number, 0.85, _CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.8, _PHONE_CONTEXT_WORDS
    ),
)
# These recognizers depend on context words. Their fixed formats also detect a card or phone number adjacent to another
# number, which the patterns above would match as a single value and then reject.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "card_number",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3})(?![0-9])",
        is_card_number,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
        0.85,
        "iban|bank",
    ),
    Recognizer(
        "national_phone",
        r"(?=[(0-9])(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        is_phone_number,
        0.55,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        0.55,
        "ssn|security",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        is_routing_number,
        0.25,
        "routing|aba|bank",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    *[replace(recognizer, yields=True) for recognizer in CONTEXTUAL_RECOGNIZERS],
)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(_CHARS_BEFORE)), F.left(after, F.lit(_CHARS_AFTER))
    )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    score = (
        recognizer.score
        + _SUPPORT * context_contains(recognizer.supporting_words)
        - _DOUBT * context_contains(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 6)


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's valid matches, with offsets derived from the cumulative lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                operator.add,
            )

        def build_span(end_offsets: Column, value: Column, i: Column) -> Column:
            return F.struct(
                (end_offsets["char"][i + 1] - F.length(value)).alias("start"),
                F.lit(rank).alias("rank"),
                end_offsets["char"][i + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                (end_offsets["byte"][i + 1] - F.octet_length(value)).alias(
                    "byte_start"
                ),
                end_offsets["byte"][i + 1].alias("byte_end"),
            )

        return let(
            F.struct(
                compute_end_offsets(F.length).alias("char"),
                compute_end_offsets(F.octet_length).alias("byte"),
            ),
            lambda end_offsets: F.transform(
                matches,
                lambda value, i: F.when(
                    recognizer.validator(value), build_span(end_offsets, value, i)
                ),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _drop_nested_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of the given kinds that are contained in an earlier span. ``spans`` must be sorted."""

    def filter_nested(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: ~span["kind"].isin(*kinds)
            | (span["end"] > running_max_end[i]),
        )

    return let(prefix_scan(spans["end"], F.greatest), filter_nested)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the validated PII spans scoring at least ``min_score``, sorted by start and then recognizer ``rank``."""
    matches_by_prefilter = defaultdict(list)
    for rank, recognizer in enumerate(recognizers):
        matches_by_prefilter[recognizer.telltale].append(
            _find_valid_matches(text, recognizer, rank)
        )
    spans = [
        F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())
        for prefilter, matches in matches_by_prefilter.items()
    ]
    sorted_spans = F.sort_array(
        F.filter(F.concat(*spans), lambda span: span["score"] >= min_score)
    )
    low_priority_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.yields
    ]
    return let(
        sorted_spans,
        lambda pii_spans: _drop_nested_spans(pii_spans, low_priority_kinds),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans from :func:`find_pii_spans` with tags like ``[EMAIL]``. Overlapping spans share the first tag."""

    def replace_spans(
        text_bytes: Column, pii_spans: Column, redacted_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(redacted_ends[i], span["byte_start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["byte_start"] >= redacted_ends[i], segment)

        return F.concat_ws(
            "",
            F.transform(pii_spans, build_segment),
            slice_text(F.element_at(redacted_ends, -1), F.length(text_bytes)),
        )

    def redact(pii_spans: Column) -> Column:
        inputs = F.struct(
            text.cast("binary").alias("data"),
            prefix_scan(pii_spans["byte_end"], F.greatest).alias("hidden_to"),
        )
        return let(
            inputs,
            lambda fields: replace_spans(
                fields["data"], pii_spans, fields["hidden_to"]
            ),
        )

    return F.when(text.isNotNull(), let(spans, redact))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per document, each with ``kind``, ``score``, ``start`` and exclusive ``end``.

    Offsets are zero-based and count code points; ``byte_start`` and ``byte_end`` are the UTF-8 byte offsets. Matches of
    the same kind are leftmost and non-overlapping, and a match that fails validation is dropped entirely. Spans of
    different kinds may overlap; those with the same start follow the order of ``recognizers``.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null or empty text has no spans.
    """
    return docs.select(
        "doc_id", find_pii_spans(text_or_empty(), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the PII that :func:`find_personal_data` detects in ``text`` with tags.

    All rows and columns are preserved, and a null text stays null.
    """
    return docs.withColumn(
        "text",
        redact_spans(
            F.col("text"), find_pii_spans(text_or_empty(), recognizers, min_score)
        ),
    )
