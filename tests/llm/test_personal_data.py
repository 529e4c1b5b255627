"""PII detection and redaction tests. All addresses and numbers are synthetic or examples from published standards."""

import hashlib
import random
import re

from rentmark.llm.personal_data import find_personal_data, redact_personal_data
from rentmark.llm.queries import personal_data
from tests.llm.corpora import write_corpus, documents, sample_texts
from tests.support import get_physical_plan

CARD = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@._-+ (0\n😀é",
        "1.2",
        ".25",
        ".256",
        "0000",
        "000000",
        "a@b.c",
        "+49 30",
        "99999999999",
        CARD,
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    edge_cases = [
        None,
        "",
        "a@b.c_d@e.f",
        "000000000001.2.3.0255",
        f"order {CARD}",
        "version 1.2.3.4",
        "é a@b.cd " * 1500,
    ]
    texts = [*edge_cases, *fuzzed_texts, *sample_texts()]
    result_df = personal_data(spark, write_corpus(tmp_path, texts))
    for row in result_df.collect():
        matches = sorted(
            (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
            for pattern_idx, (kind, pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        )
        expected_spans = [span for *_, span in matches]
        counts = [
            sum(pattern_idx == i for _, pattern_idx, _ in matches) for i in range(4)
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ), texts[row.doc_id]
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_detection_validates_checksums_and_context(spark):
    expected_kinds = {
        "pay GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "routing number 123456780": ["routing"],
        "routing number 123456781": [],
        "just 123456780": [],
        "mine is 219-09-9999": ["ssn"],
        "invoice 219-09-9999": [],
        "mine is 666-09-9999": [],
        "try (202) 555-0142": ["national_phone"],
        "try +1 (202) 555-0142": ["phone"],
        f"try +1 (202) 555-0142 {CARD}": ["national_phone", "card_number"],
        "4111111111111111 10.0.0.1": ["card_number", "ip"],
        CARD: ["card"],
        "7" * 200_000 + " @" + "a." * 100_000 + " +1" + " " * 100_000: [],
    }
    rows = (
        find_personal_data(documents(spark, enumerate(expected_kinds)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in rows] == list(
        expected_kinds.values()
    )


def test_redaction_masks_overlapping_spans_and_preserves_rows_and_columns(spark):
    cases = [
        (1, f"😀 {CARD}, é a@b.cd", "😀 [CARD], é [EMAIL]"),
        (None, "x1.2.3.4y@10.0.0.1.example at 10.0.0.2.", "[EMAIL] at [IP]."),
        (2, None, None),
        *[(3, "", "")] * 2,
    ]
    docs_df = documents(spark, [row[:2] for row in cases])
    redacted_df = redact_personal_data(docs_df)
    assert [row.text for row in redacted_df.collect()] == [text for *_, text in cases]
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()
    assert redact_personal_data(documents(spark, [])).collect() == []
