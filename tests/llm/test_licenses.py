import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rentmark.llm.license_templates import KEY_PHRASES, TEMPLATES
from rentmark.llm.licenses import scan_licenses
from rentmark.llm.queries import license_scan
from rentmark.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import write_corpus, documents, random_text, sample_texts
from tests.support import get_physical_plan

MIT_GRANT = max((template for label, template in TEMPLATES if label == "mit"), key=len)
TOKENS = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(TOKENS, max_size=3), TOKENS)
def test_matching_statistics_match_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)

    def find_occurrences(ngram):
        ends = [
            (seq_idx, end)
            for seq_idx, tokens in enumerate(sequences)
            for end in range(len(ngram), len(tokens) + 1)
        ]
        return [
            (seq_idx, end)
            for seq_idx, end in ends
            if sequences[seq_idx][end - len(ngram) : end] == ngram
        ]

    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(text, [False] * len(text))), 1
    ):
        assert length == max(
            (
                size
                for size in range(1, end + 1)
                if find_occurrences(text[end - size : end])
            ),
            default=0,
        )
        if length:
            assert sorted(automaton.occurrences(state)) == find_occurrences(
                text[end - length : end]
            )


def test_key_phrase_detection_matches_brute_force_search(spark, tmp_path):
    edge_cases = [
        None,
        "",
        "CC_BY cc\nby cc cc by",
        "all rights",
        "reserved",
        "écc by K general public license",
        "cc by",
    ]
    texts = [*edge_cases, "All rights reserved. " * 30_000, *sample_texts()]
    for row in license_scan(spark, write_corpus(tmp_path, texts)).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (texts[row.doc_id] or "").encode().lower().decode(),
        )
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in KEY_PHRASES
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_template_matching_tolerates_edits_but_not_reordering(spark):
    rng, words = random.Random(1), MIT_GRANT.split()
    edited_text = "\n * ".join(
        "whatever" if i % 9 == 8 else word for i, word in enumerate(words)
    )
    reordered_text = " ".join(
        " ".join(words[start : start + 4])
        for start in reversed(range(0, len(words), 4))
    )
    texts = [
        f"{random_text(rng, 50)} {edited_text} {random_text(rng, 100)} {MIT_GRANT}",
        reordered_text,
        " ".join(words[:15]),
        "Apache License, Version 2.0 the end",
    ]
    edited_row, *unmatched_rows, notice_row = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    first, second = edited_row.spans
    assert (
        first.label,
        first.start,
        first.template_start,
        second.label,
        second.coverage,
    ) == ("mit", 50, 0, "mit", 1)
    assert first.coverage == pytest.approx(8 / 9, abs=0.04)
    assert [row.spans for row in unmatched_rows] == [[], []]
    assert [span[:3] for span in notice_row.spans] == [("apache-2.0", 0, 5)]


def test_handles_nulls_duplicates_and_empty_input(spark):
    result_df = scan_licenses(documents(spark, [(None, "cc by"), (1, None), (1, None)]))
    assert result_df.collect() == [
        (None, 2, [("cc-by", 0)], []),
        (1, 0, [], []),
        (1, 0, [], []),
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert scan_licenses(documents(spark, [])).collect() == []
