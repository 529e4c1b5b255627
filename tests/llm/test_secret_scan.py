"""Secret scanning tests. All credentials are synthetic and grant no access."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from rentmark.llm.crf import LinearChainCRF
from rentmark.llm.queries import secret_scan
from rentmark.llm.secret_examples import plant, generate_synthetic_examples
from rentmark.llm.secret_scan import find_secrets, fit_secret_tagger
from tests.llm.corpora import write_corpus, documents, sample_texts

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        generate_synthetic_examples(documents(spark, enumerate(sample_texts()[:100])))
    )


def test_viterbi_and_forward_backward_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 2, 5])
    features = [rng.integers(6, size=lengths.sum()) for _ in range(2)]
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(model.token_scores(features), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        path_scores = scores[np.arange(len(scores)), paths].sum(1) + model.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_tags += paths[path_scores.argmax()].tolist()
        marginals += [np.bincount(tags, path_probs) for tags in paths.T]
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert model.decode(features, lengths).tolist() == best_tags
    for actual, expected in zip(
        model.expectations(features, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    edge_cases = [
        None,
        "",
        '😀é API_KEY\' : "abcd.EFGH=" token=short paſſword=abcdefgh1 toKen=abcdefgh1',
        "secret=token=abcdefgh xAKIA0123456789AB AKIA0123456789A",
        f"{'0' * 31} {'ab' * 16}G{'c' * 33} password={'f' * 40}",
        "passwd: 12345678 " * 3000,
    ]
    texts = [*edge_cases, *sample_texts()]
    for row in secret_scan(spark, write_corpus(tmp_path, texts)).collect():
        matches = sorted(
            (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
            for pattern_idx, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        expected_spans = [span for *_, span in matches]
        counts = [
            sum(pattern_idx == i for _, pattern_idx, _ in matches) for i in range(3)
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged")
        ] == expected_spans


def test_tagger_detects_held_out_secrets_with_few_false_positives(spark, tagger):
    held_out_texts = sample_texts()[100:]
    positive_examples = [
        plant(text, seed) for seed, text in enumerate(held_out_texts * 3)
    ]
    texts = [*[text for text, _ in positive_examples], *held_out_texts]
    rows = (
        find_secrets(documents(spark, enumerate(texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        any(span.start <= start and end <= span.end for span in row.spans)
        for row, (_, spans) in zip(rows, positive_examples)
        for start, end in spans
    ]
    assert np.mean(detected) > 0.9
    assert (
        sum(
            span.kind == "tagged"
            for row in rows[len(positive_examples) :]
            for span in row.spans
        )
        <= 1
    )


def test_detection_uses_context_and_preserves_null_and_duplicate_rows(spark, tagger):
    secret_text = "é and my password is 3fa9c0d17b2e4a58c6 for now"
    benign_text = "see commit 3fa9c0d17b2e for the fix"
    rows = [(None, secret_text), (1, benign_text), (2, None), (2, None), (3, " \n")]
    actual = find_secrets(documents(spark, rows), tagger).collect()
    assert actual == [(None, [("tagged", 21, 39)]), (1, []), (2, []), (2, []), (3, [])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    docs_df = documents(spark, rows)
    assert find_secrets(
        docs_df, fit_secret_tagger(generate_synthetic_examples(docs_df, 20))
    ).collect() == [(1, [])] * len(rows)
