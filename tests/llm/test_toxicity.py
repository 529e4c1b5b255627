"""Toxicity scoring tests. The insults are synthetic and target no one; misspellings are intentional."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentmark.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from rentmark.llm.presets import is_held_out, train_toxicity_model
from rentmark.llm.queries import toxicity_scores
from rentmark.llm.tables import read_corpus
from rentmark.llm.toxicity import drop_toxic, score_toxicity
from rentmark.llm.toxicity_training import SEED_TERMS, fit_toxicity
from rentmark.sources.tables import create_small_df
from tests.llm.corpora import documents, random_text
from tests.support import assert_same_rows, data_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORDS = st.text("abé", min_size=1, max_size=12)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA))


@pytest.fixture(scope="module")
def sample_scores(spark):
    return toxicity_scores(spark, data_dir("sf0.01"))


def edit_distance(word, term):
    if term.endswith("*"):
        return 0 if word.startswith(term[:-1]) else 99
    rows = [list(range(len(term) + 1))]
    for i, word_char in enumerate(word):
        prev_row, row = rows[-1], [i + 1]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
            if i and j and (word[i - 1], word_char) == (term_char, term[j - 1]):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(WORDS | WORDS.map("{}*".format), max_size=6), st.lists(WORDS, max_size=20)
)
def test_fuzzy_lexicon_finds_nearest_term_by_edit_distance(terms, words):
    words += [
        term.rstrip("*")[start:] + suffix
        for term in terms
        for start in (0, 1)
        for suffix in ("a", "éb", "a" * 20)
    ]
    for word, term_idx, edits in zip(
        words, *FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    ):
        distances = [
            (edit_distance(word, candidate), i) for i, candidate in enumerate(terms)
        ]
        assert (edits, term_idx) == min(
            (d for d in distances if d[0] <= allowed_edits(terms[d[1]])),
            default=(0, -1),
        )


def test_flags_misspelled_insults_but_not_quotations(spark, untrained):
    toxic_texts = [
        "You are an IDIOT.",
        "what an idi0t",
        "you imbecille",
        "go, dickhed",
        "fine " * 50_000 + "you moron",
    ]
    benign_texts = [
        'He said "you are an idiot" and left.',
        "The word moron is dated.",
        "“Idiot” is a novel.",
        "",
        None,
    ]
    rows = (
        score_toxicity(
            documents(spark, enumerate(toxic_texts + benign_texts)), untrained
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert all(0 < row.score < 1 for row in rows)
    assert (rows[1].n_misspelt, rows[5].n_mentions) == (1, 1)


def test_flags_obfuscated_terms_but_not_numbers_or_email_addresses(untrained):
    toxic_texts = [
        "what an idoit",
        "what an 1d10t",
        "such a mooooron",
        "such a m*ron",
        "go, b@stard",
        "stop!idiot",
    ]
    benign_texts = [
        "room 10107 and 455",
        "write to anna@example.org",
        "sooo good",
        "width*height",
        "日日日本",
        "aa",
        "a",
    ]
    scores, _, n_misspelt, _ = untrained.score(pa.array(toxic_texts + benign_texts))
    assert (scores >= 0.3).tolist() == [True] * len(toxic_texts) + [False] * len(
        benign_texts
    )
    assert n_misspelt[: len(toxic_texts)].tolist() == [1, 1, 1, 1, 1, 0]


def test_drop_toxic_preserves_null_and_duplicate_rows(spark, untrained):
    docs_df = documents(
        spark, [(None, "fine"), (1, None), (2, "same"), (2, "same"), (3, "you idiot")]
    )
    assert drop_toxic(docs_df, untrained).collect() == docs_df.collect()[:4]
    assert drop_toxic(documents(spark, []), untrained).collect() == []


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(1)
    duplicated_text = random_text(rng, 200)
    texts = [random_text(rng, 40) for _ in range(200)]
    texts += [
        f"{random_text(rng, 40)} {rng.choice(['snorkwhacker', 'gruxy' + random_text(rng, 1)])}"
        for _ in range(30)
    ]
    texts += [
        f"{duplicated_text} snorkwhacker {random_text(rng, 1)}" for _ in range(40)
    ]
    labels = [
        *[(doc_id, int(doc_id >= 200)) for doc_id in range(len(texts))],
        (None, 1),
        (0, None),
        (1, 0),
    ]
    model = fit_toxicity(
        documents(spark, [*enumerate(texts), (0, None)]),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )
    assert set(model.terms) - set(SEED_TERMS) == {"snorkwhacker", "grux*", "gruxy*"}


def test_held_out_f1_score_exceeds_threshold(spark, sample_scores):
    rows = sample_scores.join(
        read_corpus(spark, data_dir("sf0.01"), "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic * row.predicted for row in held_out_rows)
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in held_out_rows)
        > 0.85
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_scores
):
    docs_df, labels_df = (
        read_corpus(spark, data_dir("sf0.01"), table)
        for table in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    docs_df = docs_df.select("doc_id", "text").repartition(3)
    assert_same_rows(
        score_toxicity(docs_df, train_toxicity_model(docs_df, flipped_df)),
        sample_scores.drop("held_out", "predicted"),
    )
