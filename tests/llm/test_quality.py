import random
import re
from collections import Counter

from rentmark.llm.quality import apply_quality_rules
from rentmark.llm.queries import quality_rules
from tests.llm.corpora import write_corpus, documents, random_text, sample_texts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "x\r\nx\nx\n\x1c\n\x1c\n\x0b\n\x0b",
        "😀 é <b> " * 5,
    ]
    texts = [
        *edge_cases,
        random_text(random.Random(1), 100_000) + " again" * 9,
        *sample_texts(),
    ]
    rows = (
        quality_rules(spark, write_corpus(tmp_path, texts)).orderBy("doc_id").collect()
    )
    assert [row[1:7] for row in rows] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert sum(row.kept for row in rows) > 0.95 * sum(
        not row.base_failed for row in rows
    )


def test_removes_boilerplate_lines_only_when_repeated_within_host(spark, either_size):
    rng = random.Random(2)
    bodies = [random_text(rng, 30) for _ in range(8)]
    banner = random_text(rng, 25)
    rows = [
        *[
            (
                i,
                f"{banner.upper()}, page {i}!\n{bodies[i]}\n---\n\n{banner} page 77",
                None,
            )
            for i in range(3)
        ],
        (3, f"{banner} page 1\nlittle else\n---", None),
        *[
            (doc_id, f"{banner} page 1\n{bodies[doc_id]}", "other host")
            for doc_id in (4, 5)
        ],
        *[(doc_id, bodies[6], None) for doc_id in (6, 7, 8, 9)],
        (10, None, None),
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, *_ in rows
    )
    results_by_id = {row.doc_id: row for row in results}
    for doc_id, body_idx in ((0, 0), (2, 2), (None, 1)):
        row = results_by_id[doc_id]
        assert (row.removed_lines, row.n_removed_words, row.clean_text) == (
            [0, 4],
            54,
            f"{bodies[body_idx]}\n---\n",
        )
    assert (results_by_id[3].base_failed, results_by_id[3].depleted) == (False, True)
    assert [results_by_id[doc_id].clean_text for doc_id in range(4, 10)] == [
        text for _, text, _ in rows[4:10]
    ]
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {3, 10}


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
