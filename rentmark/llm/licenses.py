"""Detect license notices in documents, including reflowed, shortened or partly reworded ones.

Each text is streamed through a single suffix automaton of all templates, which gives the longest run of matching
template words ending at each word. Long runs that appear in the same order in the text and a template are chained, and
a chain that covers enough of its template is reported as a span. The scan needs no shuffle.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentmark.llm.license_templates import KEY_PHRASES, TEMPLATES
from rentmark.llm.suffix_automaton import SuffixAutomaton
from rentmark.llm.tables import text_or_empty
from rentmark.llm.texts import ALPHANUMERIC, Words, make_text_udf

_SCAN_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, start: bigint>>,
    spans array<struct<
        label: string, start: bigint, end: bigint, template_start: int, template_end: int, coverage: double
    >>
"""


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matching runs into a license match. A complete template match always qualifies."""

    min_run_words: int = 3
    # Maximum number of words skipped between two runs, in both the text and the template.
    max_gap_words: int = 20
    min_covered_words: int = 12
    min_coverage: float = 0.5


class _Chain(NamedTuple):
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _find_best_chains(runs: list[_Chain], max_gap: int) -> list[_Chain]:
    """Return the highest-coverage chain ending at each run. ``runs`` must be from one template and sorted by end."""
    chains: list[_Chain] = []
    for run in runs:
        best = run
        for prev in reversed(chains):
            if run.start - prev.end > max_gap:
                break
            gain = min(
                run.covered, run.end - prev.end, run.template_end - prev.template_end
            )
            can_extend = gain > 0 and run.template_start - prev.template_end <= max_gap
            if can_extend and prev.covered + gain > best.covered:
                best = prev._replace(
                    end=run.end,
                    template_end=run.template_end,
                    covered=prev.covered + gain,
                )
        chains.append(best)
    return chains


class _LicenseScanner:
    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        chaining: ChainingConfig,
    ):
        words = _words(
            pa.array([pattern for _, pattern in [*phrases, *templates]], pa.string())
        )
        if not words.counts.all():
            raise ValueError("every phrase and template needs at least one word")
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.labels = [label for label, _ in [*phrases, *templates]]
        self.sizes = words.counts.tolist()
        self.n_phrases = len(phrases)
        self.chaining = chaining
        self.vocabulary = words.distinct
        self.automaton = SuffixAutomaton(sequences)

        # Per state: the patterns (phrases or templates) that can end there, and the length of the shortest one.
        self.endings = defaultdict(list)
        self.shortest_ending = np.full(len(self.automaton), np.inf)
        for pattern_id, tokens in enumerate(sequences):
            states, _ = self.automaton.matching_statistics(
                tokens, [False] * len(tokens)
            )
            for state in self.automaton.extensions(int(states[-1])):
                self.endings[state].append(pattern_id)
                self.shortest_ending[state] = min(
                    self.shortest_ending[state], len(tokens)
                )

    def _runs(self, words: Words) -> Iterator[tuple[int, int, _Chain]]:
        """Yield (row, pattern id, run) for complete pattern matches and long maximal runs, ordered by end position."""
        tokens = words.places_in(self.vocabulary)
        in_vocab = np.flatnonzero(tokens >= 0)
        rows = words.rows[in_vocab]
        ends = in_vocab - words.bounds[rows] + 1
        restarts = (np.diff(in_vocab, prepend=-1) > 1) | (ends == 1)
        states, lengths = self.automaton.matching_statistics(
            tokens[in_vocab].tolist(), restarts.tolist()
        )
        is_long = (lengths >= self.chaining.min_run_words) & (
            np.diff(lengths, append=0) <= 0
        )
        is_candidate = is_long | (lengths >= self.shortest_ending[states])
        for row, end, state, length, is_long_run in np.column_stack(
            [rows, ends, states, lengths, is_long]
        )[is_candidate].tolist():
            for pattern_id in self.endings.get(state, ()):
                if (size := self.sizes[pattern_id]) <= length:
                    yield row, pattern_id, _Chain(end - size, end, 0, size, size)
            for pattern_id, template_end in (
                self.automaton.occurrences(state) if is_long_run else ()
            ):
                if pattern_id >= self.n_phrases and length < self.sizes[pattern_id]:
                    yield row, pattern_id, _Chain(
                        end - length, end, template_end - length, template_end, length
                    )

    def _spans(self, runs_by_template: dict[int, list[_Chain]]) -> list[tuple]:
        """Return one text's spans that meet the thresholds. On overlap, keep the longer, more complete match."""
        config = self.chaining
        candidates = []
        for pattern_id, runs in runs_by_template.items():
            for chain in _find_best_chains(runs, config.max_gap_words):
                coverage = chain.covered / self.sizes[pattern_id]
                if coverage == 1 or (
                    coverage >= config.min_coverage
                    and chain.covered >= config.min_covered_words
                ):
                    candidates.append(
                        (
                            -coverage * chain.covered,
                            chain,
                            self.labels[pattern_id],
                            coverage,
                        )
                    )
        selected: list[_Chain] = []
        spans = []
        for _, chain, label, coverage in sorted(candidates):
            index = bisect_left(selected, chain.end, key=lambda other: other.start)
            if index == 0 or selected[index - 1].end <= chain.start:
                selected.insert(index, chain)
                spans.insert(
                    index,
                    (
                        label,
                        chain.start,
                        chain.end,
                        chain.template_start,
                        chain.template_end,
                        coverage,
                    ),
                )
        return spans

    def scan(self, texts: pa.Array) -> tuple:
        words = _words(texts)
        phrases = [[] for _ in range(len(texts))]
        runs = [defaultdict(list) for _ in range(len(texts))]
        for row, pattern_id, run in self._runs(words):
            if pattern_id < self.n_phrases:
                phrases[row].append((self.labels[pattern_id], run.start))
            else:
                runs[row][pattern_id].append(run)
        return (
            words.counts,
            phrases,
            [self._spans(runs_by_template) for runs_by_template in runs],
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = KEY_PHRASES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, occurrences of ``phrases``, and ``spans`` that match templates.

    Texts are tokenized into alphanumeric words, with ASCII letters lowercased. Positions are zero-based word offsets
    with exclusive ends. ``coverage`` is the fraction of the template's words that matched. Ties between overlapping
    spans are broken by earliest position, then alphabetically by label.

    Rows are scanned independently, so duplicate rows and null ids are preserved. A null or empty text has no words
    and no matches.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(phrases, templates, chaining)
    )
    scan_udf = make_text_udf(lambda texts: scanner.value.scan(texts), _SCAN_SCHEMA)
    return docs.select("doc_id", scan_udf(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )
