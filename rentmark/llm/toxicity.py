"""Score documents for abusive language.

Words are fuzzy-matched against a lexicon to catch misspellings and obfuscation. Each match is weighted by its context
window, which indicates whether it is quoted, discussed or directed at the reader. A logistic function converts a
document's weighted matches into its score. Scoring needs no shuffle. :mod:`rentmark.llm.toxicity_training` learns the
lexicon and the weights from labels.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rentmark.llm.fuzzy_lexicon import FuzzyLexicon
from rentmark.llm.tables import text_or_empty
from rentmark.llm.texts import (
    Words,
    sizes_to_offsets,
    byte_class,
    from_utf8_buffer,
    make_text_udf,
    to_utf8_buffer,
)

TOXICITY_THRESHOLD = 0.3

# Context cues: words indicating that a nearby term is reported or discussed, or that it is directed at the reader.
_REPORTED_SPEECH_WORDS = "said says called calling wrote quoted quote word term insult slur means sagte nannte dijo llamó".split()
_SECOND_PERSON_WORDS = "you your yourself ur dich bist toi eres".split()
_CUES = pa.array(
    ['"', *_REPORTED_SPEECH_WORDS, *_SECOND_PERSON_WORDS], pa.large_string()
)
# The last weight applies to words that are not cues.
_CUE_WEIGHTS = np.array(
    [0, *[-1.5] * len(_REPORTED_SPEECH_WORDS), *[0.4] * len(_SECOND_PERSON_WORDS), 0]
)
_QUOTED_WEIGHT, _MAX_CONTEXT = -2.0, 0.4
_WINDOW_WORDS, _MAX_QUOTATION_WORDS = 5, 40
_MAX_WEIGHT = 0.999
_QUOTATION_MARK = byte_class(rb'"')
_WORD_BYTES = byte_class(rb'[0-9a-z"\x80-\xFF]')
# Obfuscations used to evade filters: a symbol in place of a letter, and leetspeak digits.
_MASKED_WORD_PATTERN = r"\b([a-z]+)[*@$!#]([a-z]+)\b"
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")


class LexiconMatches(NamedTuple):
    """Lexicon matches in a batch of texts. ``context`` is below 1 for a mention and above 1 for a direct attack."""

    rows: np.ndarray
    spellings: pa.Array
    terms: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words and quotation marks.

    A symbol between letters may separate two words or mask a letter. Both variants are emitted, the latter with the
    symbol replaced by a 9.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    texts = pc.replace_substring_regex(texts, _MASKED_WORD_PATTERN, r"\0 \19\2")
    return Words.split(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "),
        _WORD_BYTES,
        _QUOTATION_MARK,
    )


def _score_context(words: Words, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    cue_indices = words.places_in(_CUES)
    start = words.bounds[rows]
    end = words.bounds[rows + 1]
    quote_positions = np.append(np.flatnonzero(cue_indices == 0), len(cue_indices))
    n_quotes_before = np.searchsorted(quote_positions, positions)
    is_quote_open = (n_quotes_before - np.searchsorted(quote_positions, start)) % 2 == 1
    closes_within_limit = quote_positions[n_quotes_before] < np.minimum(
        end, quote_positions[n_quotes_before - 1] + _MAX_QUOTATION_WORDS
    )
    score = _QUOTED_WEIGHT * (is_quote_open & closes_within_limit)
    for distance in range(1, _WINDOW_WORDS + 1):
        for neighbors in (positions - distance, positions + distance):
            score += (
                _CUE_WEIGHTS[cue_indices.take(neighbors, mode="clip")]
                * ((neighbors >= start) & (neighbors < end))
                / distance**0.5
            )
    return np.exp(np.minimum(score, _MAX_CONTEXT))


def _deobfuscate_words(words: pa.Array) -> pa.Array:
    """Replace leetspeak digits with letters and collapse runs of three or more identical ASCII characters to one."""
    data, offsets = to_utf8_buffer(words)
    data = np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 0x80)
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[:-1]
    return from_utf8_buffer(data[keep_mask], sizes_to_offsets(keep_mask)[offsets])


def _match_nearest_terms(
    words: pa.Array, lexicon: FuzzyLexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Match like :meth:`FuzzyLexicon.match`, counting obfuscation as one edit. Plain numbers don't count as obfuscated."""
    terms, edits = lexicon.match(words)
    normalized = _deobfuscate_words(words)
    maybe_obfuscated = pc.and_(
        pc.not_equal(normalized, words), pc.invert(pc.ascii_is_decimal(words))
    )
    candidates = np.flatnonzero(
        maybe_obfuscated.to_numpy(zero_copy_only=False) & ((terms < 0) | (edits > 1))
    )
    candidate_terms, candidate_edits = lexicon.match(normalized.take(candidates))
    is_exact_match = (candidate_terms >= 0) & (candidate_edits == 0)
    terms[candidates[is_exact_match]], edits[candidates[is_exact_match]] = (
        candidate_terms[is_exact_match],
        1,
    )
    return terms, edits


def find_matches(words: Words, lexicon: FuzzyLexicon) -> LexiconMatches:
    """Find the words that match the lexicon and score the context window of each match."""
    terms, edits = _match_nearest_terms(words.distinct, lexicon)
    positions = np.flatnonzero((terms >= 0)[words.codes])
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    codes = words.codes[positions]
    return LexiconMatches(
        rows,
        words.distinct.take(codes),
        terms[codes],
        edits[codes],
        _score_context(words, positions, rows),
    )


def evidence(
    n_words: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are the intercept, the probability that at least one match is abusive, the maximum match hazard, and
    the log-scaled sum and density of the match weights.
    """
    weights = np.minimum(weights, _MAX_WEIGHT)
    hazards = -np.log1p(-weights)
    max_hazard = np.zeros(len(n_words))
    np.maximum.at(max_hazard, rows, hazards)
    total_hazard, total_weight = (
        np.bincount(rows, counts * values, len(n_words))
        for values in (hazards, weights)
    )
    per_hundred_words = 100 * total_weight / (n_words + 20)
    log_features = np.log1p([total_weight, per_hundred_words])
    return np.column_stack(
        [np.ones(len(n_words)), -np.expm1(-total_hazard), max_hazard, *log_features]
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    ``strengths[term, edits]`` is the probability that a match at that edit distance is abusive. Spellings in the
    ``harmless`` allowlist are ignored.
    """

    terms: tuple[str, ...]
    strengths: np.ndarray
    harmless: pa.Array
    coefficients: np.ndarray

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's score and its counts of matches, misspelt matches and mentions."""
        words = tokenize_words(texts)
        matches = find_matches(words, self._lexicon)
        is_counted = ~pc.is_in(matches.spellings, self.harmless).to_numpy(
            zero_copy_only=False
        )
        weights = (
            self.strengths[matches.terms, matches.edits] * matches.context * is_counted
        )
        masks = (
            is_counted,
            is_counted & (matches.edits > 0),
            is_counted & (matches.context < 0.5),
        )
        return (
            logistic(
                (evidence(words.counts, matches.rows, weights) * self.coefficients).sum(
                    axis=1
                )
            ),
            *[np.bincount(matches.rows[mask], minlength=len(texts)) for mask in masks],
        )


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, n_matches bigint, n_misspelt bigint, n_mentions bigint"
    return make_text_udf(lambda texts: model_broadcast.value.score(texts), schema)(
        text_or_empty()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_matches``, ``n_misspelt`` and ``n_mentions`` for each document.

    The score depends only on the text, so identical texts get the same score. Rows are scored independently, so
    duplicate rows and null ids are preserved. A null or empty text scores the same as any text without a match.
    """
    return docs.select(
        "doc_id", _build_score_column(docs, model).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    return docs.filter(_build_score_column(docs, model)["score"] < threshold)
