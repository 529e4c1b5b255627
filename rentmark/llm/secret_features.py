"""Feature extraction for the secret tagger: token shape, neighboring words and file type."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmark.llm.texts import (
    CHARACTER_START,
    Words,
    byte_class,
    byte_mask,
    segment_sums,
    to_utf8_buffer,
)

# Keywords that precede a credential, form its prefix, or precede a non-secret identifier.
_SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential authorization bearer".split()
_OTHER_KEYWORDS = (
    "ghp glpat sk live xoxb hf api is export commit id sha version http https".split()
)
_VOCABULARY = pa.array(
    [*_SECRET_KEYWORDS, *_OTHER_KEYWORDS, *string.punctuation], pa.large_string()
)

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_CHARACTER_CLASSES = [
    byte_class(pattern)
    for pattern in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]", rb"[^0-9a-f]")
]
_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX = (
    1 << bit for bit in range(len(_CHARACTER_CLASSES))
)
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 32)
_TRANSITION_BIN_EDGES = (1, 2, 3, 5, 9)
_KEYWORD_WINDOW = 5
_NOTHING, _SIGN, _WORD, _NUMBER, _MIXED, _RANDOM = range(6)
_N_SHAPES = 6

# Number of feature indices reserved for each feature template.
_TEMPLATE_SIZE = 512
N_FEATURES = 16 * _TEMPLATE_SIZE


def _extract_spelling_features(unique_tokens: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each unique token's character class bitmask, byte length, class transition count and coarse shape."""
    data, offsets = to_utf8_buffer(unique_tokens)
    n_bytes = np.diff(offsets)
    byte_classes = sum(
        byte_mask(data, table).view(np.uint8) << bit
        for bit, table in enumerate(_CHARACTER_CLASSES)
    )
    classes = np.bitwise_or.reduceat(byte_classes, offsets[:-1]).astype(np.int16)
    is_transition = np.diff(byte_classes & (_LOWER | _UPPER | _DIGIT), prepend=0) != 0
    is_transition[offsets[:-1]] = False
    has_non_ascii = classes & _FOREIGN > 0
    n_transitions = np.where(has_non_ascii, 0, segment_sums(is_transition, offsets))
    alnum_classes = classes & ~_NOT_HEX
    is_random = (n_transitions >= 3) & (n_bytes >= 12)
    is_mixed = (n_transitions > 1) | (classes & _DIGIT > 0)
    shape = np.select(
        [alnum_classes == 0, alnum_classes == _DIGIT, is_random, is_mixed],
        [_SIGN, _NUMBER, _RANDOM, _MIXED],
        _WORD,
    )
    return classes, n_bytes, n_transitions, shape.astype(np.int16)


class Tokens:
    """Texts tokenized into alphanumeric runs and single punctuation marks. Each line forms one sequence."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts, alone=_PUNCTUATION)
        self._data, self._text_bounds = to_utf8_buffer(texts)
        self._classes, self._n_bytes, self._n_switches, self._shapes = (
            _extract_spelling_features(words.distinct)
        )
        self.ends = words.starts + self._n_bytes[words.codes]
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(self._data == ord("\n"))
        )
        self.line_lengths = np.diff(np.union1d(line_starts, words.bounds))
        self.lines = np.repeat(
            np.arange(len(self.line_lengths), dtype=np.int32), self.line_lengths
        )

    def code_points(self, byte_offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets relative to the start of each text."""
        continuation_offsets = np.flatnonzero(~byte_mask(self._data, CHARACTER_START))
        starts = self._text_bounds[rows]
        return (
            byte_offsets
            - starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, starts)
            )
        )

    def beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return each token's lead (positive ``offset``) or lag (negative) value within its line, defaulting to 0."""
        earlier = slice(None, -abs(offset))
        later = slice(abs(offset), None)
        target, source = (earlier, later) if offset > 0 else (later, earlier)
        result = np.zeros_like(values)
        result[target] = values[source] * (self.lines[target] == self.lines[source])
        return result

    def _file_kinds(self, shape: np.ndarray) -> np.ndarray:
        """Encode the file type (prose, markup or code, by punctuation ratio) and whether identifiers are common."""
        offsets = self.words.bounds
        counts = self.words.counts
        punct_ratio, mixed_ratio = (
            segment_sums(mask, offsets) / counts.clip(1)
            for mask in (shape == _SIGN, shape >= _MIXED)
        )
        return np.repeat(
            (2 * np.digitize(punct_ratio, (0.3, 0.45)) + (mixed_ratio > 0.15)).astype(
                np.int16
            ),
            counts,
        )

    def _templates(self) -> Iterator[np.ndarray]:
        words = self.words
        shape = self._shapes[words.codes]
        vocab_indices = (
            pc.index_in(pc.ascii_lower(words.distinct), _VOCABULARY)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = (vocab_indices + 1).astype(np.int16)[words.codes]
        adjacent_left = self.beside(self.ends + 1, -1) == words.starts + 1
        adjacent_right = self.beside(adjacent_left, 1)
        is_secret_keyword = (word_ids > 0) & (word_ids <= len(_SECRET_KEYWORDS))
        follows_keyword = np.any(
            [
                self.beside(is_secret_keyword, -lag)
                for lag in range(1, _KEYWORD_WINDOW + 1)
            ],
            axis=0,
        )
        yield (32 * np.digitize(self._n_bytes, _LENGTH_BIN_EDGES) + self._classes)[
            words.codes
        ]
        yield (
            32 * np.digitize(self._n_switches, _TRANSITION_BIN_EDGES) + self._classes
        )[words.codes]
        yield (2 * word_ids + adjacent_left) * 2 + adjacent_right
        yield _N_SHAPES * self.beside(word_ids, -1) + shape
        for offset in (-4, -3, -2, 1):
            yield self.beside(word_ids, offset)
        for direction, adjacent in ((-1, adjacent_left), (1, adjacent_right)):
            shape_bigram = _N_SHAPES * self.beside(shape, direction) + self.beside(
                shape, 2 * direction
            )
            yield (2 * shape_bigram + adjacent) * 2 + self.beside(adjacent, direction)
            yield 2 * (_N_SHAPES * shape_bigram + shape) + (
                adjacent & self.beside(adjacent, direction)
            )
        yield 2 * shape + follows_keyword
        yield 2 * self.beside(word_ids, -1) + follows_keyword
        yield _N_SHAPES * self._file_kinds(shape) + shape

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature indices for each template."""
        return (
            values + template * _TEMPLATE_SIZE
            for template, values in enumerate(self._templates())
        )
