"""Tokenize by pre-token: split text at boundaries no token can span, then encode each distinct segment only once."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentmark.llm.texts import (
    Words,
    sizes_to_offsets,
    byte_class,
    byte_mask,
    iter_text_slices,
    from_utf8_buffer,
    make_text_udf,
    to_utf8_buffer,
)

_SPACE = byte_class(rb"[\x20\x09-\x0D]")
_VISIBLE = byte_class(rb"[\x21-\x7E\x80-\xFF]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_HINT = byte_class(rb"[\xC2\x80\x81\x9A]")
_LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z]")
_PUNCTUATION = byte_class(rb'[.,;:!?()"/=]')
# SentencePiece encodes a space as this marker, and treats the marker in input text as a space.
_SPACE_MARKER = "▁"
_SPACE_LAST_BYTE = byte_class(rb"[\x20\x81]")
_BYTES_PER_CALL = 1 << 14
_CACHE_BYTES = 24 * 1024 * 1024
_PROBE_TEXT = "It's 3.14,  isn't it?\n\n\tCafé  au lait: f(x)=\"y/z\" \r\n"


def _split_into_words(
    data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
) -> Words:
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_utf8_buffer(data, word_offsets), word_offsets[:-1], text_offsets
    )


def pre_tokens(texts: pa.Array) -> Words:
    """Split texts losslessly before each whitespace run and between an alphanumeric character and punctuation.

    In prose, the segments match the tokenizer's own pre-tokens. In other text, a segment may contain several, which
    the tokenizer then splits itself.
    """
    data, offsets = to_utf8_buffer(texts)
    is_visible = byte_mask(data, _VISIBLE)
    is_visible[1:] &= ~(byte_mask(data, _WIDE_SPACE_HINT)[:-1] & (data[1:] >= 0x80))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & byte_mask(data, _SPACE)[1:]
    is_boundary[1:-1] |= (
        byte_mask(data, _LETTER_OR_DIGIT)[:-1] & byte_mask(data, _PUNCTUATION)[1:]
    )
    return _split_into_words(data, offsets, is_boundary)


def spaced_words(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text, as SentencePiece does, and split before each run of spaces."""
    data, offsets = to_utf8_buffer(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + sizes_to_offsets(is_non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~byte_mask(data, _SPACE_LAST_BYTE)[:-1] & (data[1:] == ord(" "))
    return _split_into_words(data, offsets, is_boundary)


class Encoder(ABC):
    """Tokenizer wrapper with a size-limited cache. Does not add special tokens, truncate or pad.

    ``cut`` splits texts into pre-tokens. It is a plain function, so a task can use it without loading the vocabulary.
    """

    cut: Callable[[pa.Array], Words]

    def __init__(self):
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def encode_each(self, segments: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""

    @abstractmethod
    def encode_whole(self, text: str) -> list[int]:
        """Return the token ids of a full text, encoded directly by the underlying library."""

    def respects_cuts(self) -> bool:
        """Check that per-pre-token and full-text encoding give the same ids for a probe text of edge cases."""
        return self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == self.encode_whole(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = self.cut(texts)
        ids = self._cached(words.distinct).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _cached(self, segments: pa.Array) -> pa.Array:
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[hit_indices]] = hit_indices
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        cached_segments = pa.concat_arrays([self._known, misses])
        cached_ids = pa.concat_arrays([self._known_ids, self.encode_each(misses)])
        # Frequent pre-tokens are cached early, so evict the newer half when the cache is full.
        n_retained = (
            len(cached_segments)
            if cached_segments.nbytes + cached_ids.nbytes <= _CACHE_BYTES
            else len(self._known) // 2
        )
        self._known, self._known_ids = (
            cached_segments[:n_retained],
            cached_ids[:n_retained],
        )
        return cached_ids.take(cache_indices)


class JsonEncoder(Encoder):
    """Encoder built from the contents of a ``tokenizers`` JSON file."""

    cut = staticmethod(pre_tokens)

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_each(self, segments: pa.Array) -> pa.Array:
        ids, sizes = [], []
        for row_slice in iter_text_slices(segments, _BYTES_PER_CALL):
            batch = segments[row_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
        )

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceEncoder(Encoder):
    """Encoder built from a serialized SentencePiece model that prepends a space and preserves repeated spaces."""

    cut = staticmethod(spaced_words)

    def __init__(self, definition: bytes):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=definition)

    def encode_each(self, segments: pa.Array) -> pa.Array:
        # SentencePiece restores the stripped leading space, unless the rest of the segment is empty.
        space_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        id_batches = []
        for row_slice in iter_text_slices(segments):
            encoded = self._model.encode(
                [segment[1:] for segment in segments[row_slice].to_pylist()],
                num_threads=1,
            )
            id_batches.append(
                pa.array([ids or space_ids for ids in encoded], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_batches)

    def encode_whole(self, text: str) -> list[int]:
        return self._model.encode(text)

    def respects_cuts(self) -> bool:
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        return (
            all(_SPACE_MARKER not in piece.lstrip(_SPACE_MARKER) for piece in pieces)
            and super().respects_cuts()
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str | bytes) -> Encoder:
    """Return the encoder for a :func:`read_definition` result, cached per process for reuse by a worker's later tasks."""
    return (
        SentencePieceEncoder(definition)
        if isinstance(definition, bytes)
        else JsonEncoder(definition)
    )


def read_definition(path: str) -> str | bytes:
    """Read a SentencePiece ``.model`` file as bytes, or a ``tokenizers`` JSON file as text."""
    file = Path(path)
    return (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file to the executors. Refuses one whose tokens depend on text beyond their pre-token.

    A worker tries it out, as workers need the vocabulary anyway. This process would never get that memory back.
    """
    tokenizer = spark.sparkContext.broadcast(read_definition(path))
    validation_udf = make_text_udf(
        lambda texts: [[encoder_for(tokenizer.value).respects_cuts()] * len(texts)],
        "passed boolean",
    )
    if (
        not spark.range(1, numPartitions=1)
        .select(validation_udf(F.lit(""))["passed"])
        .first()[0]
    ):
        raise ValueError(
            f"the tokens of {path} depend on text beyond white space or punctuation"
        )
    return tokenizer
