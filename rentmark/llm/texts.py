"""Executor-side text processing: size-limited Arrow batches and vectorized word splitting."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes per byte of input text.
_SLICE_BYTES = 1 << 20
# Each batch has several off-heap copies: the Arrow vectors, the IPC message and the Python worker's copy.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match a regex character class, for use with :func:`byte_mask`."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(bytearray(data).translate(table), bool)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``slice_bytes`` of text each. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the operating system on exit.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain their peak memory.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def make_text_udf(
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps non-null text to a struct. ``batch_fn`` returns one column per schema field.

    Sets an Arrow batch byte limit suited to long texts, unless the session already has one. The setting is not
    restored afterwards because the UDF is evaluated lazily.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        with releasing_memory():
            return pa.concat_arrays(
                [
                    to_struct_array(batch_fn(texts[rows]))
                    for rows in iter_text_slices(texts, slice_bytes)
                ]
            )

    return process_batch


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` within each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``distinct[codes[i]]`` and starts at byte ``starts[i]`` of the buffer from :func:`to_utf8_buffer`.
    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build an instance from an array of words, their byte offsets and the byte offsets of the texts."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def split(
        cls, texts: pa.Array, word_class: bytes = NOT_SPACE, alone: bytes | None = None
    ) -> "Words":
        """Split texts into maximal runs of ``word_class`` bytes. Those also in ``alone`` become single-byte words."""
        data, offsets = to_utf8_buffer(texts)
        is_word_byte = byte_mask(data, word_class)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        if alone is not None:
            is_standalone = byte_mask(data, alone)
            is_boundary[:-1] |= is_standalone
            is_boundary[1:] |= is_standalone
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return cls.of(
            from_utf8_buffer(data[is_word_byte], sizes_to_offsets(ends - starts)),
            starts,
            offsets,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return (
            pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``window_size`` words starting at each word, truncated at the end of its text."""
        unique_words = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
        hashes = word_hashes.copy()
        for offset in range(1, window_size):
            prefix_hashes = hashes[:-offset]
            extended_hashes = (
                prefix_hashes ^ (prefix_hashes >> np.uint64(29))
            ) * _ODD_MULTIPLIER + word_hashes[offset:]
            np.copyto(
                prefix_hashes,
                extended_hashes,
                where=self.rows[offset:] == self.rows[:-offset],
            )
        return hashes
