"""Multi-index hashing (Norouzi et al., 2012) of b-bit MinHash signatures (Li and König, 2010).

A signature is split into chunks. If two signatures differ in fewer than ``n_chunks * (chunk_errors + 1)`` symbols, then
by the pigeonhole principle some chunk differs in at most ``chunk_errors``. Each chunk is therefore indexed once for
every way of masking out that many symbols, which guarantees that every such pair shares a bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each chunk is packed into 60 bits of a bigint.
_SYMBOL_BITS, _CHUNK_SYMBOLS = 12, 5
_SHIFTS = range(0, _SYMBOL_BITS * _CHUNK_SYMBOLS, _SYMBOL_BITS)
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1


def _drop_singleton_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop single-row buckets. The first and last bucket of each batch are kept because they may span batches."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        sizes = np.diff(
            np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])),
            append=len(buckets),
        )
        n_others = np.repeat(sizes - 1, sizes)
        keep_mask = n_others > 0
        keep_mask[[0, -1]] = True
        yield batch.append_column("n_others", pa.array(n_others)).filter(keep_mask)


@dataclass(frozen=True)
class HammingIndex:
    """Signature layout and bucketing scheme for finding pairs within a Hamming distance."""

    n_chunks: int = 16
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss: float = 1e-4
    ) -> "HammingIndex":
        """Return the index with the lowest ``chunk_errors`` whose :meth:`miss_probability` is at most ``max_miss``."""
        indexes = (cls(chunk_errors=errors) for errors in range(_CHUNK_SYMBOLS + 1))
        return next(
            index for index in indexes if index.miss_probability(similarity) <= max_miss
        )

    @property
    def n_symbols(self) -> int:
        """The number of MinHash values in a signature."""
        return self.n_chunks * _CHUNK_SYMBOLS

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which two signatures are guaranteed to share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that the signature distance exceeds :attr:`max_distance` at this Jaccard similarity."""
        n = self.n_symbols
        miss_distances = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in miss_distances
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each row of MinHash values into a row of chunks."""
        symbols = (min_hashes & _SYMBOL_MASK).reshape(-1, self.n_chunks, _CHUNK_SYMBOLS)
        return (symbols << np.array(_SHIFTS)).sum(axis=2)

    def symbols(self, signatures: np.ndarray) -> np.ndarray:
        """Unpack concatenated chunks into one row of symbols per signature."""
        return (
            (signatures.reshape(-1, 1) >> np.array(_SHIFTS) & _SYMBOL_MASK)
            .astype(np.uint16)
            .reshape(-1, self.n_symbols)
        )

    def are_close(self, left_col: str, right_col: str) -> Column:
        """Return a predicate that is true when two signature columns are within :attr:`max_distance`."""
        low_bits = sum((_SYMBOL_MASK >> 1) << shift for shift in _SHIFTS)
        top_bits = sum(_SYMBOL_MASK << shift for shift in _SHIFTS) - low_bits
        # Adding an all-ones mask to a symbol's low bits carries into its top bit unless the low bits are all zero.
        xor_exprs = [
            f"({left_col}[{chunk}] ^ {right_col}[{chunk}])"
            for chunk in range(self.n_chunks)
        ]
        counts = [
            f"bit_count(((({bits} & {low_bits}L) + {low_bits}L) | {bits}) & {top_bits}L)"
            for bits in xor_exprs
        ]
        return F.expr(" + ".join(counts)) <= self.max_distance

    def bucket_members(self, signatures: DataFrame) -> DataFrame:
        """Return ``bucket`` and ``doc_id`` for documents whose ``signature`` values share a bucket.

        Entries are range-partitioned and sorted, which splits a hot bucket into slices across many tasks. ``n_others``
        counts the other documents in the same slice.
        """
        shift_subsets = combinations(_SHIFTS, _CHUNK_SYMBOLS - self.chunk_errors)
        masks = F.array(
            *[
                F.lit(sum(_SYMBOL_MASK << shift for shift in subset)).cast("bigint")
                for subset in shift_subsets
            ]
        )
        chunks = signatures.select(
            "doc_id", F.posexplode("signature").alias("place", "chunk")
        )
        bucket = F.xxhash64("place", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
        entries = chunks.withColumn("mask", F.explode(masks)).select(
            bucket.alias("bucket"), "doc_id"
        )
        sorted_entries = entries.repartitionByRange(
            "bucket", "doc_id"
        ).sortWithinPartitions("bucket")
        return sorted_entries.mapInArrow(
            _drop_singleton_buckets, "bucket bigint, doc_id bigint, n_others bigint"
        )
