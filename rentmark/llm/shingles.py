"""Compute word shingle sets and MinHash signatures for a batch of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmark.llm.texts import Words, sizes_to_offsets

_SEED = 20


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.window_hashes(shingle_size).view(np.int64)
    n_windows = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), n_windows.tolist()):
        sorted_hashes = np.sort(hashes[start : start + count])
        is_first_occurrence = np.ones(count, bool)
        is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        shingle_sets.append(sorted_hashes[is_first_occurrence])
    return shingle_sets


def compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], n_hashes: int
) -> np.ndarray:
    """Return a MinHash signature matrix with one row per set and ``n_hashes`` columns.

    The fraction of matching columns between two rows estimates their Jaccard similarity. Empty sets get all zeros.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32) | np.uint32(1)
    multipliers = np.random.PCG64(_SEED).random_raw(n_hashes).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((len(shingle_sets), n_hashes), np.int64)
    signatures[sizes > 0] = (
        np.column_stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
        )
        >> 1
    )
    return signatures
