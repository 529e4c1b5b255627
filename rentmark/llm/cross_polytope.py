"""Cross-polytope LSH (Andoni et al., 2015): randomly rotate a vector and hash it to the nearest signed axis."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

# Use a fixed number of rotated coordinates so that the collision probability is independent of the input dimension.
_N_AXES = 64
N_VERTICES = 2 * _N_AXES
_SIGN_FLIPS = 3
_SIMULATED_PAIRS = 8000
SKETCH_BITS = 4 * _N_AXES


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform to each column in O(n log n). Length must be a power of two."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, -1)


def _iter_rotations(vectors: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Yield the leading coordinates of the vectors for each of an infinite series of pseudo-random rotations."""
    padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _N_AXES)
    padded = np.zeros((padded_dim, len(vectors)), np.float32)
    padded[: vectors.shape[1]] = vectors.T
    rng = np.random.default_rng(seed)
    while True:
        rotated = padded
        for signs in rng.choice(np.float32([-1, 1]), (_SIGN_FLIPS, padded_dim, 1)):
            rotated = hadamard_transform(rotated * signs)
        yield np.ascontiguousarray(rotated[:_N_AXES].T)


def _nearest_vertices(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` nearest signed axes for each vector, nearest first."""
    axes = (
        np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :k]
        if k > 1
        else np.abs(vectors).argmax(1)[:, None]
    )
    return (2 * axes + (np.take_along_axis(vectors, axes, axis=1) < 0)).astype(np.uint8)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """Multi-probe LSH index. In each table, a code is ``cell_hashes`` vertices identifying a *cell*, then the *probes*.

    The probes are the nearest vertices under one additional rotation. The first probe is the vector's own bucket within
    the cell, and the vector is compared with the members of every bucket it probes. Probes never cross cells, so each
    vector is shuffled once per table regardless of the number of probes.
    """

    n_tables: int
    cell_hashes: int = 1
    n_probes: int = 6
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, rows_per_cell: int, min_cosine: float, max_miss: float
    ) -> "CrossPolytopeIndex":
        """Size an index for ``rows_per_cell`` vectors per cell and a false negative rate of at most ``max_miss``."""
        cell_hashes = max(
            math.ceil(math.log(max(n_vectors / rows_per_cell, 1), N_VERTICES)), 1
        )
        index = cls(1, cell_hashes)
        left, noise = np.random.default_rng(index.seed).standard_normal(
            (2, cell_hashes + 1, _SIMULATED_PAIRS, _N_AXES)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * noise
        miss_rate = (np.sum(~index.meet(index._code(left), index._code(right))) + 1) / (
            _SIMULATED_PAIRS + 2
        )
        return cls(math.ceil(math.log(max_miss, miss_rate)), cell_hashes)

    @property
    def code_bytes(self) -> int:
        """The hash code length per table, in bytes."""
        return self.cell_hashes + self.n_probes

    def _code(self, rotations: np.ndarray | list[np.ndarray]) -> np.ndarray:
        *cell_rotations, bucket_rotation = rotations
        cell_vertices = [_nearest_vertices(rotated, 1) for rotated in cell_rotations]
        return np.hstack(
            [*cell_vertices, _nearest_vertices(bucket_rotation, self.n_probes)]
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to codes of shape ``(n_vectors, n_tables, code_bytes)``."""
        rotations = _iter_rotations(vectors, self.seed)
        table_codes = [
            self._code(list(islice(rotations, self.cell_hashes + 1)))
            for _ in range(self.n_tables)
        ]
        return np.stack(table_codes, axis=1)

    def probes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` probes the bucket of ``right``, for pairs of codes in the same table and cell."""
        return (left[:, self.cell_hashes :] == right[:, self.cell_hashes, None]).any(
            axis=1
        )

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of codes from the same table is a candidate pair in that table."""
        same_cell = (left[:, : self.cell_hashes] == right[:, : self.cell_hashes]).all(
            axis=1
        )
        return same_cell & (self.probes(left, right) | self.probes(right, left))


@dataclass(frozen=True)
class SignSketch:
    """SimHash sketch of rotated coordinate signs. Each bit differs between two vectors with probability angle / pi.

    Pairs whose sketches have a Hamming distance above ``max_flips`` are pruned before verification (Charikar, 2002).
    """

    max_flips: int
    seed: int = 1

    @classmethod
    def tuned(cls, min_cosine: float, max_miss: float) -> "SignSketch":
        """Return the strictest sketch whose false negative rate at ``min_cosine`` is at most ``max_miss``."""
        flip_prob = math.acos(min_cosine) / math.pi
        n = SKETCH_BITS
        distance_pmf = [
            math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
            for k in range(n + 1)
        ]
        return cls(
            next(k for k in range(n + 1) if sum(distance_pmf[k + 1 :]) <= max_miss)
        )

    @property
    def min_product(self) -> int:
        """The dot product of the :meth:`signs` of two sketches at Hamming distance ``max_flips``."""
        return SKETCH_BITS - 2 * self.max_flips

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute bit-packed sketches of unit vectors, with shape ``(n_vectors, n_bytes)``."""
        return np.packbits(
            np.hstack(
                list(
                    islice(_iter_rotations(vectors, self.seed), SKETCH_BITS // _N_AXES)
                )
            )
            < 0,
            axis=1,
        )

    @staticmethod
    def signs(sketches: np.ndarray) -> np.ndarray:
        """Unpack sketches into rows of 1 and -1."""
        return 1 - 2 * np.unpackbits(sketches, axis=1).astype(np.float32)
