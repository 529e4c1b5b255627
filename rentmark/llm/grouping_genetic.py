"""Per-island logic of an island-model grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to its bin. Genes are whole bins rather than individual item assignments.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count: the total must fit, and no two items over half capacity share a bin."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


class Island:
    """A population of candidate packings for the same items, ranked by cost."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.size = size
        self.random = rng
        self._fewest_bins = bin_count_lower_bound(lengths, capacity)
        self._by_cost: dict[tuple[int, float], np.ndarray] = {}

    @property
    def population(self) -> list[tuple[tuple[int, float], np.ndarray]]:
        """The (cost, packing) pairs, best first: by fewest bins, then by highest sum of squared bin loads."""
        return [(cost, self._by_cost[cost]) for cost in sorted(self._by_cost)]

    @property
    def is_solved(self) -> bool:
        """Whether the best packing is provably optimal."""
        return any(n_bins == self._fewest_bins for n_bins, _ in self._by_cost)

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless one of equal cost exists, evicting the worst if the population exceeds ``size``."""
        loads = np.bincount(packing, self.lengths)
        self._by_cost.setdefault((len(loads), -float(loads @ loads)), packing)
        if len(self._by_cost) > self.size:
            del self._by_cost[max(self._by_cost)]

    def best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Pack the unassigned items by best-fit decreasing. ``disorder`` scales the random noise in the sort order."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        is_assigned = packing != _UNASSIGNED
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )
        packing = packing.copy()
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[packing[is_assigned]]
        free_space = self.capacity - loads[loads > 0]
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * (1 + disorder * self.random.random(len(unassigned))),
                kind="stable",
            )
        ]

        usable = np.flatnonzero(
            free_space >= self.lengths[unassigned].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[unassigned].tolist():
            position = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[unassigned] = assignments
        return packing

    def crossover(self, donor: np.ndarray, receiver: np.ndarray) -> np.ndarray:
        """Inject some well-filled donor bins, remove the receiver bins that share items with them, and repack.

        As a mutation, a few of the receiver's emptiest bins are also removed.
        """
        donor_loads = np.bincount(donor, self.lengths)
        receiver_loads = np.bincount(receiver, self.lengths)
        well_filled = np.flatnonzero(donor_loads >= donor_loads.mean())
        n_genes = int(self.random.integers(1, max(len(well_filled) // 16, 2) + 1))
        is_injected = np.isin(donor, self.random.choice(well_filled, n_genes))
        removal_scores = (self.capacity - receiver_loads) * self.random.random(
            len(receiver_loads)
        )
        removed_bins = np.concatenate(
            [receiver[is_injected], np.argsort(-removal_scores)[: n_genes + 1]]
        )
        child = np.where(np.isin(receiver, removed_bins), _UNASSIGNED, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self.best_fit(child, disorder=self.random.random() ** 2)

    def found(self) -> None:
        """Seed the population with best-fit decreasing, so no result is worse than it, and with randomized variants."""
        for i in range(self.size):
            if not self.is_solved:
                self.admit(
                    self.best_fit(
                        np.full(len(self.lengths), _UNASSIGNED), disorder=i / self.size
                    )
                )

    def evolve(self, n_children: int) -> None:
        """Generate one child at a time, selecting the receiver by tournament and the donor uniformly at random."""
        for _ in range(n_children):
            if self.is_solved:
                return
            packings = [packing for _, packing in self.population]
            donor_rank, *tournament_ranks = self.random.integers(len(packings), size=4)
            self.admit(
                self.crossover(packings[donor_rank], packings[min(tournament_ranks)])
            )
