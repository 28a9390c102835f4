"""Per-island search of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. Items are indexed in order of decreasing length.
"""

from bisect import bisect_left, insort
from itertools import count
from typing import NamedTuple

import numpy as np

POPULATION_SIZE = 6
# Maximum number of bins injected by a crossover or emptied by a mutation.
MAX_MOVED_BINS = 24
UNASSIGNED = -1


class Packing(NamedTuple):
    """An item-to-bin assignment, ranked by fewest bins, then by highest sum of squared loads.

    The sum rewards concentrating free space in a few bins, which makes it easier to eliminate one.
    """

    n_bins: int
    fill: int
    bin_of: np.ndarray

    def cost(self) -> tuple[int, int]:
        """Return the objective that the search minimises."""
        return self.n_bins, -self.fill


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng

    def found(self) -> list[Packing]:
        """Create the initial population, including best-fit decreasing so no result is worse."""
        unassigned = np.full(len(self.lengths), UNASSIGNED)
        seeds = [
            unassigned,
            *(self._with_full_bins(unassigned) for _ in range(POPULATION_SIZE // 2)),
        ]
        return [self.best_fit(seed) for seed in seeds]

    def evolve(self, population: list[Packing], n_children: int) -> list[Packing]:
        """Evolve for ``n_children`` steps or until optimal, and return the fittest, best first."""
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        population = _select_fittest(population)
        for _ in range(n_children):
            if population[0].n_bins == lower_bound:
                break
            i, j, donor_idx = self.random.integers(len(population), size=3)
            child = self.crossover(population[min(i, j)], population[donor_idx])
            population = _select_fittest([*population, child, self.mutate(child)])
        return population

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Create a child by injecting whole, well-filled donor bins into the recipient.

        A donor bin qualifies if one of its items is in a less full bin in the recipient. Recipient
        bins that overlap the injected bins are removed, and their remaining items are reinserted
        using best fit.
        """
        loads = self._loads(donor.bin_of)
        load_by_item = loads[donor.bin_of]
        is_better = load_by_item > self._loads(recipient.bin_of)[recipient.bin_of]
        candidates = np.unique(
            donor.bin_of[is_better & (load_by_item >= np.median(loads))]
        )
        selected = self.random.permutation(candidates)[
            : 1 + self.random.integers(MAX_MOVED_BINS)
        ]
        injected = np.isin(donor.bin_of, selected)
        bin_of = np.where(
            np.isin(recipient.bin_of, recipient.bin_of[injected]),
            UNASSIGNED,
            recipient.bin_of,
        )
        bin_of[injected] = recipient.n_bins + donor.bin_of[injected]
        return self.best_fit(bin_of)

    def mutate(self, packing: Packing) -> Packing:
        """Empty a random sample of bins, weighted by free space, and repack their items."""
        slack = self.capacity - self._loads(packing.bin_of)
        selected = np.argsort(self.random.exponential(size=len(slack)) / (slack + 1))[
            :MAX_MOVED_BINS
        ]
        bin_of = np.where(np.isin(packing.bin_of, selected), UNASSIGNED, packing.bin_of)
        return self.best_fit(self._with_full_bins(bin_of))

    def best_fit(self, bin_of: np.ndarray) -> Packing:
        """Place each unassigned item, longest first, in the bin with the tightest fit."""
        bin_of = bin_of.copy()
        slack = self.capacity - self._loads(bin_of)
        open_bins = np.flatnonzero((slack > 0) & (slack < self.capacity))
        by_slack = sorted(
            zip(slack[open_bins].tolist(), open_bins.tolist(), strict=True)
        )
        new_bins = count(len(slack))
        unassigned = np.flatnonzero(bin_of == UNASSIGNED)
        for item, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist(), strict=True
        ):
            i = bisect_left(by_slack, (length, 0))
            free, bin_id = (
                by_slack.pop(i)
                if i < len(by_slack)
                else (self.capacity, next(new_bins))
            )
            bin_of[item] = bin_id
            if free > length:
                insort(by_slack, (free - length, bin_id))
        loads = self._loads(bin_of)
        bin_numbers = np.cumsum(loads > 0)
        return Packing(
            int(bin_numbers[-1]), int(loads @ loads), bin_numbers[bin_of] - 1
        )

    def _with_full_bins(self, bin_of: np.ndarray) -> np.ndarray:
        """Open a bin per unassigned item, longest first, if one or two others fill it exactly."""
        bin_of = bin_of.copy()
        unassigned = np.flatnonzero(bin_of == UNASSIGNED)
        lengths = self.lengths[unassigned].tolist()
        items_by_length: dict[int, list[int]] = {}
        for item, length in zip(unassigned.tolist(), lengths, strict=True):
            items_by_length.setdefault(length, []).append(item)
        length_counts = np.bincount(lengths, minlength=self.capacity + 1)
        new_bins = count(bin_of.max() + 1)
        for length in lengths:
            if not length_counts[length]:
                continue
            length_counts[length] -= 1
            if complements := self._partners(length_counts, self.capacity - length):
                bin_id = next(new_bins)
                for item_length in (length, *complements):
                    bin_of[items_by_length[item_length].pop()] = bin_id
                for complement in complements:
                    length_counts[complement] -= 1
        return bin_of

    def _partners(self, length_counts: np.ndarray, slack: int) -> tuple[int, ...]:
        """Find an available length equal to ``slack``, or else a random pair that sums to it."""
        if length_counts[slack]:
            return (slack,)
        half = (slack + 1) // 2
        (candidates,) = (
            length_counts[:half] * length_counts[slack : slack - half : -1]
        ).nonzero()
        if not len(candidates):
            return ()
        shorter = int(candidates[int(self.random.random() * len(candidates))])
        return shorter, slack - shorter

    def _loads(self, bin_of: np.ndarray) -> np.ndarray:
        return np.bincount(bin_of + 1, self.lengths)[1:].astype(np.int64)


def _select_fittest(packings: list[Packing]) -> list[Packing]:
    """Return the lowest-cost packings, deduplicated by cost to keep the population diverse."""
    by_cost = {packing.cost(): packing for packing in packings}
    return [by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]]
