"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996), where each gene is a
whole bin. A *packing* is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MUTATED_BINS = 4


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of ``capacity``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._shortest, self._fewest_bins = (
            self._lengths.min(initial=capacity),
            self._lower_bound(),
        )

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then uneven fills, which make a bin easier to eliminate."""
        fills = self._fills(packing)
        return len(fills), -float(np.square(fills / self._capacity).sum())

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the packing reaches the lower bound on the number of bins."""
        return bool(packing.max() < self._fewest_bins)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing plus, unless it is optimal, increasingly noisy variants."""
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        baseline = self._best_fit(empty_packing)
        if self.is_optimal(baseline):
            return [baseline]
        return [
            baseline,
            *(
                self._best_fit(empty_packing, disorder=0.05 * i)
                for i in range(1, count)
            ),
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return up to ``size`` packings, best first. Each generation adds one child and keeps the top ``size``."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            population = {cost: population[cost] for cost in sorted(population)[:size]}
            ranked = list(population.values())
            if self.is_optimal(ranked[0]):
                return ranked[:1]
            recipient, donor = (
                ranked[tournament.min()]
                for tournament in self._random.integers(len(ranked), size=(2, 2))
            )
            child = self._best_fit(
                self._trade_up(self._mutate(self._crossover(recipient, donor)))
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def _crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins into ``recipient``, removing recipient bins that share items with them."""
        fills = self._fills(donor)
        well_filled = np.flatnonzero(fills >= np.median(fills))
        num_bins = self._random.integers(
            1, min(_MAX_INJECTED_BINS, len(well_filled)), endpoint=True
        )
        is_injected = np.isin(
            donor, self._random.choice(well_filled, num_bins, replace=False)
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, weighted by free space."""
        slack = self._capacity - self._fills(packing)
        scores = np.where(
            _used_bin_mask(packing),
            slack / self._random.exponential(size=len(slack)),
            0,
        )
        sampled_bins = np.argsort(scores)[-_MUTATED_BINS:]
        return np.where(
            np.isin(packing, sampled_bins[scores[sampled_bins] > 0]), _UNPLACED, packing
        )

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with shorter placed ones where they fit, leaving fuller bins and easier items to place."""
        packing, slack = packing.copy(), self._capacity - self._fills(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        pending = sorted(zip(self._lengths[unplaced].tolist(), unplaced.tolist()))
        placed = np.flatnonzero(packing != _UNPLACED)
        pending_lens = np.sort(self._lengths[unplaced])
        lengths = self._lengths[placed]
        can_swap = pending_lens.searchsorted(
            lengths + slack[packing[placed]], "right"
        ) > pending_lens.searchsorted(lengths, "right")
        for item in self._random.permutation(placed[can_swap]).tolist():
            bin_id = packing[item]
            length = int(self._lengths[item])
            idx = bisect_left(pending, (length + slack[bin_id] + 1,)) - 1
            if idx >= 0 and pending[idx][0] > length:
                new_length, new_item = pending.pop(idx)
                packing[new_item], packing[item] = bin_id, _UNPLACED
                slack[bin_id] -= new_length - length
                insort(pending, (length, item))
        return packing

    def _best_fit(self, packing: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits. ``disorder`` adds noise to the order."""
        packing, fills = packing.copy(), self._fills(packing)
        open_ids = np.flatnonzero(
            _used_bin_mask(packing) & (fills + self._shortest <= self._capacity)
        )
        open_bins = sorted(
            zip((self._capacity - fills[open_ids]).tolist(), open_ids.tolist())
        )
        next_bin = len(fills)
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[
            np.argsort(
                -self._lengths[items] * self._random.normal(1, disorder, len(items)),
                kind="stable",
            )
        ]
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            idx = bisect_left(open_bins, (length,))
            if idx == len(open_bins):
                open_bins.append((self._capacity, next_bin))
                next_bin += 1
            slack, bin_id = open_bins.pop(idx)
            packing[item] = bin_id
            insort(open_bins, (slack - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _lower_bound(self) -> int:
        """Compute the Martello-Toth L2 bound: one bin per long item, plus bins for the overflow of short items."""
        lengths = np.sort(self._lengths)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        num_short = lengths.searchsorted(self._capacity // 2, "right")
        cutoffs = np.append(lengths[:num_short], 0)
        num_pairable = lengths.searchsorted(self._capacity - cutoffs, "right")
        overflow = (
            sums[num_pairable]
            - sums[lengths.searchsorted(cutoffs)]
            - (num_pairable - num_short) * self._capacity
        )
        return max(
            int(
                len(lengths) - num_short + max(-(-overflow.max() // self._capacity), 0)
            ),
            1,
        )


def _used_bin_mask(packing: np.ndarray) -> np.ndarray:
    """Return a mask of the bins that contain at least one item, including zero-length items."""
    return np.bincount(packing + 1)[1:] > 0
