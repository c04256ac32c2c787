"""One island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. Fitness favors fewer bins, then more uneven loads, because a packing whose free space is
concentrated in a few bins is closer to eliminating one.
"""

import math
import random
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

# Approximate fraction and minimum number of bins in which a child differs from its host parent.
CHANGED_SHARE, MIN_CHANGED_BINS = 1 / 128, 8
# Stop after this many consecutive generations without a reduction in the bin count.
EARLY_STOPPING_PATIENCE = 24

# The bin ID of each item. Bin IDs are contiguous and start at 0.
Packing = np.ndarray
_DISPLACED = -1


class Island:
    """Evolves packings for items with the given positive ``sizes``. Results are deterministic for a given ``seed``."""

    def __init__(self, sizes: Sequence[int], capacity: int, seed: str):
        self.sizes = np.asarray(sizes, np.int64)
        self.capacity = capacity
        self.random = random.Random(seed)
        self.fewest_bins = max(
            math.ceil(self.sizes.sum() / capacity),
            int((2 * self.sizes > capacity).sum()),
        )
        self.n_changed = max(MIN_CHANGED_BINS, round(CHANGED_SHARE * self.fewest_bins))

    def cost(self, packing: Packing) -> tuple[int, float]:
        loads = self._loads(packing)
        return len(loads), -float(loads @ loads)

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population: one best-fit decreasing packing, with the rest built bin by bin.

        This guarantees that the final result is never worse than best-fit decreasing.
        """
        unassigned = np.full(len(self.sizes), _DISPLACED)
        slacks = (
            self.random.randint(0, self.capacity // 256) for _ in range(count - 1)
        )
        return [
            self.best_fit(unassigned),
            *(self._filled(unassigned, slack) for slack in slacks),
        ]

    def evolve(
        self, packings: Iterable[Packing], size: int, generations: int
    ) -> list[Packing]:
        """Evolve for up to ``generations`` generations and return the ``size`` fittest packings, best first.

        Each generation produces one child, which may replace the worst packing. Stops early when the bin count
        reaches its lower bound or stops improving.
        """
        population, bin_counts = {
            self.cost(packing): packing for packing in packings
        }, []
        for _ in range(generations):
            fittest = sorted(population)[:size]
            bin_counts.append(fittest[0][0])
            if (
                bin_counts[-1] == self.fewest_bins
                or bin_counts.count(bin_counts[-1]) > EARLY_STOPPING_PATIENCE
            ):
                break
            population = {cost: population[cost] for cost in fittest}
            host = min(self.random.choices(fittest, k=2))
            donor = self.random.choice(
                [cost for cost in fittest if cost != host] or fittest
            )
            child = self.mutate(self.crossover(population[host], population[donor]))
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:size]]

    def crossover(self, host: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins, remove the host bins that share their items, and repack displaced items."""
        # Rank donor bins by how much fuller they are than the host bin containing the same item.
        load_gain = self._loads(donor)[donor] - self._loads(host)[host]
        candidate_items = np.argsort(-load_gain, kind="stable")[
            : 8 * self.n_changed
        ].tolist()
        selected_items = self.random.choices(
            candidate_items, k=self.random.randint(1, self.n_changed // 2)
        )
        is_injected = np.isin(donor, donor[selected_items])
        child = np.where(np.isin(host, host[is_injected]), _DISPLACED, host)
        child[is_injected] = donor[is_injected] + host.max() + 1
        return self.best_fit(child)

    def mutate(self, packing: Packing) -> Packing:
        """Repack some of the emptiest bins and as many random ones, keeping the result only if its cost is lower.

        New bins are opened in random order, because largest-first would leave the same items poorly packed.
        """
        bins_by_load = np.argsort(self._loads(packing), kind="stable").tolist()
        emptiest = self.random.choices(
            bins_by_load[: 4 * self.n_changed], k=self.n_changed
        )
        repack_mask = np.isin(
            packing,
            [
                bins_by_load[0],
                *emptiest,
                *self.random.choices(bins_by_load, k=self.n_changed),
            ],
        )
        openers = self.sizes[repack_mask].tolist()
        self.random.shuffle(openers)
        mutant = self._filled(
            np.where(repack_mask, _DISPLACED, packing), slack=0, openers=openers
        )
        return min(packing, mutant, key=self.cost)

    def best_fit(self, partial_packing: Packing) -> Packing:
        """Assign each displaced item, largest first, to the fullest bin that has room for it."""
        packing = _renumber_bins(partial_packing)
        free_space = self.capacity - self._loads(packing)
        n_bins = len(free_space)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        displaced = np.flatnonzero(packing == _DISPLACED)
        for size, item in sorted(
            zip(self.sizes[displaced].tolist(), displaced.tolist()), reverse=True
        ):
            index = bisect_left(open_bins, (size, 0))
            remaining_capacity, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            packing[item] = bin_id
            if remaining_capacity > size:
                insort(open_bins, (remaining_capacity - size, bin_id))
        return packing

    def _filled(
        self, partial_packing: Packing, slack: int, openers: Iterable[int] = ()
    ) -> Packing:
        """Pack displaced items into new bins, filling each to within ``slack`` when one or two items can do so.

        Each bin starts with the next available size in ``openers``, falling back to the largest unpacked item.
        """
        packing = _renumber_bins(partial_packing)
        displaced = np.flatnonzero(packing == _DISPLACED)
        unpacked = _UnpackedItemIndex(
            displaced.tolist(), self.sizes[displaced].tolist(), self.capacity
        )
        bin_id, openers = int(packing.max()), (
            size for size in openers if unpacked.items[size]
        )
        while unpacked.present:
            bin_id = bin_id + 1
            remaining_capacity = self.capacity
            size = next(openers, 0) or unpacked.largest(remaining_capacity)
            while size:
                packing[unpacked.take(size)] = bin_id
                remaining_capacity -= size
                size = unpacked.next_for(remaining_capacity, slack)
        return packing

    def _loads(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)


def _renumber_bins(partial_packing: Packing) -> Packing:
    is_used = np.bincount(partial_packing + 1) > 0
    is_used[0] = True
    return (np.cumsum(is_used) - 2)[partial_packing + 1]


class _UnpackedItemIndex:
    """Indexes unpacked items by size. A bitmask of the sizes and its reverse allow fast lookup of pairs by sum."""

    def __init__(self, items: list[int], sizes: list[int], capacity: int):
        self.capacity = capacity
        self.items = defaultdict(list)
        for item, size in zip(items, sizes):
            self.items[size].append(item)
        self.present = sum(1 << size for size in self.items)
        self.mirrored = sum(1 << capacity - size for size in self.items)

    def take(self, size: int) -> int:
        bucket = self.items[size]
        if len(bucket) == 1:
            self.present ^= 1 << size
            self.mirrored ^= 1 << self.capacity - size
        return bucket.pop()

    def largest(self, remaining_capacity: int) -> int:
        """Return the largest available size that fits, or 0 if none does."""
        return (self.present & (2 << remaining_capacity) - 1 | 1).bit_length() - 1

    def next_for(self, remaining_capacity: int, slack: int) -> int:
        """Return the next size to pack: one that fills the bin to within ``slack``, or one of the best-fitting pair.

        Prefers the most balanced pair, which saves small items for bins that cannot be filled otherwise.
        Falls back to the largest size that fits if no pair improves on it.
        """
        best_single = self.largest(remaining_capacity)
        if best_single and remaining_capacity - best_single > slack:
            for total in range(
                min(remaining_capacity, 2 * best_single), best_single, -1
            ):
                smaller_size_mask = (
                    self.present
                    & self.mirrored >> self.capacity - total
                    & (2 << total // 2) - 1
                )
                if total % 2 == 0 and len(self.items.get(total // 2, ())) == 1:
                    smaller_size_mask &= ~(1 << total // 2)
                if smaller_size_mask:
                    return total - smaller_size_mask.bit_length() + 1
        return best_single
