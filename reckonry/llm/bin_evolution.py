"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin index. Indices are contiguous and start at 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MOST_INJECTED, _MOST_DISSOLVED = 6, 6


@dataclass(frozen=True)
class Island:
    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.sizes[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fractional reward for concentrating free space in few bins."""
        loads = self.fills(packing)
        return len(loads) - float(np.mean((loads / self.capacity) ** 2)) / 2

    def fewest_bins(self) -> int:
        """Return the Martello-Toth L2 lower bound on the bin count, which discounts free space too small to use."""
        sizes = np.sort(self.sizes)
        small_sizes = sizes[2 * sizes <= self.capacity]
        residuals = self.capacity - sizes[2 * sizes > self.capacity][::-1]
        usable_space = np.append(np.cumsum(residuals[::-1])[::-1], 0)[
            np.searchsorted(residuals, small_sizes)
        ]
        overflow = (np.cumsum(small_sizes[::-1])[::-1] - usable_space).max(initial=0)
        return max(1, len(residuals) - (-int(overflow) // self.capacity))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin with enough residual capacity."""
        loads = self.fills(packing)
        open_bins = np.flatnonzero(loads < self.capacity)
        residuals = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins = len(loads)
        for item, size in zip(items.tolist(), self.sizes[items].tolist(), strict=True):
            if (index := bisect_left(residuals, (size,))) < len(residuals):
                residual, bin_id = residuals.pop(index)
            else:
                residual = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            insort(residuals, (residual - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def founder(self, noise_scale: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, sorting on sizes with relative Gaussian noise added."""
        noisy_sizes = self.sizes * (
            1 + noise_scale * self.random.standard_normal(len(self.sizes))
        )
        return self._best_fit(
            np.full(len(self.sizes), _UNPLACED, np.int32),
            np.argsort(-noisy_sizes, kind="stable"),
        )

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unplaced item with the smaller item that gives the tightest fit, to be reinserted later."""
        residuals = np.append(self.capacity - self.fills(packing), 0)
        movable = np.flatnonzero(residuals[packing] > 0)
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            gains = self.sizes[item] - self.sizes[movable]
            new_residuals = residuals[packing[movable]] - gains
            if len(candidates := np.flatnonzero((gains > 0) & (new_residuals >= 0))):
                best = candidates[np.argmin(new_residuals[candidates])]
                packing[item], packing[movable[best]] = (
                    packing[movable[best]],
                    _UNPLACED,
                )
                residuals[packing[item]], movable[best] = new_residuals[best], item

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, remove bins that now hold duplicates, and reinsert the displaced items.

        The mutation step also removes a few bins, sampled in proportion to their residual capacity.
        """
        donor_loads = self.fills(donor)
        receiver_loads = self.fills(receiver)
        well_filled = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_injected = np.isin(
            donor,
            self.random.choice(
                well_filled, self.random.integers(1, _MOST_INJECTED + 1)
            ),
        )
        is_removed = np.zeros(len(receiver_loads), bool)
        is_removed[receiver[is_injected]] = True
        if (residuals := self.capacity - receiver_loads).any():
            num_mutations = self.random.integers(1, _MOST_DISSOLVED + 1)
            is_removed[
                self.random.choice(
                    len(receiver_loads), num_mutations, p=residuals / residuals.sum()
                )
            ] = True

        child = np.where(
            is_injected,
            len(receiver_loads) + donor,
            np.where(is_removed[receiver], _UNPLACED, receiver),
        )
        child = np.where(
            child == _UNPLACED,
            _UNPLACED,
            (np.cumsum(np.bincount(child[child >= 0]) > 0) - 1)[child],
        )
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(
            child, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, max_crossovers: int
    ) -> list[tuple[float, np.ndarray]]:
        """Evolve and return the best ``population_size`` ``(cost, packing)`` pairs. Stop early if one is optimal."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings),
            key=lambda pair: (pair[0], pair[1].tobytes()),
        )
        lower_bound = self.fewest_bins()
        for _ in range(max_crossovers):
            del ranked[population_size:]
            if ranked[0][0] <= lower_bound:
                break
            receiver, donor = self.random.integers(len(ranked), size=(2, 2)).min(axis=1)
            child = self.crossover(ranked[receiver][1], ranked[donor][1])
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
        return ranked[:population_size]
