"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size go in one bin. The linear program minimises the number of bins
needed to cover the histogram. Its runtime depends on the number of sizes and the capacity, not on the item count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Column generation stops once the optimality gap is within either tolerance: relative, or absolute in bins.
_RELATIVE_GAP, _ABSOLUTE_GAP = 1e-4, 0.25
_EPSILON = 1e-9


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the number of bins for each pattern (a tuple of sizes) such that every item is packed exactly once.

    The LP solution is rounded down. Fractional parts of at least 0.5 are then rounded up, largest first, where
    enough items remain. The few remaining items are packed with best-fit decreasing.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    sizes, remaining = np.array(sorted(histogram.items()), np.int64).T
    patterns, bins = solve_relaxation(sizes, remaining, capacity)
    rounded_down = [(column, int(bins[column] + 1e-6)) for column in range(len(bins))]
    rounded_up = [
        (column, 1)
        for column in np.argsort(-(bins % 1), kind="stable")
        if bins[column] % 1 >= 0.5
    ]
    for column, target_count in rounded_down + rounded_up:
        pattern = patterns[:, column]
        if count := int(
            min(target_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += count
            remaining = remaining - count * pattern
    plan.update(_pack_best_fit(np.repeat(sizes, remaining)[::-1].tolist(), capacity))
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return patterns as matrix columns and their fractional bin counts."""
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand to avoid degeneracy, so that every pivot improves the objective and cycling cannot occur.
    bins = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    )
    lower_bound = demand @ sizes / capacity
    while True:
        best_value, entering = find_best_pattern(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        objective = bins.sum()
        lower_bound = max(lower_bound, objective / best_value)
        if objective - lower_bound <= max(_ABSOLUTE_GAP, _RELATIVE_GAP * objective):
            return patterns, bins.clip(0)
        nonzero = np.flatnonzero(entering)
        direction = basis_inverse[:, nonzero] @ entering[nonzero]
        leaving = np.argmin(
            np.where(direction > _EPSILON, bins / direction.clip(_EPSILON), np.inf)
        )
        step = bins[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(direction)
        basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        bins -= step * direction
        patterns[:, leaving], basis_inverse[leaving], bins[leaving] = (
            entering,
            pivot_row,
            step,
        )


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the pricing problem, an unbounded knapsack. Return the maximum bin value and its item count per size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = prices.clip(0)
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = price_by_size[space:0:-1] + best_value[:space]
        remainder = candidates.argmax()
        best_value[space], last_size[space] = candidates[remainder], space - remainder
    counts = np.zeros(capacity + 1, np.int64)
    space = capacity
    while space:
        counts[last_size[space]] += price_by_size[last_size[space]] > 0
        space -= last_size[space]
    return best_value[capacity], counts[sizes]


def _pack_best_fit(items: list[int], capacity: int) -> list[Pattern]:
    open_bins: list[tuple[int, Pattern]] = []
    for size in items:
        best_fit = bisect_left(open_bins, (size,))
        free_space, pattern = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, ())
        )
        insort(open_bins, (free_space - size, (size, *pattern)))
    return [pattern for _, pattern in open_bins]
