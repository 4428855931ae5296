"""Choose how many documents of each length to select so that their total length matches a budget."""

import numpy as np

# The final portion of the budget, which is solved exactly. This and the maximum length bound the DP table size.
KNAPSACK_BUDGET = 2**17


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length with randomized rounding, under ``budget`` by less than one document."""
    quotas = counts * (budget / int(lengths @ counts))
    selected = quotas.astype(np.int64)
    fractional = np.flatnonzero(quotas > selected)
    round_up_order = fractional[
        np.argsort(rng.random(len(fractional)) / (quotas - selected)[fractional])
    ]
    selected[
        round_up_order[
            np.cumsum(lengths[round_up_order]) <= budget - lengths @ selected
        ]
    ] += 1
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... plus a remainder, so that any smaller count is a subset sum."""
    bundles = []
    for length_idx, count in enumerate(counts.tolist()):
        bundles += [
            (length_idx, min(2**power, count - 2**power + 1))
            for power in range(count.bit_length())
        ]
    return bundles


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, breaking ties toward the smaller total."""
    bundles = _binary_split_counts(counts)
    limit = budget + min(budget, int(lengths.max()))
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        length_idx, quantity = bundles[bundle_idx]
        if (weight := int(lengths[length_idx]) * quantity) <= limit:
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums] = True
            last_bundle[new_sums] = bundle_idx

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while remaining:
        length_idx, quantity = bundles[last_bundle[remaining]]
        selected[length_idx] += quantity
        remaining -= lengths[length_idx] * quantity
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count to select per length: allocate proportionally, then solve a knapsack for the remaining budget.

    Proportional allocation preserves the length distribution, which a knapsack alone could distort.
    All ``lengths`` must be positive.
    """
    selected = _allocate_proportionally(
        lengths, counts, max(0, budget - KNAPSACK_BUDGET), rng
    )
    return selected + solve_bounded_knapsack(
        lengths, counts - selected, max(0, budget - int(lengths @ selected)), rng
    )
