"""Best-fit decreasing bin packing (Ding et al., 2024) over a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space, so each step fills a whole
range of bins. The running time depends only on the capacity, and the result matches item-by-item packing.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of same-length items ranked ``[first_rank, end_rank)`` to consecutive bins, ``per_bin`` in each."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of bins to the index, ignoring full bins and empty ranges."""
        if free_space and bins:
            self.runs[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, bins)`` for ``length`` in logarithmic time, or return None if none fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        bins = self.runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``histogram[length]`` items of each length, longest first, each into the fullest bin that fits it.

    Each length adds at most two bin ranges, and a bin holds fewer than sqrt(2 * capacity) distinct lengths,
    so there are fewer than (2 * capacity) ** 1.5 placements regardless of the number of items.
    """
    open_bins = OpenBins(capacity)
    placements = []
    num_bins = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while remaining := count - num_placed:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            end_rank = num_placed + per_bin * len(used_bins)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    end_rank,
                    used_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_bin * length, used_bins)
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            num_placed = end_rank
            num_bins = max(num_bins, used_bins.stop)
    return placements
