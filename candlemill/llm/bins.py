"""Bin packing on a length histogram: pair up large items, then apply best-fit decreasing.

A bin holds at most two items larger than a third of its capacity, so packing those is a matching
problem. The longest remaining item is paired with the longest one that still fits. Smaller items
are then assigned, longest first, to the bin with the least free space that fits, or to a new bin.

Items of equal length are interchangeable, as are bins with the same contents, so both are processed
in ranges. Each length adds at most three bin ranges, and the running time depends only on the
capacity, not on the number of items (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021).
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinAssignment(NamedTuple):
    """The placement of the items of one `length` with ranks in [`first_rank`, `stop_rank`).

    They fill consecutive bins from `first_bin`, with `per_bin` items in each, starting at `offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_bin: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same free space."""

    gap: int
    first: int
    count: int


def plan_bin_assignments(
    histogram: Mapping[int, int], capacity: int
) -> list[BinAssignment]:
    """Assign the items of a length histogram to bins numbered consecutively from 0."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    packer = _BinPacker(histogram, capacity)
    packer.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.seats


class _BinPacker:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.seats: list[BinAssignment] = []
        self._histogram = histogram
        self._capacity = capacity
        self._waiting = Counter(histogram)
        self._tightest_first: list[_BinRange] = []
        self._n_bins = 0

    def match(self, lengths: list[int]) -> None:
        """Assign items to new bins, in pairs where two fit. `lengths` must be sorted ascending."""
        remaining = self._waiting
        while lengths := [length for length in lengths if remaining[length]]:
            longest = lengths[-1]
            candidates = lengths if remaining[longest] > 1 else lengths[:-1]
            feasible = candidates[: bisect.bisect(candidates, self._capacity - longest)]
            bin_contents = Counter([longest, *feasible[-1:]])
            bins = self._open(
                min(remaining[length] // n for length, n in bin_contents.items())
            )
            for length, per_bin in bin_contents.items():
                bins = self._seat(bins, length, per_bin)
            self._offer(bins)

    def best_fit(self, length: int) -> None:
        """Assign the remaining items of a length. A bin stays the best fit until no more fit."""
        while n_remaining := self._waiting[length]:
            index = bisect.bisect_left(self._tightest_first, (length,))
            if index < len(self._tightest_first):
                bins = self._tightest_first.pop(index)
            else:
                bins = self._open(-(-n_remaining // (self._capacity // length)))
            per_bin = min(bins.gap // length, n_remaining)
            n_used = min(bins.count, n_remaining // per_bin)
            self._offer(self._seat(bins._replace(count=n_used), length, per_bin))
            self._offer(_BinRange(bins.gap, bins.first + n_used, bins.count - n_used))

    def _open(self, count: int) -> _BinRange:
        self._n_bins += count
        return _BinRange(self._capacity, self._n_bins - count, count)

    def _seat(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_rank = self._histogram[length] - self._waiting[length]
        n_items = bins.count * per_bin
        offset = self._capacity - bins.gap
        self.seats.append(
            BinAssignment(
                length, first_rank, first_rank + n_items, bins.first, per_bin, offset
            )
        )
        self._waiting[length] -= n_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _offer(self, bins: _BinRange) -> None:
        if bins.gap and bins.count:
            bisect.insort(self._tightest_first, bins)
