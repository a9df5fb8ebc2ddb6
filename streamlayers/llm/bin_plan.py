"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, as are identically filled bins. The plan handles both in
bulk, so its size and cost depend on the bin capacity rather than the item count: each length opens
or splits at most two bin ranges, and each range is updated once per length it contains.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first: int
    count: int


class BinPlan:
    """An assignment of items to bins, computed from the item count per length.

    A bin holds at most two items longer than a third of its capacity, so packing those is a
    matching problem: pairing the longest item with the longest one that fits minimizes unpaired
    items. The remaining items are packed using best-fit decreasing.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if any(length is None or not 0 < length <= capacity for length in histogram):
            raise ValueError(f"Every length must be between 1 and {capacity}")
        self.bins = 0
        self._capacity = capacity
        self._left = dict(histogram)
        # Items get a global index, ordered by length and then by rank within that length.
        self._ends = np.cumsum(
            [histogram.get(length, 0) for length in range(capacity + 1)]
        )
        self._gaps: list[_BinRange] = []
        self._runs: list[tuple[int, int, int, int]] = []

        lengths = sorted(length for length, count in histogram.items() if count)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in reversed(lengths):
            self._best_fit(length)
        self._table = np.array(sorted(self._runs), np.int64).reshape(-1, 4).T.copy()

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its zero-based rank within its length."""
        item_indices = self._ends[lengths - 1] + ranks
        run = np.searchsorted(self._table[0], item_indices, side="right") - 1
        first_index, first_bin, per_bin, offset = self._table[:, run]
        relative_bin, slot = np.divmod(item_indices - first_index, per_bin)
        return first_bin + relative_bin, offset + slot * lengths

    def _open(self, count: int) -> _BinRange:
        self.bins += count
        return _BinRange(self._capacity, self.bins - count, count)

    def _fill(self, bins: _BinRange, length: int, per_bin: int = 1) -> _BinRange:
        """Assign ``per_bin`` items of ``length`` to each bin and return the updated range."""
        if bins.count and per_bin:
            first_index = int(self._ends[length]) - self._left[length]
            self._runs.append(
                (first_index, bins.first, per_bin, self._capacity - bins.room)
            )
            self._left[length] -= per_bin * bins.count
        return bins._replace(room=bins.room - per_bin * length)

    def _keep(self, bins: _BinRange) -> None:
        if bins.count and bins.room:
            insort(self._gaps, bins)

    def _match(self, pending_lengths: list[int]) -> None:
        while pending_lengths:
            longest = pending_lengths[-1]
            num_candidates = len(pending_lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                pending_lengths, self._capacity - longest, hi=num_candidates
            )
            pattern = (
                [longest, pending_lengths[num_fitting - 1]]
                if num_fitting
                else [longest]
            )
            bins = self._open(
                min(self._left[size] // pattern.count(size) for size in pattern)
            )
            for length in pattern:
                bins = self._fill(bins, length)
                if not self._left[length]:
                    del pending_lengths[bisect_left(pending_lengths, length)]
            self._keep(bins)

    def _best_fit(self, length: int) -> None:
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._gaps, (length,))
            if best_fit_index < len(self._gaps):
                space, first, count = self._gaps.pop(best_fit_index)
            else:
                space, first, count = self._open(
                    -(-remaining // (self._capacity // length))
                )
            # Adding an item makes a bin an even tighter fit, so fill it until no more items fit.
            per_bin = space // length
            num_full = min(count, remaining // per_bin)
            num_partial = min(count - num_full, 1)
            self._keep(self._fill(_BinRange(space, first, num_full), length, per_bin))
            self._keep(
                self._fill(
                    _BinRange(space, first + num_full, num_partial),
                    length,
                    self._left[length],
                )
            )
            self._keep(
                _BinRange(
                    space,
                    first + num_full + num_partial,
                    count - num_full - num_partial,
                )
            )
