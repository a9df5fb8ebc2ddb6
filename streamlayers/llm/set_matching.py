"""Candidate filtering and verification for a Jaccard similarity join within a single task.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each uses an upper bound on a pair's overlap, so none introduces false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from streamlayers.llm.words import offsets_of, spans

SUFFIX_PARTS = 8


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of ``part / whole``, evaluated with integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_size(self, size):
        """Return the minimum size of a set that can be similar to a set of ``size`` elements."""
        return -(-size * self.part // self.whole)

    def least_overlap(self, size, other_size):
        return -(-(size + other_size) * self.part // (self.part + self.whole))

    def probing_prefix(self, size):
        """Return the prefix length guaranteed to overlap every similar set."""
        return size - self.least_size(size) + 1

    def indexing_prefix(self, size):
        """Return the prefix length guaranteed to overlap every similar set at least as large."""
        return size - self.least_overlap(size, size) + 1


class PrefixIndex:
    """An inverted index over set prefixes. Sets must be sorted by ascending ``sizes``.

    ``shared`` holds each set's elements in a common global order, omitting the leading elements
    that are unique to that set. Omitted elements count only towards the set's size.
    """

    def __init__(
        self, shared: Sequence[np.ndarray], sizes: np.ndarray, threshold: Threshold
    ):
        self._sizes, self._threshold = sizes, threshold
        self._lengths = np.array([len(elements) for elements in shared])
        self._offsets = offsets_of(self._lengths)
        distinct, self._ranks = np.unique(np.concatenate(shared), return_inverse=True)
        self._marked = np.zeros(len(distinct), bool)
        self._owners = np.repeat(np.arange(len(sizes)), self._lengths)
        # Sorted across all sets, so one binary search call can locate an element in many sets.
        self._addresses = self._owners * len(distinct) + self._ranks

        num_omitted = sizes - self._lengths
        self._probing = np.maximum(threshold.probing_prefix(sizes) - num_omitted, 0)
        index_prefix_lengths = np.maximum(
            threshold.indexing_prefix(sizes) - num_omitted, 0
        )
        postings = spans(self._offsets[:-1], index_prefix_lengths)
        self._postings = postings[np.argsort(self._ranks[postings])]
        self._posted_ranks = self._ranks[self._postings]

    def links(self, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, indices of earlier similar sets, overlaps) for each set with a match.

        Sets on the same side of the join are not compared.
        """
        for probe in range(1, len(self._sizes)):
            candidates = self._candidates(probe, sides)
            if not len(candidates):
                continue
            overlaps = self._overlaps(probe, candidates)
            is_similar = overlaps >= self._needed(probe, candidates)
            if is_similar.any():
                yield probe, candidates[is_similar], overlaps[is_similar]

    def _elements(self, probe: int) -> np.ndarray:
        return self._ranks[self._offsets[probe] : self._offsets[probe + 1]]

    def _needed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return self._threshold.least_overlap(
            self._sizes[probe], self._sizes[candidates]
        )

    def _candidates(self, probe: int, sides: np.ndarray) -> np.ndarray:
        """Return the earlier sets that pass the prefix, length, positional and suffix filters."""
        elements = self._elements(probe)
        prefix = elements[: self._probing[probe]]
        posting_starts = np.searchsorted(self._posted_ranks, prefix)
        hit_counts = (
            np.searchsorted(self._posted_ranks, prefix, side="right") - posting_starts
        )
        hit_pos = np.sort(self._postings[spans(posting_starts, hit_counts)])

        hit_sets = self._owners[hit_pos]
        long_enough = self._sizes[hit_sets] >= self._threshold.least_size(
            self._sizes[probe]
        )
        hit_pos = hit_pos[
            long_enough & (hit_sets < probe) & (sides[hit_sets] != sides[probe])
        ]
        if not len(hit_pos):
            return hit_pos

        # The overlap is exact up to a pair's last hit; the shorter suffix bounds the remainder.
        last_hits = np.flatnonzero(np.diff(self._owners[hit_pos], append=-1))
        hit_pos, candidates = hit_pos[last_hits], self._owners[hit_pos[last_hits]]
        probe_pos = np.searchsorted(prefix, self._ranks[hit_pos])
        min_suffix_overlap = self._needed(probe, candidates) - np.diff(
            last_hits, prepend=-1
        )
        remaining = (
            np.minimum(
                len(elements) - probe_pos, self._offsets[candidates + 1] - hit_pos
            )
            - 1
        )
        viable = remaining >= min_suffix_overlap
        bounds = self._suffix_bounds(
            probe, probe_pos[viable] + 1, candidates[viable], hit_pos[viable] + 1
        )
        return candidates[viable][bounds >= min_suffix_overlap[viable]]

    def _suffix_bounds(
        self,
        probe: int,
        probe_pos: np.ndarray,
        candidates: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return upper bounds on suffix overlap, starting at ``probe_pos`` and ``candidate_pos``.

        Both suffixes are split at the same pivots, and each pair of segments can overlap by at
        most the length of the shorter one.
        """
        elements = self._elements(probe)
        start = self._probing[probe]
        pivots = np.arange(
            start, len(elements), (len(elements) - start) // SUFFIX_PARTS + 1
        )
        pivot_keys = candidates[:, None] * len(self._marked) + elements[pivots]
        pivot_pos = np.searchsorted(self._addresses, pivot_keys)
        candidate_splits = np.column_stack(
            [candidate_pos, pivot_pos, self._offsets[candidates + 1]]
        )
        probe_splits = np.column_stack(
            [probe_pos, np.tile([*pivots, len(elements)], (len(probe_pos), 1))]
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self._lengths[candidates]
        self._marked[self._elements(probe)] = True
        in_probe = self._marked[self._ranks[spans(self._offsets[candidates], lengths)]]
        self._marked[self._elements(probe)] = False
        return np.add.reduceat(in_probe, offsets_of(lengths)[:-1], dtype=np.int64)
