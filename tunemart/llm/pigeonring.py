"""Find fingerprints within a small Hamming distance of each other, using the pigeonring principle.

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most k bits, there is a segment
from which every chain of l consecutive segments differs in at most ``l * k / m`` bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). The shortest chains have an error budget of zero, so their
bits serve as a bucket key. Longer chains then prune each bucket's candidate pairs before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4


@dataclass(frozen=True)
class Ring:
    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")

    @property
    def segments(self) -> int:
        """Segment count, chosen so the budget grows every four segments. At distance 2, keys have at least 28 bits."""
        return 4 * self.distance + 1

    @cached_property
    def budgets(self) -> list[int]:
        """Maximum number of differing bits for chains of 1, 2, ... segments."""
        return [
            length * self.distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def _mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return a signed 64-bit mask of the segments at `offsets` from `start`."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        mask = sum(
            1 << bit for bit in range(64) if bit * self.segments // 64 in segment_ids
        )
        return mask - (mask >> 63 << 64)

    def chain(self, start: int, budget: int = 0) -> int:
        """Return the bitmask of the longest chain from `start` with the given error budget."""
        return self._mask(
            start,
            (
                offset
                for offset, allowed in enumerate(self.budgets)
                if allowed <= budget
            ),
        )

    def refinements(self, start: int) -> list[int]:
        """Return the bitmasks of longer bucket keys.

        Two fingerprints whose chains from `start` stay within budget share at least one of these keys. Each mask
        excludes one combination of k segments where the budgets allow differences. The excluded bits bound the bucket
        size: at distance 2, a bucket has at most 32,768 fingerprints.
        """
        offsets = range(self.segments)
        return [
            self._mask(start, set(offsets) - set(excluded))
            for excluded in combinations(offsets, self.distance)
            if all(
                self.budgets[offset] > prior_errors
                for prior_errors, offset in enumerate(excluded)
            )
        ]

    def link(
        self, buckets: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return edges that connect fingerprints which share a bucket and are within the Hamming distance.

        Equal `buckets` must be adjacent. Rows are compared at offset 1, then 2 and so on, and matches are merged
        incrementally with union-find. There are fewer edges than fingerprints, and memory stays linear in the row
        count regardless of how many pairs match.
        """
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        left, offset = np.arange(len(fingerprints)), 1
        while len(left := left[left + offset < len(fingerprints)]):
            candidates = left = left[buckets[left] == buckets[left + offset]]
            # The last chain covers the whole ring, so it checks the full Hamming distance.
            for budget, masks in enumerate(self._chains):
                diff_bits = (
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                ) & masks[starts[candidates]]
                candidates = candidates[
                    np.bitwise_count(diff_bits.view(np.uint64)) <= budget
                ]
            _union_sets(roots, node_ids[candidates], node_ids[candidates + offset])
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return nodes[non_roots], nodes[roots[non_roots]]

    @cached_property
    def _chains(self) -> np.ndarray:
        starts = range(self.segments)
        return np.array(
            [
                [self.chain(start, budget) for start in starts]
                for budget in range(self.distance + 1)
            ]
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place. On entry and exit, `roots` maps every node to the smallest node in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
