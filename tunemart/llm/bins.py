"""Bin packing within one partition: best-fit decreasing, and a lower bound on the number of bins."""

from __future__ import annotations

import numpy as np

ROUNDING_FUNCTIONS = 32
THRESHOLDS_PER_STEP = 256


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin index. Items go longest first into the tightest bin. Ties keep input order."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = num_bins = (
        0  # Bit r of `free_space_mask` is set if some bin has remaining capacity r.
    )
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``counts[n]`` items of each length ``n``.

    A dual feasible function maps lengths to new values such that items which fit a bin still fit. The total value
    divided by the value of a bin is then a bound. Two families are tried: Fekete and Schepers ("New classes of fast
    lower bounds for bin packing problems", 2001), and Carlier, Clautiaux and Moukrim ("New reduction
    procedures and lower bounds for the two-dimensional bin packing problem with fixed orientation", 2007).
    """
    lengths = np.flatnonzero(counts)

    def compute_bound(values: np.ndarray, bin_value: np.ndarray | int) -> int:
        return int(np.max(-(-(values @ counts[lengths, None]) // bin_value)))

    k = np.arange(1, ROUNDING_FUNCTIONS + 1)[:, None]
    quotient, remainder = np.divmod(lengths * (k + 1), capacity)
    bounds = [
        compute_bound(lengths, capacity),
        compute_bound(
            np.where(remainder == 0, lengths * k, quotient * capacity), k * capacity
        ),
    ]

    thresholds = np.arange(1, capacity // 2 + 1)[:, None]
    for start in range(0, len(thresholds), THRESHOLDS_PER_STEP):
        threshold_batch = thresholds[start : start + THRESHOLDS_PER_STEP]
        bounds.append(
            compute_bound(
                np.where(
                    lengths > capacity - threshold_batch,
                    capacity,
                    lengths * (lengths >= threshold_batch),
                ),
                capacity,
            )
        )
        bin_units = capacity // threshold_batch
        item_units = np.where(
            2 * lengths > capacity,
            bin_units - (capacity - lengths) // threshold_batch,
            lengths // threshold_batch,
        )
        bounds.append(
            compute_bound(
                np.where(2 * lengths == capacity, bin_units, 2 * item_units),
                2 * bin_units,
            )
        )
    return max(bounds)
