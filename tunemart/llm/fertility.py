"""Tokenizer fertility metrics that use a public vocabulary to separate prose from symbol noise, mojibake and boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemart.llm.batches import count_in_runs, enumerate_runs
from tunemart.llm.vocabulary import Vocabulary

METRICS = ("chars_per_token", "fallback_share", "token_entropy")
ENTROPY_WINDOW = 64


def fertility(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's row of `METRICS` (all 0 without tokens) and a MinHash shared by most of its near-duplicates.

    Entropy is in bits, averaged over the 64-token windows that cover the text. Unlike whole-text entropy,
    it does not grow with length, so the same thresholds work for short and long documents.
    """
    token_ids, bounds = vocabulary.encode(texts)
    token_counts = np.diff(bounds)
    counts = np.stack(
        [
            pc.utf8_length(texts).to_numpy(),
            count_in_runs(vocabulary.is_fallback.take(token_ids), bounds),
        ],
        1,
    )
    metrics = np.column_stack(
        [counts / token_counts.clip(1)[:, None], _window_entropy(token_ids, bounds)]
    )
    return metrics * (token_counts > 0)[:, None], _min_hash(token_ids, bounds)


def _min_hash(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the minimum hash of each text's 8-token shingles. Shorter texts all get the same sentinel value."""
    hashes = np.pad(token_ids, (0, 8)).astype(np.int64)
    sentinel = np.iinfo(np.int64).max
    for width in (1, 2, 4):
        hashes = (
            hashes[:-width] * (1_000_003 + 2 * width) + hashes[width:]
        ) * 0x2545F4914F6CDD1D
    hashes[
        np.maximum(bounds[1:, None] - np.arange(1, 8), bounds[:-1, None])[
            np.diff(bounds) > 0
        ]
    ] = sentinel
    hashes[-1] = sentinel
    return np.where(
        np.diff(bounds) > 0, np.minimum.reduceat(hashes, bounds[:-1]), sentinel
    )


def _window_entropy(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy. The last window may overlap the previous one; a short text is one window."""
    token_counts = np.diff(bounds)
    positions = np.arange(ENTROPY_WINDOW)
    window_counts = -(-token_counts // ENTROPY_WINDOW)
    text_idx, window_idx = enumerate_runs(window_counts)
    window_sizes = np.minimum(token_counts[text_idx], ENTROPY_WINDOW)
    starts = np.minimum(
        bounds[text_idx] + window_idx * ENTROPY_WINDOW,
        bounds[text_idx + 1] - window_sizes,
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(token_ids.view(np.int32), (0, ENTROPY_WINDOW)), ENTROPY_WINDOW
    )
    # Padding values are unique, and a token that occurs once adds nothing to the sum below.
    sorted_windows = np.sort(
        np.where(
            positions < window_sizes[:, None],
            windows[starts],
            (-1 - positions).astype(np.int32),
        )
    )

    duplicate_windows, duplicate_positions = np.nonzero(
        sorted_windows[:, 1:] == sorted_windows[:, :-1]
    )
    run_starts = np.flatnonzero(
        np.diff(duplicate_windows * ENTROPY_WINDOW + duplicate_positions, prepend=-2)
        > 1
    )
    run_lengths = np.diff(run_starts, append=len(duplicate_positions)) + 1
    entropy = (
        np.log2(window_sizes)
        - np.bincount(
            duplicate_windows[run_starts],
            run_lengths * np.log2(run_lengths),
            len(text_idx),
        )
        / window_sizes
    )
    return np.bincount(text_idx, entropy, len(token_counts)) / window_counts.clip(1)
