"""Approximate matching of passages in texts, using q-gram filtering and banded alignment.

By the q-gram lemma, a window of w characters that matches with k edits keeps ``w + 1 - q * (k + 1)`` of its q-grams,
on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping bands of diagonals, and only
windows that reach this threshold in a band are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram filters for
finding all epsilon-matches over a given length", 2006). The filter has no false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemart.llm.batches import sizes_to_bounds, code_points, enumerate_runs

HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 512
WINDOWS_PER_BATCH = 4096
MAX_PASSAGE_CHARS = 1024

_SPACE = ord(" ")
# Each hit is bit-packed into one integer. From high to low bits: passage, diagonal, offset within the passage.
_PLACE_BITS, _DIAGONAL_BITS = 10, 33
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching.

    Each item is split into sliding windows of `window` characters, `stride` apart; a shorter item is a single window.
    A window matches if it occurs in a text with at most one edit per `chars_per_edit` characters. Items shorter than
    `min_chars` never match, since they could occur by chance.
    """

    window: int = 64
    stride: int = 1
    chars_per_edit: int = 12
    q: int = 8
    min_chars: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.window <= MAX_PASSAGE_CHARS // 2
            or not 0 < self.min_chars <= self.window
        ):
            raise ValueError(
                f"stride and min_chars must fit a window of at most {MAX_PASSAGE_CHARS // 2} characters"
            )
        if self.shared_grams(np.arange(self.min_chars, self.window + 1)).min() < 1:
            raise ValueError(
                "so many edits can destroy every q-gram of a window; choose a smaller q"
            )

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (length // self.chars_per_edit + 1)


@cache
def _normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps everything else to a space."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = all_code_points.view("U1")
    table = np.where(np.strings.isalnum(characters), all_code_points, np.uint32(_SPACE))
    uppercase = np.flatnonzero(np.strings.istitle(characters) & (table != _SPACE))
    table[uppercase] = [
        ord(letter.lower()[0]) for letter in characters[uppercase].tolist()
    ]
    return table


def fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts by lowercasing, stripping leading non-alphanumerics and collapsing later runs to one space.

    Returns the concatenated normalized code points, the bounds of each normalized text, and each character's position
    in the concatenated original texts.
    """
    normalized = _normalization_table().take(code_points(texts))
    bounds = sizes_to_bounds(pc.utf8_length(texts).to_numpy())
    in_word = normalized != _SPACE
    after_word = np.append(False, in_word)
    after_word[bounds] = False
    source_pos = np.flatnonzero(in_word | after_word[:-1])
    return normalized.take(source_pos), np.searchsorted(source_pos, bounds), source_pos


class PassageIndex:
    """An inverted q-gram index over normalized passages of `min_chars` to `MAX_PASSAGE_CHARS` characters each."""

    def __init__(self, passages: pa.Array, tolerance: MatchTolerance) -> None:
        self._tolerance = tolerance
        self._chars = code_points(passages)
        self._lengths = pc.utf8_length(passages).to_numpy()
        self._starts = sizes_to_bounds(self._lengths)
        self._needed = tolerance.shared_grams(
            np.minimum(self._lengths, tolerance.window)
        )
        self._most_edits = tolerance.window // tolerance.chars_per_edit
        # Bands are two steps wide and start at every step, so any k + 1 adjacent diagonals fit in a single band.
        self._step_bits = self._most_edits.bit_length()

        # Q-grams that hash to the same slot are treated as equal, so collisions can only add candidates.
        self._slot_bits = max(len(self._chars).bit_length() + 3, 10)
        passage, offset = enumerate_runs(self._lengths - tolerance.q + 1)
        slots = self._slots(self._chars)[self._starts[passage] + offset]
        hits = (
            (passage << _DIAGONAL_BITS) + MAX_PASSAGE_CHARS - offset << _PLACE_BITS
        ) + offset
        self._hits = hits[np.argsort(slots)]
        self._slot_bounds = sizes_to_bounds(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_bounds) > 0

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        num_qgrams = max(len(chars) - self._tolerance.q + 1, 0)
        hashes = np.zeros(num_qgrams, np.uint32)
        for offset in range(self._tolerance.q):
            hashes += chars[offset : offset + num_qgrams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self._slot_bits

    def search(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield bounded batches of window matches, as rows of (text index, passage index, start, end, edits).

        Positions are code point offsets in the original text. The start is accurate to within the number of edits.
        """
        chars, bounds, source_pos = fold(texts)
        raw_bounds = sizes_to_bounds(pc.utf8_length(texts).to_numpy())
        for bands, band_hits in self._bands(chars):
            candidates = self._candidates(bands, band_hits, bounds)
            for batch_start in range(0, candidates.shape[1], WINDOWS_PER_BATCH):
                text, passage, offset, length, start_col = candidates[
                    :, batch_start : batch_start + WINDOWS_PER_BATCH
                ]
                edits, end = self._align(
                    chars,
                    bounds[text],
                    bounds[text + 1],
                    passage,
                    offset,
                    length,
                    start_col,
                )
                valid = edits <= length // self._tolerance.chars_per_edit
                text = text[valid]
                passage = passage[valid]
                end = end[valid]
                length = length[valid]
                start = (
                    source_pos[np.maximum(end - length, bounds[text])]
                    - raw_bounds[text]
                )
                yield np.column_stack(
                    [
                        text,
                        passage,
                        start,
                        source_pos[end - 1] + 1 - raw_bounds[text],
                        edits[valid],
                    ]
                )

    def _sorted_hits(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted q-gram hits per text chunk. Chunks overlap by a window and are shorter where hits are dense."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots.take(positions)
        offsets = self._slot_bounds.take(slots)
        counts = self._slot_bounds[1:].take(slots) - offsets
        bounds, start = sizes_to_bounds(counts), 0
        while start < len(positions):
            next_start = max(
                start + 1,
                np.searchsorted(bounds, bounds[start] + HITS_AT_ONCE, "right") - 1,
            )
            end = np.searchsorted(
                positions,
                positions[next_start - 1] + self._tolerance.window + self._most_edits,
            )
            chunk = slice(start, end)
            entries = np.repeat(
                offsets[chunk] - bounds[chunk], counts[chunk]
            ) + np.arange(bounds[start], bounds[end])
            yield np.sort(
                self._hits.take(entries)
                + np.repeat(positions[chunk] << _PLACE_BITS, counts[chunk])
            )
            start = next_start

    def _bands(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of bands with enough hits to match a window, and their hits packed as (band index, offset)."""
        span = int(self._needed.min()) - 1
        for hits in self._sorted_hits(chars):
            steps = hits >> _PLACE_BITS + self._step_bits
            start_steps = steps[: max(len(steps) - span, 0)]
            dense_bands = np.unique(start_steps[steps[span:] - start_steps <= 1])
            for batch_start in range(0, len(dense_bands), BANDS_PER_BATCH):
                bands = dense_bands[batch_start : batch_start + BANDS_PER_BATCH]
                hit_starts = np.searchsorted(steps, bands)
                band, hit_idx = enumerate_runs(
                    np.searchsorted(steps, bands + 2) - hit_starts
                )
                yield bands, np.unique(
                    band << _PLACE_BITS
                    | hits[hit_starts[band] + hit_idx] & MAX_PASSAGE_CHARS - 1
                )

    def _candidates(
        self, bands: np.ndarray, hits: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return windows that meet the hit threshold in a band: text, passage, offset, length and band start column."""
        window = self._tolerance.window
        stride = self._tolerance.stride
        q = self._tolerance.q
        passages, diagonals = np.divmod(bands << self._step_bits, 1 << _DIAGONAL_BITS)
        passage_lengths = self._lengths[passages]
        band, window_idx = enumerate_runs(
            -(-np.maximum(passage_lengths - window, 0) // stride) + 1
        )
        length = np.minimum(passage_lengths[band], window)
        offset = np.minimum(window_idx * stride, passage_lengths[band] - length)
        start_key = band << _PLACE_BITS | offset
        hit_count = np.searchsorted(
            hits, start_key + length - q, "right"
        ) - np.searchsorted(hits, start_key)
        start_col = diagonals[band] - MAX_PASSAGE_CHARS + offset - self._most_edits
        windows = np.stack([passages[band], offset, length, start_col])[
            :, hit_count >= self._needed[passages[band]]
        ]

        # A band that crosses a text boundary produces a candidate for each text it overlaps.
        _, _, length, start_col = windows
        first, last = np.searchsorted(
            bounds[1:-1], [start_col, start_col + length + self._band_width], "right"
        )
        candidate_idx, text_offset = enumerate_runs(last - first + 1)
        return np.vstack(
            [first[candidate_idx] + text_offset, windows[:, candidate_idx]]
        )

    @property
    def _band_width(self) -> int:
        return (2 << self._step_bits) + 2 * self._most_edits

    def _align(
        self,
        chars: np.ndarray,
        text_start: np.ndarray,
        text_end: np.ndarray,
        passage: np.ndarray,
        offset: np.ndarray,
        length: np.ndarray,
        start_col: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance within its band of the text, and the match's end position."""
        width = self._band_width
        num_rows = int(length.max())
        columns = start_col + np.arange(num_rows + width)[:, None]
        text = np.where(
            (text_start <= columns) & (columns < text_end),
            chars.take(columns, mode="clip"),
            0,
        )
        pattern = self._chars.take(
            self._starts[passage] + offset + np.arange(num_rows)[:, None], mode="clip"
        )
        gap_cost = np.arange(width, dtype=np.int16)[:, None]
        cost = np.zeros((width, len(start_col)), np.int16)
        for row in range(num_rows):
            row_cost = cost + (text[row : row + width] != pattern[row])
            np.minimum(row_cost[:-1], cost[1:] + 1, out=row_cost[:-1])
            cost = np.where(
                row < length,
                np.minimum.accumulate(row_cost - gap_cost) + gap_cost,
                cost,
            )
        return cost.min(0), np.minimum(start_col + length + cost.argmin(0), text_end)
