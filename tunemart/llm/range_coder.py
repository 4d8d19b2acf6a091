"""Compression of token ids by a range coder under an adaptive mixture of order-0, order-1 and order-2 predictions.

Every block starts with a fresh model, so it can be decoded independently, and carries a checksum. Coding is
sequential within a block, so it is vectorized across blocks, with one NumPy lane per block.

    block    = checksum, id count, alphabet bytes (32 bits each), alphabet, code words (32 bits each)
    alphabet = the block's distinct ids, sorted, delta-encoded and compressed with DEFLATE

The model gives id x the probability ``w0 * freq(x) + w1 * [x = pred1] + w2 * [x = pred2]``, where ``freq`` is the
relative frequency so far in the block. The predictions are the ids that last followed the previous id and the
previous two. Their weights track recent hit rates, conditioned on whether they agree and which one hit last time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from tunemart.llm.batches import sizes_to_bounds, enumerate_runs

MAX_BLOCK_IDS = 8192

_HEADER = struct.Struct("<III")
# The range stays between 2**30 and 2**62, so that all arithmetic fits signed 64-bit integers.
_FLOOR_BITS, _WORD_BITS = 30, 32
_FLOOR = 1 << _FLOOR_BITS
_WORD_MASK = (1 << _WORD_BITS) - 1
_WEIGHT_BITS = 26
_GUESS_WEIGHT = (
    127 << _WEIGHT_BITS - 7
)  # The rest is reserved for order 0, so that every id remains encodable.
_ADAPTATION_BITS = 5
_MIXERS = 6
_ORDER2_SLOTS = 2048


class CorruptBlockError(ValueError):
    pass


class _MixtureModel:
    """Per-block probability models, vectorized across blocks. A symbol is an id's index in its block's alphabet.

    Probabilities are fixed-point integers scaled by ``2**26``. Predictions and their weights have one row per order.
    Conditions are all-ones or all-zeros bit masks, which keeps the arithmetic in a single dtype.
    """

    def __init__(self, alphabet_sizes: np.ndarray) -> None:
        self._sizes = alphabet_sizes.astype(np.int32)
        self._first = sizes_to_bounds(alphabet_sizes)[:-1]
        self._symbols = enumerate_runs(alphabet_sizes)[1].astype(np.int16)
        # Memory latency is a major cost, so each symbol's state is stored contiguously for cache locality.
        self._table = np.zeros((len(self._symbols), 4), np.int16)
        self._below, self._share, self._count, self._order1 = self._table.T
        self._count += 1

        lanes = len(alphabet_sizes)
        self._order2 = np.zeros(lanes * _ORDER2_SLOTS, np.int16)
        self._order2_start = np.arange(lanes) * _ORDER2_SLOTS
        self._weights = np.full(lanes * 2 * _MIXERS, _GUESS_WEIGHT >> 4, np.int32)
        self._mixer_start = (2 * np.arange(lanes) + [[0], [1]]) * _MIXERS
        self._guess, (self._last, self._history) = np.zeros((2, 2, lanes), np.int32)
        self._last_place, self._context = self._first, self._order2_start
        self._steps = self._next_refresh = 0

    def _refresh(self) -> None:
        """Rebuild the order-0 frequencies from the counts. The refresh interval grows as they converge."""
        self._share[:] = counts = self._count.copy()
        self._total = self._sizes + self._steps
        # Subtract the previous block's total from each first count to reset the cumulative sum per block.
        adjusted_counts = counts.copy()
        adjusted_counts[self._first[1:]] -= self._total[:-1].astype(np.int16)
        self._below[:] = np.cumsum(adjusted_counts, dtype=np.int16) - counts
        self._by_count = None
        self._next_refresh = self._steps + 32 + self._steps // 2

    def predict(self) -> None:
        """Compute the mixture weights of the three orders for the next symbol."""
        if self._steps == self._next_refresh:
            self._refresh()
        self._mixer = self._mixer_start + (
            self._history + (self._guess[0] == self._guess[1])
        ).astype(np.intp)
        self._weight = self._weights.take(self._mixer)
        self._unit = (
            (1 << _WEIGHT_BITS) - self._weight[0] - self._weight[1]
        ) // self._total

    def find(self, code: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `code`. A prediction's weight starts its symbol's interval."""
        if self._by_count is None:
            self._by_count, self._count_start = (
                np.repeat(self._symbols, self._share),
                sizes_to_bounds(self._total)[:-1],
            )
        start = (
            self._table.take(self._first + self._guess, axis=0)[..., 0].astype(np.int32)
            * self._unit
        )
        order1_is_greater = self._guess[1] - self._guess[0] >> 31
        start[0] += self._weight[1] & order1_is_greater
        start[1] += self._weight[0] & ~order1_is_greater
        weight_below = np.minimum(np.maximum(code, start) - start, self._weight)
        return self._by_count.take(
            self._count_start + (code - weight_below[0] - weight_below[1]) // self._unit
        )

    def consume(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each `symbol`'s current interval, and update the model with the symbols."""
        self._order1[self._last_place] = self._order2[self._context] = symbol
        symbol, table_index = symbol.astype(np.int32), self._first + symbol
        cum_freq, freq, count, successor = self._table.take(
            table_index, axis=0
        ).T.astype(np.int32, order="C")
        delta = self._guess - symbol
        hit = np.abs(delta) - 1 >> 31
        offset = self._weight & delta >> 31
        hit_weight = self._weight & hit
        start = cum_freq * self._unit + offset[0] + offset[1]
        width = freq * self._unit + hit_weight[0] + hit_weight[1]

        # A hit is credited to one order only, which keeps the sum of the weights within _GUESS_WEIGHT.
        hit[0] &= ~hit[1]
        self._weights[self._mixer] = self._weight + (
            (hit & _GUESS_WEIGHT) - self._weight >> _ADAPTATION_BITS
        )
        self._history = hit[0] & 2 | hit[1] & 4
        self._count[table_index] = (count + 1).astype(np.int16)
        self._context = self._order2_start + (
            self._last * 733 + symbol & _ORDER2_SLOTS - 1
        )
        self._guess[0], self._guess[1] = successor, self._order2.take(self._context)
        self._last, self._last_place = symbol, table_index
        self._steps += 1
        return start, width


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to `MAX_BLOCK_IDS` ids each."""
    lanes, steps = len(blocks), max(map(len, blocks))
    if steps > MAX_BLOCK_IDS:
        raise ValueError(f"a block holds at most {MAX_BLOCK_IDS} ids")
    alphabets, symbols = _to_symbols(blocks, steps)
    model = _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]))
    sizes = np.array([len(block) for block in blocks])
    lanes_by_size = {
        size: np.flatnonzero(sizes == size) for size in set(sizes.tolist())
    }

    low = np.zeros(lanes, np.int64)
    span = np.full(lanes, _FLOOR << _WORD_BITS)
    words = np.zeros((steps + 1, lanes), np.int64)
    cursor = np.arange(lanes)
    encoded_blocks: list[bytes] = [b""] * lanes
    for step, symbol in enumerate(symbols, 1):
        model.predict()
        scale, (start, width) = span >> _WEIGHT_BITS, model.consume(symbol)
        low, span = low + start * scale, width * scale
        renorm_lanes = (span < _FLOOR).nonzero()[0]
        old_low = low.take(renorm_lanes)
        pos = cursor.take(renorm_lanes)
        words.ravel()[pos], cursor[renorm_lanes] = old_low >> _FLOOR_BITS, pos + lanes
        low[renorm_lanes], span[renorm_lanes] = (
            old_low & _FLOOR - 1
        ) << _WORD_BITS, span.take(renorm_lanes) << _WORD_BITS
        for lane in lanes_by_size.get(step, ()):
            # The interval is at least _FLOOR wide, so it contains `low` rounded up to one final word.
            stream = np.append(
                words[: cursor[lane] // lanes, lane], -(-low[lane] >> _FLOOR_BITS)
            )
            encoded_blocks[lane] = _serialize_block(
                step, alphabets[lane], _propagate_carry(stream)
            )
    return encoded_blocks


def decode_blocks(encoded_blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into unsigned 32-bit ids. Raises `CorruptBlockError` if a block fails its checksum."""
    sizes, alphabets, streams = zip(*map(_deserialize_block, encoded_blocks))
    model = _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]))

    # The encoder emits words from the top of its 62-bit state. Realign them by two bits to shift in at the bottom.
    padded = [np.concatenate([stream, np.zeros(2, np.uint32)]) for stream in streams]
    words = np.concatenate(padded)
    cursor = sizes_to_bounds([len(stream) for stream in padded])[:-1] + 1
    code = (
        words[cursor - 1].astype(np.int64) << _FLOOR_BITS
        | words[cursor] >> _WORD_BITS - _FLOOR_BITS
    )
    words = words[:-1] << _FLOOR_BITS | words[1:] >> _WORD_BITS - _FLOOR_BITS

    span = np.full(len(encoded_blocks), _FLOOR << _WORD_BITS)
    symbols = np.empty((max(sizes), len(encoded_blocks)), np.int16)
    counts = np.array(sizes)
    min_size = min(sizes)
    for step in range(len(symbols)):
        if (
            step >= min_size
        ):  # Lanes whose blocks have ended decode symbol 0 as padding.
            code *= counts > step
        model.predict()
        scale = span >> _WEIGHT_BITS
        symbols[step] = symbol = model.find((code // scale).astype(np.int32))
        start, width = model.consume(symbol)
        code, span = code - start * scale, width * scale
        renorm_lanes = (span < _FLOOR).nonzero()[0]
        pos = cursor.take(renorm_lanes)
        code[renorm_lanes] = code.take(renorm_lanes) << _WORD_BITS | words.take(
            pos, mode="clip"
        )
        span[renorm_lanes], cursor[renorm_lanes] = (
            span.take(renorm_lanes) << _WORD_BITS,
            pos + 1,
        )
    return [
        alphabet.take(lane[:size])
        for alphabet, lane, size in zip(alphabets, symbols.T, sizes)
    ]


def _to_symbols(
    blocks: Sequence[np.ndarray], steps: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's alphabet and the symbols indexed by step and lane. Short blocks are padded with symbol 0."""
    id_to_symbol = np.zeros(max(int(block.max()) for block in blocks) + 1, np.int16)
    alphabets = []
    symbols = np.zeros((steps, len(blocks)), np.int16)
    for lane, block in enumerate(blocks):
        sorted_ids = np.sort(block.astype(np.uint32))
        alphabets.append(
            alphabet := sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])]
        )
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols[: len(block), lane] = id_to_symbol.take(block)
    return alphabets, symbols


def _propagate_carry(words: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the preceding word."""
    while (carry := words >> _WORD_BITS).any():
        words &= _WORD_MASK
        words[:-1] += carry[1:]
    return words


def _serialize_block(count: int, alphabet: np.ndarray, words: np.ndarray) -> bytes:
    byte_planes = (
        np.ediff1d(alphabet, to_begin=alphabet[:1])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    compressor = zlib.compressobj(1, wbits=-9, memLevel=5, strategy=zlib.Z_RLE)
    alphabet_bytes = compressor.compress(byte_planes.tobytes()) + compressor.flush()
    payload = (
        _HEADER.pack(0, count, len(alphabet_bytes))[4:]
        + alphabet_bytes
        + words.astype("<u4").tobytes()
    )
    return zlib.crc32(payload).to_bytes(4, "little") + payload


def _deserialize_block(block: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    if len(block) < _HEADER.size or zlib.crc32(block[4:]) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("a block of token ids does not match its checksum")
    _, count, alphabet_nbytes = _HEADER.unpack_from(block)
    byte_planes = np.frombuffer(
        zlib.decompress(block[_HEADER.size : _HEADER.size + alphabet_nbytes], -9),
        np.uint8,
    )
    deltas = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
    return (
        count,
        np.cumsum(deltas, dtype=np.uint32),
        np.frombuffer(block, "<u4", offset=_HEADER.size + alphabet_nbytes),
    )
