"""Basic text quality metrics: word counts, symbol counts and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemart.llm.batches import count_in_runs, flatten_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))


def word_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `MEASURES` of each text. Words are split on ASCII whitespace, and lines on line feeds.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word trigram
    that occurs more than once in the text.
    """
    data, bounds = flatten_bytes(texts)
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    word_chars = np.bincount(text_ids, word_lengths, len(texts)).astype(np.int64)
    text_ids = text_ids[word_lengths > 0]
    word_ids = word_ids[word_lengths > 0]
    return {
        "n_words": np.bincount(text_ids, minlength=len(texts)),
        "word_chars": word_chars,
        "n_symbols": count_in_runs(
            np.frombuffer(data.tobytes().translate(_SYMBOLS), bool), bounds
        ),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(raw)
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        ),
        "n_repeat_words": np.bincount(
            text_ids[_in_repeated_window(text_ids, word_ids)], minlength=len(texts)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_window(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Keys extend the text id one word at a time, and unique keys are pruned."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    group_ids = text_ids[starts]
    vocab_size = int(word_ids.max(initial=0)) + 1
    for offset in range(3):
        keys = group_ids * vocab_size + word_ids[starts + offset]
        if offset < 2 and (int(keys.max(initial=0)) + 1) * vocab_size < 1 << 63:
            group_ids = keys
            continue
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered
