"""Batch encoding with public tokenizers, producing exactly the same token ids as the underlying libraries.

Text is first split into pre-tokens: spans that the tokenizer encodes independently of their context. Most pre-tokens
are common words, so caching them avoids most library calls.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tunemart.llm.batches import (
    sizes_to_bounds,
    code_points,
    unflatten_bytes,
    flatten_bytes,
)

REMEMBERED_PRE_TOKENS = 500_000
MAX_CACHE_BYTES = 32 << 20
MAX_CACHED_PRE_TOKEN_BYTES = 48

_SLOT_BITS = 21
_PUNCTUATION = b'.,;:!?"()#$%&*+=@'
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE_TEXT = " It's 12.5, or so; I'll  ask:\n\n Él  é ΟΔΟΣ. Why?Yes!\t ▁ 中文 '' x ... Straße, end "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in `folder` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from a `tokenizers` ``.json`` file or a `sentencepiece` ``.model`` file."""
    class_by_suffix = {".json": _JsonVocabulary, ".model": _SentencePieceVocabulary}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    return class_by_suffix[Path(path).suffix](path)


def _make_byte_matcher(byte_values: bytes) -> Callable[[bytes], np.ndarray]:
    table = bytes(byte in byte_values for byte in range(256))
    return lambda data: np.frombuffer(data.translate(table), bool)


_is_letter = _make_byte_matcher(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
# UTF-8 lead and continuation bytes of accented Latin letters, excluding the multiplication and division signs.
_ACCENTED = 0xC3
_ends_accented = _make_byte_matcher(bytes({*range(0x80, 0xC0)} - {*"×÷".encode()}))
_is_punctuation = _make_byte_matcher(_PUNCTUATION)
# Excludes the lead bytes of whitespace, the SentencePiece space marker and special tokens.
_starts_word = _make_byte_matcher(
    bytes({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3, *b"<["})
)
_ends_space = _make_byte_matcher(b" " + "▁".encode()[-1:])


class _PreTokenCache:
    """LFU cache of packed token ids by pre-token. When full, it evicts the half used by the fewest batches.

    Each hash slot points to one entry, which is compared with the pre-token. A collision is treated as a cache miss.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._reset(
            pa.array([""], pa.large_string()),
            pa.array([b""], pa.large_binary()),
            np.zeros(1, np.int32),
        )

    def _reset(
        self, pre_tokens: pa.Array, ids: pa.Array, use_counts: np.ndarray
    ) -> None:
        self._pre_tokens, self._ids, self._uses = pre_tokens, ids, use_counts
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._entries[_slots(pre_tokens)] = np.arange(len(use_counts))

    def look_up(self, unique_pre_tokens: pa.Array) -> pa.Array:
        slots = _slots(unique_pre_tokens)
        entry_indices = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(
                self._pre_tokens.take(entry_indices), unique_pre_tokens
            ).to_numpy(zero_copy_only=False)
        )
        uncached = unique_pre_tokens.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached)])
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, uncached])
        self._entries[slots[misses]] = entry_indices[misses] = len(
            self._uses
        ) + np.arange(len(uncached))
        self._uses = np.pad(self._uses, (0, len(uncached)))
        self._uses[entry_indices] += 1

        packed_ids = self._ids.take(entry_indices)
        if (
            len(self._uses) > REMEMBERED_PRE_TOKENS
            or self._pre_tokens.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(self._pre_tokens).to_numpy()
                <= MAX_CACHED_PRE_TOKEN_BYTES
            )
            retained = np.append(
                0, cacheable[np.argsort(self._uses[cacheable])][len(cacheable) // 2 :]
            )
            self._reset(
                self._pre_tokens.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        return packed_ids


def _slots(values: pa.Array) -> np.ndarray:
    """Compute each value's hash slot from its length and first 24 bytes."""
    data, bounds = flatten_bytes(values)
    uint64_windows = np.ndarray(
        len(data) + 17, "<u8", np.pad(data, (0, 24)), strides=(1,)
    )
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    sizes = np.diff(bounds)
    hashes = sizes.astype(np.uint64)
    for offset in (0, 8, 16):
        hashes ^= (hashes >> 32) + (
            uint64_windows[bounds[:-1] + offset] & masks[(sizes - offset).clip(0, 8)]
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> 64 - _SLOT_BITS).astype(np.intp)


class Vocabulary(ABC):
    """Base class for tokenizers that encode without BOS/EOS tokens, truncation or padding."""

    def __init__(self) -> None:
        self._memory = _PreTokenCache(self.encode_each)

    @abstractmethod
    def _library_ids(self, text: str) -> list[int]: ...

    @abstractmethod
    def _allows_cuts(self) -> bool:
        """Return True if no vocabulary entry spans a pre-token boundary."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of byte-fallback tokens for out-of-vocabulary characters."""

    def encode_each(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token in a ``large_string`` array as packed uint32 token ids."""
        return _pack_token_ids(
            map(self._library_ids, pre_tokens.to_numpy(zero_copy_only=False))
        )

    @cached_property
    def _can_cut(self) -> bool:
        pre_tokens, _ = _pre_tokenize(pa.array([_PROBE_TEXT], pa.large_string()))
        piecewise_ids = [
            token_id
            for pre_token in pre_tokens.to_pylist()
            for token_id in self._library_ids(pre_token)
        ]
        return piecewise_ids == self._library_ids(_PROBE_TEXT) and self._allows_cuts()

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of `texts` and per-text bounds. Texts are not split if tokens can span words."""
        pre_tokens, bounds = (
            _pre_tokenize(texts)
            if self._can_cut
            else (texts, np.arange(len(texts) + 1))
        )
        return pre_tokens.dictionary_encode(), bounds

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened uint32 token ids and per-text bounds, appending `eos_id` to each text if given."""
        pre_tokens, bounds = self.pre_tokens(texts)
        data, offsets = flatten_bytes(
            self._memory.look_up(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        ids = data.view(np.uint32)
        bounds = offsets[bounds] // 4
        if eos_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return unflatten_bytes(np.fromiter(ids, np.uint32, len(ids)), 4 * np.array(offsets))


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a word's single leading space, between a letter and punctuation, and after punctuation + newline."""
    data, bounds = flatten_bytes(texts)
    raw = data.tobytes()
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True
    word_follows = _starts_word(raw)[2:] & ~is_split[2:-1]
    punctuation = _is_punctuation(raw)
    is_split[1:-2] |= ~_ends_space(raw)[:-2] & (data[1:-1] == ord(" ")) & word_follows
    is_split[2:-1] |= punctuation[:-2] & (data[1:-1] == ord("\n")) & word_follows
    is_split[2:-1] |= (
        (data[:-2] == _ACCENTED) & _ends_accented(raw)[1:-1] & punctuation[2:]
    )
    is_split[1:-1] |= _is_letter(raw)[:-1] & punctuation[1:]
    offsets = np.flatnonzero(is_split)
    return unflatten_bytes(data, offsets, pa.large_string()), np.searchsorted(
        offsets, bounds
    )


def _contains_split_point(token: str) -> bool:
    return bool(
        re.search(f"[^ ] |\n.|[{_LATIN_LETTERS}][{_PUNCTUATION.decode()}]", token)
    )


class _JsonVocabulary(Vocabulary):
    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._learn_spelling()
        super().__init__()

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _allows_cuts(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return all(
            token.content[0] in "<["
            and not token.rstrip
            and not _contains_split_point(token.content)
            for token in added_tokens
        )

    def _learn_spelling(self) -> pa.Array | None:
        """Map space and Latin letter code points to their preprocessed forms, if preprocessing is per character."""

        def preprocess(text: str) -> list[str]:
            normalized = (
                self._tokenizer.normalizer.normalize_str(text)
                if self._tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        if not self._tokenizer.pre_tokenizer or not self._can_cut:
            return None
        letters = "".join(
            re.findall(f"[{_LATIN_LETTERS}]", bytes(range(256)).decode("latin-1"))
        )
        char_map = {ord(letter): "".join(preprocess(letter)) for letter in letters}
        char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix("a")
        if any(
            preprocess(word) != [word.translate(char_map)]
            for word in (f" {letters}", letters[::-1])
        ):
            return None
        return pa.array(
            [char_map.get(code_point, "") for code_point in range(256)],
            pa.large_string(),
        )

    def encode_each(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens, passing plain words directly to the model since preprocessing dominates library time."""
        if self._spelling is None:
            return super().encode_each(pre_tokens)
        is_plain = pc.match_substring_regex(
            pre_tokens, f"^ ?[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        words = pre_tokens.filter(is_plain)
        tokenize = self._tokenizer.model.tokenize
        data, offsets = flatten_bytes(self._spelling.take(code_points(words)))
        preprocessed = unflatten_bytes(
            data,
            offsets[sizes_to_bounds(pc.utf8_length(words).to_numpy())],
            pa.large_string(),
        )
        plain_ids = _pack_token_ids(
            [token.id for token in tokenize(word)]
            for word in preprocessed.to_numpy(zero_copy_only=False)
        )
        all_ids = pa.concat_arrays(
            [plain_ids, super().encode_each(pre_tokens.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = range(self._tokenizer.get_vocab_size())
        return np.array(["�" in self._tokenizer.decode([token_id]) for token_id in ids])


class _SentencePieceVocabulary(Vocabulary):
    """SentencePiece wrapper that adds the dummy prefix once per text, so the library does not add it per pre-token."""

    def __init__(self, path: str) -> None:
        model = Path(path).read_bytes()
        default_processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_DUMMY_PREFIX
        )
        if not self._can_cut:
            self._processor = default_processor
        self._leading_space = self._library_ids("a") != default_processor.encode("a")
        super().__init__()

    def _library_ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(self._processor.vocab_size())))

    def _allows_cuts(self) -> bool:
        return not any(
            _contains_split_point(piece.replace("▁", " ")) for piece in self._pieces()
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        if self._leading_space:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.utf8_replace_slice(texts, 0, 0, " "),
            )
        return super().pre_tokens(texts)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        whitespace_pieces = {f"<0x{byte:02X}>" for byte in b"\t\n\r"}
        is_byte = self._processor.is_byte
        is_unknown = self._processor.is_unknown
        pieces = enumerate(self._pieces())
        return np.array(
            [
                is_unknown(token_id)
                or is_byte(token_id)
                and piece not in whitespace_pieces
                for token_id, piece in pieces
            ]
        )
