"""Synthetic test documents and reference tokenizers that call the tokenizer libraries directly."""

import random
import struct
import zlib
from functools import cache

import sentencepiece
import tokenizers

from tunemart.llm.vocabulary import get_vocabulary_path

LANGUAGE_SYLLABLES = {
    "en": "th he in er an re on at ing tion ble ly sh wh".split(),
    "de": "sch ung ein lich keit ver ge ch tz pf ü ä ß au".split(),
    "es": "ción que ado ñ ll rr os as mente ez ja bo í ó".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть ж щ".split(),
}
SCHEMA = "doc_id bigint, text string, lang string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row found fingerprint hash bucket shard slot score lang_pred matches kept length offset piece pieces start tie "
    "key count copy n_tokens n_words language script index position bytes content payload page time pattern blocked "
    "family row.text"
).split()


def generate_text(seed, num_words=120, language="en"):
    """Generate deterministic text with words built from random syllables of `language`."""
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(LANGUAGE_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two words",
    "12345 67.8 !!!",
    "  It's  A test, isn't it?\n\n\n  ΟΔΟΣ İstanbul é ",
    "before <|endoftext|> after<|startoftext|>  <|endoftext|> <s> </s> ▁ x",
    "漢字だけの文章です。" * 40 + "🎵🎶\x00\x1f\x85",
    "x" * 30_000,
    "la la la\n" * 2_000,
    generate_text("long", 30_000),
]


def edge_case_documents():
    """Return edge-case texts, regular documents, duplicates and rows with null ids."""
    edge_cases = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    languages = ["en", "de"] * 15
    regular = [
        (100 + 7 * i, generate_text(i, 60 + 9 * i, lang), lang)
        for i, lang in enumerate(languages)
    ]
    id_edge_cases = [
        (100, generate_text("same id"), "en"),
        (None, generate_text("no id"), "en"),
        (None, None, None),
        (-(2**62), "far", "en"),
    ]
    return [
        *edge_cases,
        *regular,
        regular[1],
        regular[1],
        (2**62, regular[2][1], "en"),
        *id_edge_cases,
    ]


@cache
def library(name):
    """Return a reference tokenizer function that encodes text as token ids with vocabulary `name`."""
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids):
    return zlib.crc32(packed(ids))


def sort_nulls_first(records):
    """Sort records with nulls first, matching the order returned by `rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
