"""Unicode script detection and random text generation for a given script."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemart.llm.batches import sizes_to_bounds, code_points, count_in_runs

# Scripts are identified by the first word of a letter's Unicode name.
SCRIPTS = (
    *(
        "NONE",
        "OTHER",
        "LATIN",
        "CYRILLIC",
        "GREEK",
        "ARMENIAN",
        "GEORGIAN",
        "HEBREW",
        "ARABIC",
        "ETHIOPIC",
    ),
    *(
        "DEVANAGARI",
        "BENGALI",
        "TAMIL",
        "TELUGU",
        "THAI",
        "HANGUL",
        "HIRAGANA",
        "KATAKANA",
        "CJK",
    ),
)
_NAMED_CODE_POINTS = 0x32000
_BASIC_PLANE = 0x10000


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, or ``NONE`` if it has no letters. Ties are broken by `SCRIPTS` order."""
    script_ids = _script_table().take(code_points(texts), mode="clip")
    bounds = sizes_to_bounds(pc.utf8_length(texts).to_numpy())
    letter_counts = np.zeros((len(SCRIPTS), len(texts)), np.int64)
    for script_id in set(pc.unique(script_ids).to_pylist()) - {0}:
        letter_counts[script_id] = count_in_runs(script_ids == script_id, bounds)
    return pa.array(SCRIPTS).take(letter_counts.argmax(0))


def generate_gibberish(script: str, length: int, rng: np.random.Generator) -> str:
    """Generate random words in `script`. Half the letters are sampled from the common ones that start its range."""
    letters = np.flatnonzero(_script_table()[:_BASIC_PLANE] == SCRIPTS.index(script))
    sampled = np.where(
        rng.random(length) < 0.5,
        rng.choice(letters[:96], length),
        rng.choice(letters, length),
    )
    return "".join(map(chr, np.where(rng.random(length) < 0.1, ord(" "), sampled)))


@cache
def _script_table() -> np.ndarray:
    script_to_id = {name: script_id for script_id, name in enumerate(SCRIPTS)}
    table = np.zeros(_NAMED_CODE_POINTS + 1, np.uint8)
    for letter in filter(str.isalpha, map(chr, range(_NAMED_CODE_POINTS))):
        table[ord(letter)] = script_to_id.get(
            unicodedata.name(letter, "").partition(" ")[0], script_to_id["OTHER"]
        )
    return table
