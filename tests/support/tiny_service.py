"""Synthetic source data (four song files and one event log) with hand-computed expected star schema tables."""

import json
from datetime import datetime
from decimal import Decimal

from tests.support.tables import write_tree

_ARTIST_KEYS = [
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
]
_SONG_KEYS = ["song_id", "title", "year", "duration", *_ARTIST_KEYS]
_SONGS = {
    "A/1.json": (
        "S1",
        "First Light",
        0,
        218.931795,
        "A1",
        "Ada Quartet",
        "",
        0.0,
        -0.127585,
    ),
    "A/2.json": (
        "S2",
        "Night Bus",
        2004,
        180.5,
        "A1",
        "Ada Quartet",
        "Leeds",
        53.8,
        -1.55,
    ),
    "B/3.json": ("S3", "Fjord", 1999, 0, "A2", "Børge", "Oslo", 59.91273, 10.74609),
    "B/C/4.json": ("S3", "Fjord", 2001, 99.0, "A2", "Børge", None, None, None),
}
_EVENT_KEYS = "page ts userId firstName lastName gender level sessionId song artist location userAgent".split()
_EVENTS = [
    (
        "NextSong",
        1541106106500,
        "7",
        "Kim",
        "Roe",
        "F",
        "free",
        0,
        "First Light",
        "Ada Quartet",
        "York",
        '"Agent/1"',
    ),
    (
        "NextSong",
        1541106107500,
        "7",
        "Kim",
        "Roe",
        "F",
        "paid",
        11,
        "Fjord",
        "Børge",
        "York",
        "Agent/1",
    ),
    (
        "NextSong",
        1541106108400,
        8,
        "Lou",
        "Park",
        "M",
        "free",
        12,
        "night bus",
        "Ada Quartet",
        "Bath",
        "Agent/2",
    ),
    (
        "NextSong",
        1541106109000,
        "",
        None,
        None,
        None,
        "free",
        13,
        "Fjord",
        "Børge",
        None,
        None,
    ),
    (
        "NextSong",
        1541203199600,
        "8",
        "Lou",
        "Park",
        "M",
        "paid",
        14,
        "Night Bus",
        "Ada Quartet",
        "",
        '""',
    ),
    (
        "NextSong",
        1546214400000,
        "7",
        "Kim",
        "",
        "F",
        "free",
        15,
        None,
        None,
        "York",
        "Agent/1",
    ),
    (
        "Home",
        1546214460000,
        "7",
        "Kim",
        "Roe",
        "F",
        "paid",
        15,
        None,
        None,
        "York",
        "Agent/1",
    ),
]

_FIRST = datetime(2018, 11, 1, 21, 1, 46)
_SECOND = datetime(2018, 11, 1, 21, 1, 48)
_SATURDAY = datetime(2018, 11, 3)

# The expected fact rows omit songplay_id.
EXPECTED_STAR = {
    "artists": [
        ("A1", "Ada Quartet", None, None, Decimal("-0.12759")),
        ("A2", "Børge", "Oslo", Decimal("59.91273"), Decimal("10.74609")),
    ],
    "songs": [
        ("S1", "First Light", "A1", None, Decimal("218.93180")),
        ("S2", "Night Bus", "A1", 2004, Decimal("180.5")),
        ("S3", "Fjord", "A2", 1999, None),
    ],
    "users": [(7, "Kim", None, "F", "free"), (8, "Lou", "Park", "M", "paid")],
    "time": [
        (_FIRST, 21, 1, 44, 11, 2018, True),
        (_SECOND, 21, 1, 44, 11, 2018, True),
        (_SATURDAY, 0, 3, 44, 11, 2018, False),
        (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, True),
    ],
    "songplays": [
        (_FIRST, 7, "free", "S1", "A1", None, "York", "Agent/1"),
        (_SECOND, 7, "paid", "S3", "A2", 11, "York", "Agent/1"),
        (_SECOND, 7, "paid", "S3", "A2", 11, "York", "Agent/1"),
        (_SATURDAY, 8, "paid", "S2", "A1", 14, None, None),
    ],
}


def write_source_folders(root, extra_songs=None, extra_lines=()):
    """Write the song and log source directories and return their paths."""
    songs = {
        path: json.dumps(dict(zip(_SONG_KEYS, values)), indent=1)
        for path, values in _SONGS.items()
    }
    lines = [
        *(json.dumps(dict(zip(_EVENT_KEYS, values))) for values in _EVENTS),
        *extra_lines,
    ]
    return (
        write_tree(root / "songs", {**songs, **(extra_songs or {})}),
        write_tree(root / "logs", {"2018/11/events.json": "\n".join(lines)}),
    )
