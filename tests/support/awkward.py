"""Generate a small synthetic dataset with a high proportion of edge cases.

The data is skewed: one user, one session, one song and one duplicate group each account for about a third of the rows.
Timestamps include ties and cross midnight, year and daylight saving boundaries. Strings contain delimiters, mixed
Unicode normalization forms and deliberately malformed content.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import millis

TITLES = [
    *(
        "Fjord",
        "fjord",
        "Fjord ",
        "Fjrod",
        "Fjordx",
        "F",
        "ab",
        "Night  Bus",
        "night bus",
        "Night\tBus",
        "",
        " ",
    ),
    *(
        "Café",
        "Café",
        "CAFÉ",
        "🎵🎶",
        "🎵x🎶",
        "～",
        'Say "hi"',
        "back\\slash\\t",
        "two\r\nlines",
        None,
    ),
    *("long " * 300, "long " * 299 + "lung "),
]
ARTISTS = [
    "Børge",
    "Børge",
    "børge",
    "Ada feat. Bo feat. ",
    "Ada",
    "😀",
    "～",
    "",
    None,
]
USER_IDS = [
    "7",
    "7",
    "7",
    "007",
    "0",
    "8",
    "9",
    "10",
    "",
    None,
    "guest-1",
    "8.0",
    "9\n",
    "٣",
    "9" * 18,
    "1" * 19,
]
LEVELS = ["free", "free", "paid", "paid", "FREE", "premium", "", None]
PAGES = ["NextSong"] * 8 + ["nextsong", "Plans", "Subscribe", "Home", None]
NAMES = ["Kim", "Lou", "", " ", None]
AGENTS = ['"Agent/1"', "Agent/2", '""', 'a "b" c', "", None]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 05:30:00",
        "2024-11-03 06:30:00",
        "2024-11-03 23:59:59",
    ),
    *(
        "2024-11-20 12:00:00",
        "2024-12-15 23:59:59",
        "2024-12-30 00:00:00",
        "2025-01-01 00:00:00",
    ),
]
LOG_FILES = [
    *(
        f"log_data/2024/{day[5:7]}/{day}-events.json"
        for day in ("2024-11-03", "2024-11-31", "2024-12-16")
    ),
    *(
        "log_data/2025/01/undated.json",
        "log_data/2025/😀.json",
        "log_data/2025/～.json",
    ),
]
SONG_IDS = [f"S{i}" for i in range(30)] + ["s1", "S1 ", "S" * 18, "😀" * 18, "～"]
ARTIST_IDS = [f"A{i}" for i in range(12)] + ["😀", "～"]
INVALID_IDS = ["", None, "X" * 19]
MALFORMED_JSON = [
    "",
    " \t",
    "collector restarted",
    "null",
    "5",
    "[]",
    '[{"page": "NextSong"}]',
    "{}{}",
    '{"a": 1',
    "{}",
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    events = _events(rng)
    records = _generate_song_records(rng, 150)
    return {
        "log_events": events,
        "song_records": records,
        "log_lines": [_generate_log_line(rng, event) for event in _events(rng)],
        "song_files": [
            _generate_song_file(rng, record)
            for record in _generate_song_records(rng, 200)
        ],
        "song_tsv_lines": [
            _generate_tsv_line(rng, record, i + 1)
            for i, record in enumerate(_generate_song_records(rng, 100))
        ],
        **_generate_star_tables(rng),
        "key_changes": _generate_key_changes(rng),
    }


def _events(rng):
    def generate_event():
        ts = millis(rng.choice(EDGE_CASE_TIMESTAMPS)) + rng.choice(
            [0, 0, 400, 500, 1500, 29_999, 30_000, 1_799_000, 1_800_000]
        )
        return {
            "artist": rng.choice(ARTISTS),
            "song": rng.choice(TITLES),
            "first_name": rng.choice(NAMES),
            "last_name": rng.choice(NAMES),
            "gender": rng.choice(["F", "M", "", None]),
            "level": rng.choice(LEVELS),
            "location": rng.choice(["York", " York", "", None]),
            "page": rng.choice(PAGES),
            "session_id": rng.choice([1, 1, 2, 3, 0, -4, None]),
            "ts": (
                ts
                if rng.random() < 0.93
                else rng.choice([None, 0, -1, 10**14, ts * 1000, 2**63 - 1])
            ),
            "user_agent": rng.choice(AGENTS),
            "user_id": rng.choice(USER_IDS),
        }

    duplicate_event = {
        **generate_event(),
        "page": "NextSong",
        "user_id": "7",
        "song": "Fjord",
        "artist": "Børge",
        "level": "free",
    }
    duplicate_event.update(ts=millis(EDGE_CASE_TIMESTAMPS[4]), session_id=1)
    return [
        {
            "file_path": rng.choice(LOG_FILES),
            "line_no": line_no,
            **(duplicate_event if line_no % 3 == 0 else generate_event()),
        }
        for line_no in range(1, 1500)
    ]


def _generate_song_records(rng, count):
    def sample_value(valid_values, invalid_values):
        return rng.choice(invalid_values if rng.random() < 0.06 else valid_values)

    def sample_decimal(limit):
        text = sample_value(
            [None, "0", "0.000004", "-1.234565", f"{limit}.999994"],
            [f"{limit}.999995", "-1e9"],
        )
        return text and Decimal(text)

    return [
        {
            "file_path": f"{rng.choice(['', 'A/', 'a/B/', '😀/', '～/'])}{index}.json",
            "artist_id": sample_value(ARTIST_IDS, INVALID_IDS),
            "artist_name": rng.choice(ARTISTS),
            "artist_location": rng.choice(["Oslo", "Leeds", " ", "", None]),
            "artist_latitude": sample_decimal(99),
            "artist_longitude": sample_decimal(-999),
            "song_id": sample_value(SONG_IDS, INVALID_IDS),
            "title": rng.choice(TITLES),
            "year": sample_value([None, 0, 1999, 32767, -32768], [32768, 20110304]),
            "duration": sample_decimal(9999),
        }
        for index in range(count)
    ]


def _to_fuzzed_json(rng, record, fuzz_values, **json_options):
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_JSON)
    fuzzed_record = {
        key: rng.choice(fuzz_values) if rng.random() < 0.04 else value
        for key, value in record.items()
    }
    fuzzed_record = {
        key: value for key, value in fuzzed_record.items() if rng.random() > 0.02
    }
    fuzzed_record["extra"] = rng.choice(
        [[1], {"page": "Home", "title": "nested"}, 1.5, True]
    )
    text = json.dumps(
        fuzzed_record,
        ensure_ascii=rng.random() < 0.5,
        default=rng.choice([float, str]),
        **json_options,
    )
    return rng.choice([text] * 30 + [text[:-1], text + text, f" {text} "])


def _generate_log_line(rng, event):
    def to_camel_case(name):
        first, *rest = name.split("_")
        return first + "".join(map(str.title, rest))

    fields = {
        to_camel_case(name): value
        for name, value in event.items()
        if name not in ("file_path", "line_no")
    }
    line = _to_fuzzed_json(
        rng, fields, [0, "0", False, "false", True, "", 12, "12", "word", 10**30]
    )
    return {"file_path": event["file_path"], "line_no": event["line_no"], "line": line}


def _generate_song_file(rng, record):
    directory, separator, name = record["file_path"].rpartition("/")
    name = rng.choice(
        [name] * 12 + [f".{name}", f"_{name}", f"{name}.bak", name.upper()]
    )
    fields = {key: value for key, value in record.items() if key != "file_path"}
    body = _to_fuzzed_json(
        rng,
        fields,
        [0, "0", False, "", " ", 12, "12", "word", 2**31],
        indent=rng.choice([None, 2]),
    )
    return {"file_path": directory + separator + name, "body": body}


def _generate_tsv_line(rng, record, line_no):
    fields = [
        "" if value is None else str(value)
        for key, value in record.items()
        if key != "file_path"
    ]
    if rng.random() < 0.3:
        fields[rng.choice([3, 7, 8])] = rng.choice(
            ["n/a", " 1", "+5", "1.", ".5", "1e3", "2147483648", "1" * 21]
        )
    line = rng.choice(["\t".join(fields)] * 10 + ["", "\t".join(fields[1:]), "\t" * 8])
    return {"file_path": f"export/{line_no % 2}.tsv", "line_no": line_no, "line": line}


def _generate_star_tables(rng):
    start_times = [
        datetime.fromisoformat("2024-08-26")
        + timedelta(days=rng.randrange(50), seconds=rng.choice([0, 9000, 86_399]))
        for _ in range(60)
    ]
    start_times.append(datetime.fromisoformat(EDGE_CASE_TIMESTAMPS[0]))
    extended_artist_ids = ARTIST_IDS + [f"B{i}" for i in range(170)]
    songplays = []
    for index in range(2400):
        is_skewed_session = index % 3 == 0
        songplays.append(
            {
                "songplay_id": 2**32 + 3 * index,
                "start_time": rng.choice(start_times),
                "user_id": 7 if is_skewed_session else rng.randrange(-2, 150),
                "level": rng.choice(["free", "paid", "", None]),
                "song_id": "S1" if index % 3 == 1 else rng.choice(SONG_IDS),
                "artist_id": rng.choice(
                    extended_artist_ids
                    if is_skewed_session
                    else extended_artist_ids[:40]
                ),
                "session_id": (
                    1 if is_skewed_session else rng.choice([0, 1, 2, 3, None])
                ),
                "location": rng.choice(["York", "york", "", None]),
            }
        )
    return {
        "stored_songplays": songplays,
        "stored_users": [
            {
                "user_id": user_id,
                "first_name": rng.choice(NAMES),
                "gender": rng.choice(["F", "", None]),
                "level": "paid",
            }
            for user_id in [0, 7, 8, *range(20, 160, 2)]
        ],
        "stored_songs": [
            {
                "song_id": song_id,
                "title": rng.choice(TITLES),
                "artist_id": rng.choice([*ARTIST_IDS, "only in songs", "", None]),
                "year": rng.choice([None, 0, -5, 9, 1999, 2000]),
                "duration": rng.choice(
                    [None, Decimal("9999.99999"), Decimal("0.00001")]
                ),
            }
            for song_id in [*SONG_IDS[1::2], "unplayed"]
        ],
        "stored_artists": [
            {
                "artist_id": artist_id,
                "name": rng.choice(ARTISTS),
                "latitude": rng.choice(
                    [None, *map(Decimal, ["-0.00001", "90", "-90", "90.00001"])]
                ),
                "longitude": rng.choice(
                    [None, *map(Decimal, ["0", "180", "-179.99999", "19.99999"])]
                ),
            }
            for artist_id in [*extended_artist_ids[1:60], "only in songs", "unplayed"]
        ],
        "stored_time": [
            {"start_time": ts, "hour": ts.hour, "week": -1}
            for ts in start_times[10:] * 2
        ],
    }


def _generate_key_changes(rng):
    keys_by_entity = {
        "users": ["7", "007", "8", "0", "20", "22", "158", "-5", "+6", "999", "9" * 19],
        "songs": ["S1", "S3", "S5", "S7", "S2", "unplayed", "new", "😀" * 17, "X" * 19],
        "artists": ["A0", "A1", "A2", "A3", "only in songs", "unplayed", "new", " "],
        "time": [
            EDGE_CASE_TIMESTAMPS[0],
            "2024-02-30 00:00:00",
            "2030-01-01 00:00:00",
            "2030-1-1 00:00:00",
        ],
        "Users": ["7", "8"],
        None: ["7", "8"],
    }
    requests = []
    for _ in range(90):
        entity = rng.choice(list(keys_by_entity))
        old_key, new_key = rng.choices([*keys_by_entity[entity], "", None], k=2)
        requests.append(
            (
                entity,
                rng.choice(["delete", "delete", "rekey", "REKEY", None]),
                old_key,
                new_key,
            )
        )
    requests += [
        ("users", "rekey", "24", "-77"),
        ("artists", "rekey", "A5", "A55"),
        ("songs", "rekey", "S9", "T9"),
    ] * 2
    requests += [("time", "rekey", EDGE_CASE_TIMESTAMPS[0], "2025-03-09 02:15:00")]
    requests += [("songs", "rekey", f"chain {i}", f"chain {i + 1}") for i in range(21)]
    requests += [
        ("songs", "rekey", f"loop {i}", f"loop {(i + 1) % 4}") for i in range(6)
    ]
    rng.shuffle(requests)
    columns = ("request_id", "entity", "op", "old_key", "new_key")
    return [
        dict(zip(columns, (request_id, *row)))
        for request_id, row in enumerate(requests)
    ]
