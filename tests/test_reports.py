"""Check reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import is_staging_empty, rows
from tests.support.tables import (
    make_event,
    make_songplay,
    millis,
    make_song_record,
    write_data_folder,
)
from tunemart.analytics import charts, listeners, payouts, sessions
from tunemart.quality import arrival, catalogue, profiles

at = datetime.fromisoformat


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: rows(job(spark, write_data_folder(tmp_path, **tables)))


def facts(*plays):
    return [make_songplay(index, **play) for index, play in enumerate(plays)]


def events(*event_overrides):
    return [
        make_event(line_no, **overrides)
        for line_no, overrides in enumerate(event_overrides, 1)
    ]


def records(*songs):
    return [
        make_song_record(f"{index}.json", **overrides)
        for index, overrides in enumerate(songs)
    ]


def test_weekly_song_chart(report):
    sunday_plays = [
        {"time": "2024-09-01 23:59:59", "song_id": f"S{index:02}"}
        for index in range(22)
    ]
    song_user_pairs = [
        ("S21", 1),
        ("S21", 2),
        ("S00", 1),
        ("S00", 1),
        ("a", 1),
        ("Z", 1),
    ]
    monday_plays = [
        {"time": "2024-09-02 00:00:00", "song_id": song, "user_id": user}
        for song, user in song_user_pairs
    ]
    play_after_gap = {"time": "2024-09-16", "song_id": "S21"}
    plays = facts(*sunday_plays, *monday_plays, play_after_gap)
    songs = [{"song_id": "S21", "title": "Last"}]
    assert report(charts.weekly_song_chart, stored_songplays=plays, stored_songs=songs)[
        19:
    ] == [
        (date(2024, 8, 26), 20, "S19", None, 1, 1, None),
        (date(2024, 9, 2), 1, "S21", "Last", 2, 2, 22),
        (date(2024, 9, 2), 2, "S00", None, 2, 1, 1),
        (date(2024, 9, 2), 3, "Z", None, 1, 1, None),
        (date(2024, 9, 2), 4, "a", None, 1, 1, None),
        (date(2024, 9, 16), 1, "S21", "Last", 1, 1, None),
    ]


def test_top_artists_by_location(report):
    plays = facts(
        *({"location": "Oslo", "artist_id": artist} for artist in "FFFEDCBA"),
        {"location": "oslo"},
        {},
    )
    artists = [{"artist_id": "F", "name": "Fay"}]
    assert report(
        charts.top_artists_by_location, stored_songplays=plays, stored_artists=artists
    ) == [
        ("Oslo", 1, "F", "Fay", 3, 1, 0.375),
        *(
            ("Oslo", rank, artist, None, 1, 1, 0.125)
            for rank, artist in enumerate("ABCD", 2)
        ),
        ("oslo", 1, "A1", None, 1, 1, 1.0),
    ]


def test_trending_artists(report):
    users_by_week = {
        "2024-08-05": [1, 2, 3, 4, 4],
        "2024-09-02": [1],
        "2024-09-09": [1],
    }
    plays = facts(
        *(
            {"time": week, "user_id": user}
            for week, users in users_by_week.items()
            for user in users
        )
    )
    assert report(charts.trending_artists, stored_songplays=plays) == [
        (date(2024, 8, 5), 1, "A1", 4, 0.0, 4.0),
        (date(2024, 9, 9), 1, "A1", 1, 0.25, 0.75),
    ]


def test_listening_cube(report):
    friday_play = {"time": "2024-09-06 23:59:59", "level": "paid"}
    saturday_play = {"time": "2024-09-07 00:00:00"}
    cube = report(
        charts.listening_cube,
        stored_songplays=facts(
            friday_play, friday_play, {**saturday_play, "user_id": 8, "song_id": "gone"}
        ),
        stored_users=[{"user_id": 7, "gender": "F"}],
        stored_songs=[{"song_id": "S1", "duration": Decimal("1.5")}],
    )
    assert len(cube) == 31 and [row for row in cube if row[0] in (0, 13, 15)] == [
        (0, False, 0, None, None, 1, 1, 0),
        (0, True, 23, "paid", "F", 2, 1, 3),
        (13, None, None, None, None, 1, 1, 0),
        (13, None, None, "paid", None, 2, 1, 3),
        (15, None, None, None, None, 3, 2, 3),
    ]


def test_release_decade_share(report):
    songs = [
        {"song_id": song, "year": year}
        for song, year in zip("abcde", [1990, 1999, 2000, 0, None])
    ]
    plays = facts(
        *({"song_id": song} for song in "aabcdeff"),
        {"time": "2024-08-31 23:59:59", "song_id": "c"},
    )
    assert report(
        charts.release_decade_share, stored_songplays=plays, stored_songs=songs
    ) == [
        (date(2024, 8, 1), 2000, 1, 1, 1.0),
        (date(2024, 9, 1), None, 4, 3, 0.5),
        (date(2024, 9, 1), 1990, 3, 2, 0.375),
        (date(2024, 9, 1), 2000, 1, 1, 0.125),
    ]


def test_artist_origin_grid(report):
    coords = {
        "a": ("-0.5", "0"),
        "b": ("-10", "9.99999"),
        "c": ("90", "-180"),
        "d": ("90.1", "0"),
        "e": ("1", None),
    }
    artists = [
        {
            "artist_id": artist,
            "latitude": Decimal(latitude),
            "longitude": longitude and Decimal(longitude),
        }
        for artist, (latitude, longitude) in coords.items()
    ]
    plays = facts(*({"artist_id": artist} for artist in "aabde"))
    actual = report(
        charts.artist_origin_grid, stored_artists=artists, stored_songplays=plays
    )
    assert actual == [(-10, 0, 2, 3, 1), (90, -180, 1, 0, 0)]


def test_user_listening_summary(report):
    first = "2024-09-01 23:59:59"
    last = "2024-09-02 00:00:00"
    plays = facts(
        {"time": first, "artist_id": "a"},
        {"time": last, "artist_id": "B", "song_id": "x"},
        {"user_id": 9},
    )
    assert report(
        listeners.user_listening_summary,
        stored_songplays=plays,
        stored_users=[{"user_id": 7, "level": "paid"}, {"user_id": 8}],
        stored_songs=[{"song_id": "S1", "duration": Decimal(2)}],
    ) == [
        (7, "paid", 2, 2, 2, 2, 2, at(first), at(last), "B"),
        (8, None, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_user_level_history(report):
    log = events(
        {"time": "2024-11-05 12:00:00.4", "level": "paid"},
        {"time": "2024-11-05 12:00:00.1"},
        {"time": "2024-11-05 13:00:00", "level": ""},
        {"time": "2024-11-05 14:00:00"},
        {"time": "2024-11-01 00:00:00"},
    )
    noon = at("2024-11-05 12:00")
    assert report(listeners.user_level_history, log_events=log) == [
        (7, 1, "free", at("2024-11-01"), noon, 1),
        (7, 2, "paid", noon, noon, 1),
        (7, 3, "free", noon, None, 2),
    ]


def test_active_users_rolling(report):
    plays = [(1, "1"), (1, "01"), (7, "2"), (8, "2"), (28, "3"), (29, "3")]
    log = events(
        *({"time": f"2024-11-{day:02}", "user_id": user} for day, user in plays),
        {"page": "Home"},
    )
    assert report(listeners.active_users_rolling, log_events=log) == [
        (date(2024, 11, 1), 1, 1, 1, 1),
        (date(2024, 11, 7), 1, 2, 2, 1),
        (date(2024, 11, 8), 1, 1, 2, 0),
        (date(2024, 11, 28), 1, 1, 3, 1),
        (date(2024, 11, 29), 1, 1, 2, 0),
    ]


def test_cohort_retention(report):
    plays = [
        ("04", "1"),
        ("10 23:59:59", "2"),
        ("18", "1"),
        ("19", "1"),
        ("10 23:59:59.6", "3"),
    ]
    log = events(
        *({"time": f"2024-11-{time}", "user_id": user} for time, user in plays)
    )
    assert report(listeners.cohort_retention, log_events=log) == [
        (date(2024, 11, 4), 0, 2, 2, 1.0),
        (date(2024, 11, 4), 2, 1, 2, 0.5),
        (date(2024, 11, 11), 0, 1, 1, 1.0),
    ]


def test_upgrade_funnel(report):
    journeys = {
        "1": [
            ("05 12:00", "NextSong"),
            ("05 12:00:00.001", "Plans"),
            ("05 13:30", "Subscribe"),
            ("09", "Subscribe"),
        ],
        "2": [("05 12:00", "NextSong"), ("05 12:00", "Plans"), ("06", "Subscribe")],
        "3": [("10 23:59:59.9", "NextSong"), ("12", "Subscribe"), ("13", "Plans")],
        "4": [("11", "NextSong")],
    }
    steps = (
        {"user_id": user, "time": f"2024-11-{t}", "page": page}
        for user in journeys
        for t, page in journeys[user]
    )
    actual = report(
        listeners.upgrade_funnel,
        log_events=events(*steps, {"user_id": "5", "level": "paid"}),
    )
    assert actual == [
        (date(2024, 11, 4), 3, 2, 1, 1.5),
        (date(2024, 11, 11), 1, 0, 0, None),
    ]


def test_session_summary(report):
    start_ts = millis("2024-11-05 11:00")
    end_ts = millis("2024-11-05 12:00")
    ignored = [{"session_id": 0}, {"session_id": None}]
    entry = {"ts": start_ts, "page": "Home", "artist": "Not played"}
    log = events(
        {},
        {"artist": ""},
        {},
        {"page": None, "level": ""},
        entry,
        {"user_id": "8"},
        *ignored,
    )
    assert report(sessions.session_summary, log_events=log) == [
        (7, 1, start_ts, end_ts, 5, 3, 1, "Home", None, ""),
        (8, 1, end_ts, end_ts, 1, 1, 1, "NextSong", "NextSong", "free"),
    ]


def test_song_skip_rate(report):
    plays = [
        (0, "a"),
        (0, "a"),
        (30_000, "b"),
        (59_999, None),
        (99_000, "b"),
        (200_000, "c"),
    ]
    log = events(
        *({"ts": ts, "song": song} for ts, song in plays),
        {"ts": 200_001, "song": "c", "session_id": 0},
    )
    assert report(sessions.song_skip_rate, log_events=log) == [
        ("a", "Børge", 2, 2, 0, 0.0),
        ("b", "Børge", 2, 2, 1, 0.5),
        ("c", "Børge", 1, 0, 0, None),
    ]


def test_peak_concurrent_sessions(report):
    times_by_user = {
        1: ["01 23:00", "02 01:00"],
        2: ["02 01:00"],
        3: ["02 05:00"],
        4: ["02 05:00"],
    }
    plays = [
        {"user_id": user, "time": f"2024-09-{time}"}
        for user in times_by_user
        for time in times_by_user[user]
    ]
    null_session_play = {"time": "2024-09-02 05:00", "session_id": None}
    assert report(
        sessions.peak_concurrent_sessions,
        stored_songplays=facts(*plays, null_session_play),
    ) == [
        (date(2024, 9, 1), 1, 1, at("2024-09-01 23:00")),
        (date(2024, 9, 2), 3, 2, at("2024-09-02 01:00")),
    ]


def test_match_rate_daily(report):
    log = events(
        {},
        {"song": ""},
        {"song": "fjord"},
        {"artist": "Borge"},
        {"time": "2024-11-05 23:59:59.5"},
    )
    assert report(
        catalogue.match_rate_daily,
        log_events=log,
        song_records=records({}, {"song_id": None}),
    ) == [
        (date(2024, 11, 5), 4, 1, 1, 1, 1, 2, 0.25),
        (date(2024, 11, 6), 1, 0, 1, 0, 0, 2, 1.0),
    ]


def test_catalogue_gaps(report):
    log = events(
        {},
        {"song": ""},
        {"song": "Fjord "},
        {"song": "Fjord ", "time": "2024-11-01"},
        {"artist": "Ada"},
    )
    noon = at("2024-11-05 12:00")
    assert report(
        catalogue.catalogue_gaps, log_events=log, song_records=records({})
    ) == [
        ("Fjord", "Ada", 1, 1, noon, noon, False),
        ("Fjord ", "Børge", 2, 1, at("2024-11-01"), noon, True),
    ]


def test_catalogue_fanout(report):
    unplayed_songs = [
        {"title": title} for title in ("Unplayed", "Unplayed", "", "", "Single")
    ]
    songs = records(
        {}, {"song_id": "S2", "artist_id": ""}, {"song_id": None}, *unplayed_songs
    )
    assert report(
        catalogue.catalogue_fanout,
        log_events=events({}, {}, {"user_id": ""}),
        song_records=songs,
    ) == [
        ("Fjord", "Børge", 3, 2, 1, 2, 4),
        ("Unplayed", "Børge", 2, 1, 1, 0, 0),
    ]


def test_artist_conflicts(report):
    values = [("b", ""), ("a", "Oslo"), ("b", None), ("a", "Oslo"), (None, None)]
    consistent = [
        {"artist_id": "A2", "artist_location": location} for location in ("", None)
    ]
    songs = records(
        *(
            {"artist_name": name, "artist_location": location}
            for name, location in values
        ),
        *consistent,
    )
    assert report(catalogue.artist_conflicts, song_records=songs) == [
        ("A1", "location", None, "Oslo", 1, 5, 2),
        ("A1", "name", "b", "a", 2, 5, 2),
    ]


def test_artist_identity_groups(report):
    values = [
        ("c", "X", "1"),
        ("b", "X", "2"),
        ("Z", "Y", "2"),
        ("d", "x", ""),
        ("e", "", ""),
        ("", "x", "1"),
    ]
    songs = records(
        *(
            {"artist_id": artist, "artist_name": name, "song_id": song}
            for artist, name, song in values
        )
    )
    assert report(catalogue.artist_identity_groups, song_records=songs) == [
        ("Z", "Z", 3),
        ("b", "Z", 3),
        ("c", "Z", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_artist_payout_shares(report):
    paid = [
        {"user_id": user, "artist_id": artist, "level": "paid"}
        for user, artist in zip([1, 1, 1, 1, 2], "aaabb")
    ]
    plays = facts(
        *paid,
        {"level": "free"},
        {"level": "PAID"},
        {**paid[0], "time": "2024-08-31 23:59:59"},
    )
    artists = [{"artist_id": "a", "name": "Ada"}]
    assert report(
        payouts.artist_payout_shares, stored_songplays=plays, stored_artists=artists
    ) == [
        (date(2024, 8, 1), "a", "Ada", 1, 1, 1.0, 1.0),
        (date(2024, 9, 1), "a", "Ada", 3, 1, 1.2, 0.75),
        (date(2024, 9, 1), "b", None, 2, 2, 0.8, 1.25),
    ]


def test_profile_star(report):
    song_values = zip(
        ["", "é", None, "é"], [Decimal("0.5"), Decimal(10), Decimal(9), None]
    )
    time_rows = [
        {"start_time": at(time), "weekday": time > "2025"}
        for time in ("2024-03-10 02:30", "2025-01-01")
    ]
    actual = report(
        profiles.profile_star,
        stored_songs=[
            {"title": title, "duration": duration} for title, duration in song_values
        ],
        stored_users=[{"user_id": 10}, {"user_id": 9}, {"user_id": -1}],
        stored_time=time_rows + time_rows[1:],
    )
    column_stats = {row[:2]: row[2:] for row in actual}
    assert len(actual) == len(column_stats) == 31
    assert column_stats["songs", "title"] == (4, 1, 2, "", "é", "é", 2)
    assert column_stats["songs", "duration"] == (
        4,
        1,
        3,
        "0.50000",
        "10.00000",
        "0.50000",
        1,
    )
    assert column_stats["songs", "year"] == (4, 4, 0, None, None, None, 0)
    assert column_stats["users", "user_id"] == (3, 0, 3, "-1", "10", "-1", 1)
    assert column_stats["time", "weekday"] == (3, 0, 2, "false", "true", "true", 2)
    assert column_stats["time", "start_time"] == (
        3,
        0,
        2,
        "2024-03-10 02:30:00",
        *["2025-01-01 00:00:00"] * 2,
        2,
    )
    assert column_stats["artists", "name"] == (0, 0, 0, None, None, None, 0)


def test_arrival_lag(spark):
    # These lines are intentionally invalid.
    bad_lines = [
        '{"ts": "1"}',
        '{"ts": 1.0}',
        '{"ts": true}',
        '{"ts": 1, "x": NaN}',
        '[{"ts": 1}]',
        '{"ts": -1}',
        "",
    ]
    logs = {
        "a/2024-12-01-x-1-events.json": [
            '{"ts": 50}',
            *bad_lines,
            '{"ts": 20, "s": " "}\r',
            '{"ts": 50}',
        ],
        "a/2024-12-01-y-events.json": ['{"ts": 1}'],
        "a/2024-12-02-x-1-events.json": ['{"ts": 49}', '{"ts": 60}'],
        "b/2024-02-30-y-events.json": ['{"ts": 9}'],
        "c.txt": ['{"ts": 2}'],
        "d.json": bad_lines,
    }
    files_df = spark.createDataFrame(
        [(path, "\n".join(lines)) for path, lines in logs.items()],
        ["file_path", "body"],
    )
    assert [row[1:] for row in rows(arrival.compute_arrival_lag(files_df))] == [
        (date(2024, 12, 1), "x-1", 3, 1, 3, 1, 30),
        (date(2024, 12, 1), "y", 1, 4, 4, 0, 0),
        (date(2024, 12, 2), "x-1", 2, 5, 6, 1, 1),
        (None, None, 1, 7, 7, 0, 0),
        (None, None, 1, 8, 8, 1, 7),
    ]
    assert is_staging_empty(spark)
