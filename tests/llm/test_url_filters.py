import random

from pyspark.sql import functions as F

from tests.llm.corpus import sort_nulls_first
from tests.support.compare import LARGE_DATA_CONF, configured, executed_plan, rows
from tunemart.llm.url_filters import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)

# All filter lists and URLs in this module are synthetic.


def make_entries_df(spark, entries):
    df = spark.createDataFrame(
        entries, "list_name string, pattern string, action string, begin long, end long"
    )
    return df.withColumns(
        {
            "effective_at": F.timestamp_micros("begin"),
            "expires_at": F.timestamp_micros("end"),
        }
    )


def run_capture_filter(spark, captures, entries):
    df = spark.createDataFrame(captures, "url string, time bigint").withColumn(
        "pattern", F.lit("clash")
    )
    return flag_blocked_captures(
        df.withColumn("fetched_at", F.timestamp_micros("time")),
        make_entries_df(spark, entries),
    )


def test_entry_is_valid_until_superseded_or_expired(spark):
    entries = [
        ("spam", "A.example", "block", 10, None),
        ("spam", "https://a.example/", "remove", 20, None),
        ("spam", "*.a.example", "block", 30, 35),
        ("spam", "a.example", "allow", 30, 99),
        ("spam", "a.example", "BLOCK", 30, 36),
        (None, "a.example/shop//", "allow", -5, 7),
        ("spam", "b.example", "block", 8, 8),
        *[
            ("spam", None, "block", 1, None),
            ("spam", "a.example", "ban", 12, None),
            ("x", "a", "block", None, 3),
        ],
    ]
    assert rows(build_validity_intervals(make_entries_df(spark, entries))) == [
        ("", "a.example/shop", "allow", -5, 7),
        ("spam", "a.example", "block", 10, 20),
        ("spam", "a.example", "block", 30, 36),
    ]


def test_most_specific_entry_active_at_fetch_time_takes_precedence(spark):
    entries = [
        ("spam", "a.example", "block", 10, 20),
        ("trusted", "docs.a.example", "allow", 0, None),
        ("spam", "docs.a.example/ads", "block", 15, None),
        ("spam", "0.1", "block", 0, None),
    ]
    expected = [
        ("http://a.example/", 9, False, None),
        ("http://a.example/", 10, True, "a.example"),
        ("http://a.example/", 10, True, "a.example"),
        ("http://a.example/", 20, False, None),
        ("HTTP://me@Deep.Sub.A.Example.:81/x?y#z", 19, True, "a.example"),
        ("http://nota.example/a.example", 12, False, None),
        ("http://a.example@b.example/", 12, False, None),
        ("http://docs.a.example/ads/1", 14, False, "docs.a.example"),
        ("http://docs.a.example/ads/1", 15, True, "docs.a.example/ads"),
        ("http://docs.a.example/adsense", 15, False, "docs.a.example"),
        ("http://10.0.0.1/", 12, False, None),
        *[
            ("http://a.example/", None, False, None),
            (None, 12, False, None),
            ("", 12, False, None),
        ],
    ]
    flagged_df = run_capture_filter(spark, [row[:2] for row in expected], entries)
    assert rows(flagged_df, "url", "time", "blocked", "pattern") == sort_nulls_first(
        expected
    )


def test_skewed_host_with_long_history_matches_reference_implementation(spark):
    rng = random.Random(0)
    hosts = ["hot.example"] * 5 + [f"h{i}.example" for i in range(10)]

    def random_time():
        return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 15))

    def random_expiry():
        return rng.choice([None, None, random_time()])

    entries = [
        (
            rng.choice("ab"),
            rng.choice(hosts),
            rng.choice(ACTIONS),
            random_time(),
            random_expiry(),
        )
        for _ in range(900)
    ]
    captures = [(rng.choice(hosts), random_time()) for _ in range(1500)]

    def is_blocked(host, fetched_at):
        history = [
            entry for entry in entries if entry[1] == host and entry[3] <= fetched_at
        ]
        history.sort(
            key=lambda entry: (
                entry[3],
                ACTIONS.index(entry[2]),
                entry[4] is None,
                entry[4] or 0,
            )
        )
        latest_entries = {entry[0]: entry for entry in history}.values()
        return any(
            action == "block" and (end is None or fetched_at < end)
            for _, _, action, _, end in latest_entries
        )

    with configured(spark, LARGE_DATA_CONF):
        flagged_df = run_capture_filter(spark, captures, entries)
        plan = executed_plan(flagged_df)
    assert "skew=true" in plan and "Window" not in plan and "NestedLoop" not in plan
    assert rows(flagged_df, "url", "time", "blocked") == sort_nulls_first(
        (*capture, is_blocked(*capture)) for capture in captures
    )


def test_empty_tables(spark):
    assert rows(
        run_capture_filter(spark, [("http://a.example", 1)], []), "blocked", "action"
    ) == [(False, None)]
    assert (
        rows(run_capture_filter(spark, [], [("spam", "a.example", "block", 0, None)]))
        == []
    )
