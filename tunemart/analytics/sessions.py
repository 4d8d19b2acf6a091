"""Session analytics. Session IDs are not unique across users, so sessions are keyed by user ID and session ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.cleaning import empty_to_null
from tunemart.model import SOURCE_COLUMNS, PLAY_PAGE
from tunemart.operators import ordered
from tunemart.plans.records import (
    SONG_JOIN_KEY,
    drop_missing_join_keys,
    read_plays,
    user_events,
)
from tunemart.sources.inputs import read_facts, read_input

SESSION_KEYS = ["user_id", "session_id"]
# Sort order of fact rows within a session.
FACT_ORDER = ["start_time", "songplay_id"]


def filter_facts_with_session(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("session_id").isNotNull())


def _filter_events_with_session(events: DataFrame) -> DataFrame:
    """Drop events whose session ID is null or 0. Unlike the star schema, the log also uses 0 for unknown."""
    return events.filter(F.col("session_id") != 0)


def session_spans(facts: DataFrame) -> DataFrame:
    """Return each session's first and last play times as ``begins`` and ``ends``."""
    sessions = filter_facts_with_session(facts).groupBy(*SESSION_KEYS)
    return sessions.agg(
        F.min("start_time").alias("begins"), F.max("start_time").alias("ends")
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, its event, play and artist counts, and its entry and exit pages."""
    is_play = F.col("page") == PLAY_PAGE
    event = F.struct("ts", *SOURCE_COLUMNS, "page", "level")
    sessions = (
        _filter_events_with_session(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(event).alias("entry"),
            F.max(event).alias("exit"),
            F.count("*").alias("events"),
            F.count_if(is_play).alias("plays"),
            F.countDistinct(F.when(is_play, empty_to_null(F.col("artist")))).alias(
                "artists"
            ),
        )
    )
    return sessions.select(
        *SESSION_KEYS,
        F.col("entry.ts").alias("first_ts"),
        F.col("exit.ts").alias("last_ts"),
        *("events", "plays", "artists"),
        F.col("entry.page").alias("entry_page"),
        F.col("exit.page").alias("exit_page"),
        F.col("exit.level").alias("exit_level"),
    )


def skip_rates(plays: DataFrame, skip_millis: int = 30_000) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts within `skip_millis`.

    The next play must have a strictly later timestamp, so a duplicate event does not mark the original as skipped.
    """
    # Keep line_no to distinguish duplicate plays, so that large numbers of them can be spread across tasks.
    session_plays = _filter_events_with_session(plays).select(
        *SESSION_KEYS, *SONG_JOIN_KEY, "line_no", (-F.col("ts")).alias("countdown")
    )
    with_next_play = ordered.apply_ordered_functions(
        session_plays,
        SESSION_KEYS,
        ["countdown"],
        next=ordered.next_smaller(F.col("countdown")),
    )
    gap = F.col("countdown") - F.col("next")
    return (
        drop_missing_join_keys(with_next_play)
        .groupBy(*SONG_JOIN_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count(gap).alias("followed"),
            F.count_if(gap < skip_millis).alias("skips"),
        )
        .withColumn("skip_rate", F.try_divide("skips", "followed"))
    )


def daily_peak_concurrency(facts: DataFrame) -> DataFrame:
    """Return each day's count of sessions started, peak concurrency at a session start, and the time of that peak.

    Starts and ends are pre-aggregated per second, so a day's window partition has at most 86,400 rows. Days are
    computed independently, each offset by the number of sessions carried over from earlier days.
    """
    spans = materialize(session_spans(facts).select("begins", "ends"))
    carryover_counts = (
        spans.groupBy(
            *(F.col(column).cast("date").alias(column) for column in spans.columns)
        )
        .count()
        .filter("begins < ends")
        .select(
            F.explode(F.sequence(F.date_add("begins", 1), "ends")).alias("start_date"),
            "count",
        )
        .groupBy("start_date")
        .agg(F.sum("count").alias("carried_in"))
    )
    per_second_counts = (
        spans.unpivot([], spans.columns, "kind", "second")
        .groupBy("second")
        .agg(
            *(
                F.count_if(F.col("kind") == column).alias(column)
                for column in spans.columns
            )
        )
        .withColumn("start_date", F.col("second").cast("date"))
    )
    cumulative_window = Window.partitionBy("start_date").orderBy("second")
    # End times are inclusive: a session is still active during the second in which it ends.
    concurrency = F.sum(F.col("begins") - F.col("ends")).over(
        cumulative_window
    ) + F.col("ends")
    return (
        per_second_counts.withColumn("load", concurrency)
        .filter("begins > 0")
        .groupBy("start_date")
        .agg(
            F.sum("begins").alias("sessions"),
            F.max("load").alias("peak"),
            F.min_by("second", F.struct(-F.col("load"), "second")).alias("peak_time"),
        )
        .join(carryover_counts, "start_date", "left")
        .withColumn("peak", F.col("peak") + F.coalesce("carried_in", F.lit(0)))
        .drop("carried_in")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session."""
    return summarize_sessions(user_events(read_input(spark, data_dir, "log_events")))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each song is skipped within its first 30 seconds."""
    return skip_rates(read_plays(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent listening sessions, for capacity planning."""
    return daily_peak_concurrency(read_facts(spark, data_dir))
