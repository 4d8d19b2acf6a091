"""Streaming aggregations of listening activity that accept arbitrarily late plays.

Without a watermark, Spark's state store would grow without bound, so these jobs keep their state in
warehouse tables partitioned by day. Each micro-batch reads and rewrites only the affected partitions, so
older partitions add no processing cost until a late play arrives for them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics
from tunemart.functions.cleaning import empty_to_null
from tunemart.functions.clock import floor_time, seconds_between
from tunemart.functions.evaluation import array_literal
from tunemart.model import SOURCE_COLUMNS
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import top_per_key
from tunemart.plans.records import (
    SONG_JOIN_KEY,
    get_logged_plays,
    drop_missing_join_keys,
)
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Transaction, TableLayout, Warehouse
from tunemart.streaming.runner import run_available_now, replay

HOURLY_PLAYS = "hourly_plays"
HOURLY_LISTENERS = "hourly_listeners"
TOP_SONGS = "top_songs"
SLIDE_COUNTS = "slide_counts"
COUNTED_PLAYS = "counted_plays"
LISTENING_SESSIONS = "listening_sessions"

WINDOW_HOURS, SLIDE_HOURS = 24, 6
SESSION_GAP_SECONDS = 1800


def _materialize_with_dates(
    df: DataFrame, timestamp_column: str
) -> tuple[DataFrame, set[date]]:
    """Materialize `df` and return it with the distinct dates in `timestamp_column`."""
    df, metrics = materialize_with_metrics(
        df, days=F.collect_set(F.col(timestamp_column).cast("date").cast("string"))
    )
    return df, set(map(date.fromisoformat, metrics["days"]))


def _shift_dates(days: set[date], *offsets: int) -> set[date]:
    return {day + timedelta(offset) for day in days for offset in offsets}


def merge_hourly_plays(plays: DataFrame, draft: Transaction) -> None:
    """Merge a batch into the play counts and exact distinct listener counts per hour and subscription level."""
    group_keys = {
        "hour_start": floor_time(F.col("start_time"), 3600),
        "level": empty_to_null(F.col("level")),
    }
    keyed_plays = plays.withColumns(group_keys)
    plays_per_user, days = _materialize_with_dates(
        keyed_plays.groupBy(*group_keys, "user_id").agg(F.count("*").alias("plays")),
        "hour_start",
    )

    listeners = plays_per_user.drop("plays")
    new_listeners = listeners.subtract(
        draft.read_or_empty(HOURLY_LISTENERS, listeners, days)
    )
    new_listeners = draft.append(
        HOURLY_LISTENERS, new_listeners, TableLayout("hour_start")
    )
    increments = union_all(
        [plays_per_user, new_listeners.withColumn("listeners", F.lit(1))],
        fill_missing=True,
    ).drop("user_id")
    totals = (
        increments.unionByName(draft.read_or_empty(HOURLY_PLAYS, increments, days))
        .groupBy(*group_keys)
        .agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners"))
    )
    draft.replace_parts(HOURLY_PLAYS, totals, TableLayout("hour_start"), days)


def merge_top_songs(plays: DataFrame, draft: Transaction, places: int = 5) -> None:
    """Deduplicate plays within and across batches, update the counts and re-rank the affected sliding windows."""
    incoming_plays, days = _materialize_with_dates(
        drop_missing_join_keys(plays)
        .select("user_id", "ts", *SONG_JOIN_KEY, "start_time")
        .distinct(),
        "start_time",
    )
    new_plays = incoming_plays.subtract(
        draft.read_or_empty(COUNTED_PLAYS, incoming_plays, days)
    )
    new_plays = draft.append(COUNTED_PLAYS, new_plays, TableLayout("start_time"))

    slide_start = floor_time(F.col("start_time"), SLIDE_HOURS * 3600)
    increments = new_plays.select(
        slide_start.alias("slide"),
        *SONG_JOIN_KEY,
        F.lit(1).cast("bigint").alias("plays"),
    )
    counts = (
        increments.unionByName(draft.read_or_empty(SLIDE_COUNTS, increments, days))
        .groupBy("slide", *SONG_JOIN_KEY)
        .agg(F.sum("plays").alias("plays"))
    )
    draft.replace_parts(SLIDE_COUNTS, counts, TableLayout("slide"), days)

    window_days = _shift_dates(days, -1, 0)
    affected_day = F.explode(
        array_literal([day.isoformat() for day in window_days], "array<date>")
    ).alias("day")
    rankings = _rank_songs_per_window(
        draft.read(SLIDE_COUNTS, _shift_dates(window_days, 0, 1)), places
    )
    rankings = rankings.join(
        draft.spark.range(1).select(affected_day),
        F.expr("date(window_start) = day"),
        "left_semi",
    )
    draft.replace_parts(TOP_SONGS, rankings, TableLayout("window_start"), window_days)


def _rank_songs_per_window(slide_counts: DataFrame, places: int) -> DataFrame:
    """Return the top N (`places`) songs per window, using the play counts of its four slide intervals.

    A song with less than a quarter of the Nth-ranked song's plays in every interval cannot reach the window's
    top N. Pruning those songs removes the long tail before the counts are exploded into windows.
    """
    offsets = range(0, WINDOW_HOURS, SLIDE_HOURS)
    top_counts = top_per_key(
        slide_counts.select("slide", "plays"), ["slide"], [F.desc("plays")], places
    )
    thresholds = materialize(
        top_counts.groupBy("slide").agg(F.min("plays").alias("last_place"))
    )
    candidates = slide_counts.join(thresholds, "slide").filter(
        f"plays * {len(offsets)} >= last_place"
    )

    window_starts = F.array(
        *(F.col("slide") - timedelta(hours=hours) for hours in offsets)
    )
    totals = (
        slide_counts.join(
            materialize(candidates.select(*SONG_JOIN_KEY).distinct()),
            SONG_JOIN_KEY,
            "left_semi",
        )
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", *SONG_JOIN_KEY)
        .agg(F.sum("plays").alias("plays"))
    )
    rankings = top_per_key(
        totals, ["window_start"], [F.desc("plays"), *SONG_JOIN_KEY], places
    )
    return rankings.select("window_start", "place", *SONG_JOIN_KEY, "plays")


def merge_sessions(plays: DataFrame, draft: Transaction) -> None:
    """Sessionize a batch of plays, extending or merging existing sessions where needed.

    Plays in the same time bucket, one session gap wide, always share a session and are pre-aggregated. This
    leaves at most 48 intervals per user per day, regardless of play volume.
    """
    intervals = plays.groupBy(
        "user_id", floor_time(F.col("start_time"), SESSION_GAP_SECONDS).alias("slot")
    ).agg(
        F.min("start_time").alias("first_played"),
        F.max("start_time").alias("last_played"),
        F.count("*").alias("plays"),
    )
    intervals, days = _materialize_with_dates(intervals.drop("slot"), "first_played")
    days = _shift_dates(days, -1, 0, 1)
    if days and LISTENING_SESSIONS in draft:
        days |= _get_overlapping_session_start_dates(
            draft.read(LISTENING_SESSIONS), days
        )
    existing_sessions = draft.read_or_empty(LISTENING_SESSIONS, intervals, days).select(
        *intervals.columns
    )
    date_columns = {
        f"{prefix}_day": F.col(f"{prefix}_played").cast("date")
        for prefix in ("first", "last")
    }
    sessions = _merge_session_intervals(
        intervals.unionByName(existing_sessions)
    ).withColumns(date_columns)
    draft.replace_parts(LISTENING_SESSIONS, sessions, TableLayout("first_played"), days)


def _get_overlapping_session_start_dates(
    sessions: DataFrame, days: set[date]
) -> set[date]:
    """Return the partition dates of sessions that start earlier and extend into `days`.

    Such a session spans midnight at the start of a contiguous range of those days. File statistics on the two
    date columns let this filter skip nearly all files.
    """
    range_starts = [
        F.lit(day.isoformat()).cast("date")
        for day in sorted(days - _shift_dates(days, 1))
    ]
    overlap_conditions = [
        (F.col("first_day") < start) & (F.col("last_day") >= start)
        for start in range_starts
    ]
    return {
        day
        for (day,) in sessions.filter(_any_of(overlap_conditions))
        .select("first_day")
        .distinct()
        .collect()
    }


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _merge_session_intervals(intervals: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_played", "last_played")
    max_previous_end = F.max("last_played").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(max_previous_end, F.col("first_played")) < SESSION_GAP_SECONDS
    )
    return (
        intervals.withColumn("opens", ~is_same_session.eqNullSafe(True))
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_played").alias("first_played"),
            F.max("last_played").alias("last_played"),
            F.sum("plays").alias("plays"),
        )
        .drop("session")
    )


# Maps each summary table to its merge function and the log columns it needs besides page, user_id and ts.
SUMMARIES = {
    HOURLY_PLAYS: (merge_hourly_plays, ["level"]),
    TOP_SONGS: (merge_top_songs, SONG_JOIN_KEY),
    LISTENING_SESSIONS: (merge_sessions, []),
}


def stream_summary(events: DataFrame, table: str, warehouse: Warehouse) -> None:
    """Update one of the `SUMMARIES` tables from a stream of log events."""
    merge_batch, extra_columns = SUMMARIES[table]
    plays = get_logged_plays(events).select(
        "user_id", "ts", "start_time", *extra_columns
    )
    run_available_now(plays, warehouse, table, merge_batch)


def _replay_summary(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse, (_, extra_columns) = Warehouse(spark), SUMMARIES[table]
    log_events = read_input(spark, data_dir, "log_events").select(
        *SOURCE_COLUMNS, "page", "user_id", "ts", *extra_columns
    )
    replay([log_events], lambda events: stream_summary(events, table, warehouse))
    return warehouse.read(table)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly play and listener counts per subscription level as events arrive."""
    return _replay_summary(spark, data_dir, HOURLY_PLAYS)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five most played songs per 24-hour sliding window, ignoring duplicate events."""
    return _replay_summary(spark, data_dir, TOP_SONGS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays as they arrive, using a 30-minute inactivity gap."""
    return _replay_summary(spark, data_dir, LISTENING_SESSIONS).drop(
        "first_day", "last_day"
    )
