"""Individual load steps, for debugging where a record was dropped or a value was changed.

These steps write no output. Rows keep their source file and line number for lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions import cleaning, clock
from tunemart.model import SOURCE_COLUMNS
from tunemart.plans import records
from tunemart.plans.dimensions import get_first_song_records
from tunemart.plans.facts import filter_facts_with_artist, match_plays
from tunemart.sources.inputs import read_input
from tunemart.staging.songs import SONG_COLUMNS


def _select_play_columns(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    return records.read_plays(spark, data_dir).select(
        *SOURCE_COLUMNS, *(expr.alias(name) for name, expr in exprs.items())
    )


def _select_play_calendar_fields(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    fields = clock.calendar_fields(F.col("start_time"))
    return _select_play_columns(
        spark,
        data_dir,
        start_time=F.col("start_time"),
        **{name: fields[name] for name in names},
    )


def song_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine song catalogue fields used by the load."""
    return read_input(spark, data_dir, "song_records").select(
        "file_path", *SONG_COLUMNS
    )


def cleaned_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalogue's placeholders for unknown values (empty strings and zeros) with null."""
    return records.clean_songs(read_input(spark, data_dir, "song_records"))


def winning_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record that the dimension keeps for each song ID, with its source file."""
    return get_first_song_records(records.read_valid_songs(spark, data_dir))


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter log events to song plays."""
    return records.filter_play_events(read_input(spark, data_dir, "log_events"))


def member_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter log events to those with a user ID."""
    return records.drop_guest_events(read_input(spark, data_dir, "log_events"))


def parsed_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's raw user ID and its parsed numeric value, which is null if the ID is invalid."""
    candidates = records.filter_candidate_plays(
        read_input(spark, data_dir, "log_events")
    )
    raw_id = F.col("user_id")
    return candidates.select(
        *SOURCE_COLUMNS,
        raw_id.alias("logged_id"),
        cleaning.parse_identifier(raw_id).alias("user_id"),
    )


def unquoted_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's user agent without the surrounding quotes that some collectors add."""
    return _select_play_columns(
        spark, data_dir, user_agent=cleaning.strip_quotes(F.col("user_agent"))
    )


def play_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's timestamp in epoch milliseconds and rounded to epoch seconds."""
    return _select_play_columns(
        spark,
        data_dir,
        ts=F.col("ts"),
        epoch_second=clock.round_epoch_millis(F.col("ts")),
    )


def play_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's start time in the string format used by exports and reports."""
    return _select_play_columns(
        spark, data_dir, start_time=clock.format_timestamp(F.col("start_time"))
    )


def play_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day, month and year of each play."""
    return _select_play_calendar_fields(spark, data_dir, "hour", "day", "month", "year")


def play_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's ISO week and calendar year. Around New Year, the week may belong to an adjacent year."""
    return _select_play_calendar_fields(spark, data_dir, "week", "year")


def play_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each play falls on a weekday."""
    return _select_play_calendar_fields(spark, data_dir, "weekday")


def cleaned_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid plays used to build the tables, with their calendar fields."""
    return records.read_valid_plays(spark, data_dir).withColumns(
        clock.calendar_fields(F.col("start_time"))
    )


def matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows before surrogate keys are assigned, each with its source log line and song file."""
    return match_plays(
        records.read_valid_plays(spark, data_dir),
        records.read_valid_songs(spark, data_dir),
    )


def attributed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays against the full catalogue, including invalid records, and keep those that resolve to an artist."""
    catalogue = records.clean_songs(read_input(spark, data_dir, "song_records"))
    return filter_facts_with_artist(
        match_plays(records.read_valid_plays(spark, data_dir), catalogue)
    )


def stored_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored time dimension, deduplicated as it is for merges and joins."""
    return read_input(spark, data_dir, "stored_time").distinct()
