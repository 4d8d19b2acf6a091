"""Build the four dimension tables from valid songs and valid plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.clock import calendar_fields, utc_to_local
from tunemart.model import ARTISTS, PLAY_ORDER, SONGS, TIME, USERS, Star
from tunemart.operators.keyed import first_per_key, last_per_key
from tunemart.plans import records
from tunemart.plans.publishing import publish_table
from tunemart.plans.records import REJECTED_PLAYS, REJECTED_SONGS, Batch
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Warehouse


def build_artists(songs_df: DataFrame) -> DataFrame:
    """Deduplicate artists, keeping the first record by file path. Nulls are not filled from later records."""
    attribute_columns = (
        F.col(f"artist_{name}").alias(name) for name in ARTISTS.attributes
    )
    artists_df = songs_df.select(ARTISTS.key, *attribute_columns, "file_path")
    return ARTISTS.conform(first_per_key(artists_df, [ARTISTS.key], ["file_path"]))


def get_first_song_records(songs_df: DataFrame) -> DataFrame:
    """Return the first record by file path for each song ID, with the song dimension's columns and ``file_path``."""
    return first_per_key(
        SONGS.conform(songs_df, "file_path"), [SONGS.key], ["file_path"]
    )


def build_songs(songs_df: DataFrame) -> DataFrame:
    """Deduplicate songs by ID, keeping the first record by file path."""
    return get_first_song_records(songs_df).drop("file_path")


def build_users(plays_df: DataFrame) -> DataFrame:
    """Return one row per user, with all attributes taken from their latest play."""
    return USERS.conform(
        last_per_key(
            plays_df.select(*USERS.columns, *PLAY_ORDER), [USERS.key], PLAY_ORDER
        )
    )


def build_time_dimension(plays_df: DataFrame) -> DataFrame:
    """Return one row per distinct second with a play. Calendar fields are derived after deduplication."""
    return _with_calendar(plays_df.select(TIME.key).distinct())


def _with_calendar(timestamps_df: DataFrame, *extra_columns: str) -> DataFrame:
    return TIME.conform(
        timestamps_df.withColumns(calendar_fields(F.col(TIME.key))), *extra_columns
    )


def dimensions_from(batch: Batch) -> Star:
    return {
        ARTISTS.name: build_artists(batch.songs),
        SONGS.name: build_songs(batch.songs),
        USERS.name: build_users(batch.plays),
        TIME.name: build_time_dimension(batch.plays),
    }


def build_local_time_dimension(plays_df: DataFrame, zone: str) -> DataFrame:
    """Build the time dimension in time zone `zone`, with counts of ``plays`` and distinct ``instants`` per second.

    During the repeated hour when daylight saving time ends, one row can represent two UTC instants.
    """
    local_df = plays_df.select(
        F.col(TIME.key).alias("instant"),
        utc_to_local(F.col(TIME.key), zone).alias(TIME.key),
    )
    instant_count = F.when(F.min("instant") == F.max("instant"), 1).otherwise(2)
    timestamps_df = local_df.groupBy(TIME.key).agg(
        F.count("*").alias("plays"), instant_count.alias("instants")
    )
    return _with_calendar(timestamps_df, "plays", "instants")


def dim_artists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the artist dimension from the catalogue."""
    catalogue_df = read_input(spark, data_dir, "song_records")
    artists_df = build_artists(records.get_valid_songs(catalogue_df))
    quarantine = {REJECTED_SONGS: records.rejected_songs(catalogue_df)}
    return publish_table(Warehouse(spark, target), ARTISTS, artists_df, quarantine)


def dim_songs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the song dimension from the catalogue."""
    catalogue_df = read_input(spark, data_dir, "song_records")
    songs_df = build_songs(records.get_valid_songs(catalogue_df))
    quarantine = {REJECTED_SONGS: records.rejected_songs(catalogue_df)}
    return publish_table(Warehouse(spark, target), SONGS, songs_df, quarantine)


def dim_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the user dimension from the event log."""
    events_df = read_input(spark, data_dir, "log_events")
    users_df = build_users(records.get_valid_plays(events_df))
    quarantine = {REJECTED_PLAYS: records.rejected_plays(events_df)}
    return publish_table(Warehouse(spark, target), USERS, users_df, quarantine)


def dim_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the time dimension from the event log, in UTC."""
    return publish_table(
        Warehouse(spark, target),
        TIME,
        build_time_dimension(records.read_valid_plays(spark, data_dir)),
    )


def epoch_to_local_time(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return the time dimension in a local time zone, showing where daylight saving maps two instants to one row."""
    return build_local_time_dimension(records.read_plays(spark, data_dir), zone)
