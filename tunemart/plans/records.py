"""Filtering, validation and cleaning of play and song records, shared by all loads and reports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import staging_table
from tunemart.functions.cleaning import (
    IDENTIFIER_PATTERN,
    falsy_to_null,
    matches,
    strip_quotes,
)
from tunemart.functions.clock import event_time, is_epoch_millis
from tunemart.model import (
    ARTISTS,
    ID_LENGTH,
    LEVEL_LENGTH,
    SOURCE_COLUMNS,
    PLAY_PAGE,
    SONGS,
    USERS,
)
from tunemart.operators import rules
from tunemart.operators.rules import Rule
from tunemart.sources.inputs import read_input
from tunemart.staging.logs import build_log_stager
from tunemart.staging.songs import SONG_COLUMNS, build_song_stager
from tunemart.staging.stager import StagingResult

# Target data types for the catalogue's numeric columns.
TARGET_TYPES = {
    "year": SONGS.types["year"],
    "duration": SONGS.types["duration"],
    "artist_latitude": ARTISTS.types["latitude"],
    "artist_longitude": ARTISTS.types["longitude"],
}
PLAY_DETAILS = (
    "song",
    "artist",
    *USERS.attributes,
    "session_id",
    "location",
    "user_agent",
)

# Join key between plays and songs; `by_name` renames the catalogue columns to match.
SONG_JOIN_KEY = ["song", "artist"]

REJECTED_SONGS = "rejected_songs"
REJECTED_PLAYS = "rejected_plays"
REJECTED_STAGED_SONGS = "rejected_staged_songs"
REJECTED_STAGED_PLAYS = "rejected_staged_plays"
RECORD_QUARANTINES = (REJECTED_SONGS, REJECTED_PLAYS)
STAGING_QUARANTINES = (
    build_song_stager().quarantine_name,
    build_log_stager().quarantine_name,
    REJECTED_STAGED_SONGS,
    REJECTED_STAGED_PLAYS,
)


def song_rules() -> list[Rule]:
    id_columns = ("song_id", "artist_id")
    return [
        *(rules.non_empty(column) for column in id_columns),
        *(rules.max_length(column, ID_LENGTH) for column in id_columns),
        *(rules.fits(column, data_type) for column, data_type in TARGET_TYPES.items()),
    ]


def play_rules() -> list[Rule]:
    return [
        rules.digits("user_id"),
        rules.present("ts"),
        Rule("ts", "out_of_range", ~is_epoch_millis(F.col("ts"))),
        rules.max_length("level", LEVEL_LENGTH),
    ]


def staged_play_rules() -> list[Rule]:
    """Return the rules for staged plays. Staging has already validated the user id and timestamp."""
    return [rules.max_length("level", LEVEL_LENGTH), rules.digits("session_id")]


def unknowns_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: falsy_to_null(F.col(name), df.schema[name].dataType) for name in columns}
    )


def filter_play_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("page") == PLAY_PAGE)


def drop_guest_events(events: DataFrame) -> DataFrame:
    """Drop guest events, which have a null or empty user id."""
    return events.filter(F.col("user_id") != "")


def filter_candidate_plays(events: DataFrame) -> DataFrame:
    """Return the non-guest play events, which a load must either accept or reject."""
    return drop_guest_events(filter_play_events(events))


def user_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid user id and timestamp, cast ``user_id`` to bigint and add ``start_time``."""
    valid_events = events.filter(
        is_epoch_millis(F.col("ts")) & matches(F.col("user_id"), IDENTIFIER_PATTERN)
    )
    return valid_events.withColumns(
        {
            "user_id": F.col("user_id").try_cast("bigint"),
            "start_time": event_time(F.col("ts")),
        }
    )


def get_logged_plays(events: DataFrame) -> DataFrame:
    """Return the plays used in reports: those with a valid user id and timestamp, with other columns uncleaned."""
    return user_events(filter_play_events(events))


def clean_plays(plays: DataFrame) -> DataFrame:
    """Strip quotes from the user agent, convert empty values to null and select the columns to load."""
    unquoted = plays.withColumn("user_agent", strip_quotes(F.col("user_agent")))
    return unknowns_to_null(unquoted, PLAY_DETAILS).select(
        *SOURCE_COLUMNS, "user_id", "start_time", *PLAY_DETAILS
    )


def get_valid_plays(events: DataFrame) -> DataFrame:
    """Return the plays that pass validation, cleaned for loading."""
    return clean_plays(
        rules.filter_valid_rows(
            get_logged_plays(events), [rules.max_length("level", LEVEL_LENGTH)]
        )
    )


def rejected_plays(events: DataFrame) -> DataFrame:
    return rules.filter_invalid_rows(filter_candidate_plays(events), play_rules())


def conform_staged_plays(staged: DataFrame) -> DataFrame:
    """Return the staged plays that pass validation, with the same columns as `get_valid_plays`."""
    valid_df = rules.filter_valid_rows(staged, staged_play_rules()).select(
        *SOURCE_COLUMNS, "user_id", "start_time", *PLAY_DETAILS
    )
    return valid_df.withColumn("session_id", F.col("session_id").try_cast("bigint"))


def build_play_quarantine(staged: StagingResult) -> dict[str, DataFrame]:
    """Return the lines that failed staging and the plays that failed validation, keyed by quarantine table name."""
    return {
        **staged.quarantine,
        REJECTED_STAGED_PLAYS: rules.filter_invalid_rows(
            staged.accepted, staged_play_rules()
        ),
    }


def clean_songs(records: DataFrame) -> DataFrame:
    """Select the catalogue columns to load and convert unknown values to null, matching the staging output."""
    return unknowns_to_null(records.select("file_path", *SONG_COLUMNS), SONG_COLUMNS)


def conform_staged_songs(staged: DataFrame) -> DataFrame:
    """Return the staged songs that pass validation, with numeric columns cast to their target types."""
    casts = {
        column: F.col(column).try_cast(data_type)
        for column, data_type in TARGET_TYPES.items()
    }
    return rules.filter_valid_rows(staged, song_rules()).withColumns(casts)


def get_valid_songs(records: DataFrame) -> DataFrame:
    """Return the catalogue records that pass validation, cleaned and cast to their target types."""
    return conform_staged_songs(clean_songs(records))


def rejected_songs(records: DataFrame) -> DataFrame:
    return rules.filter_invalid_rows(records, song_rules())


def build_song_quarantine(staged: StagingResult) -> dict[str, DataFrame]:
    """Return the input that failed staging and the songs that failed validation, keyed by quarantine table name."""
    return {**staged.quarantine, REJECTED_STAGED_SONGS: rejected_songs(staged.accepted)}


def by_name(records: DataFrame) -> DataFrame:
    """Rename the catalogue's title and artist name columns to match `SONG_JOIN_KEY`."""
    return records.withColumnsRenamed({"title": "song", "artist_name": "artist"})


def drop_missing_join_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty song or artist, since they can never match."""
    return df.filter((F.col("song") != "") & (F.col("artist") != ""))


@dataclass(frozen=True)
class Batch:
    """The input to one load: valid songs, valid plays, and rejected records keyed by quarantine table name."""

    songs: DataFrame
    plays: DataFrame
    quarantine: Mapping[str, DataFrame]

    @classmethod
    def from_records(cls, records: DataFrame, events: DataFrame) -> Batch:
        """Build a batch from catalogue records and log events that are already parsed into columns."""
        quarantine = {
            REJECTED_SONGS: rejected_songs(records),
            REJECTED_PLAYS: rejected_plays(events),
        }
        return cls(get_valid_songs(records), get_valid_plays(events), quarantine)

    @classmethod
    def from_staging(cls, songs: StagingResult, plays: StagingResult) -> Batch:
        """Build a batch from the output of the song and log stagers."""
        quarantine = {**build_song_quarantine(songs), **build_play_quarantine(plays)}
        return cls(
            conform_staged_songs(songs.accepted),
            conform_staged_plays(plays.accepted),
            quarantine,
        )

    @contextmanager
    def staged(self) -> Iterator[Batch]:
        """Yield a batch whose songs, which feed three tables, are held in a staging table that is dropped on exit.

        The plays are too large to be worth staging: each table reads only the columns it needs from the source.
        """
        with staging_table(self.songs) as songs:
            yield replace(self, songs=songs)


def read_batch(spark: SparkSession, data_dir: str) -> Batch:
    return Batch.from_records(
        read_input(spark, data_dir, "song_records"),
        read_input(spark, data_dir, "log_events"),
    )


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_logged_plays(read_input(spark, data_dir, "log_events"))


def read_valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_plays(read_input(spark, data_dir, "log_events"))


def read_valid_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_songs(read_input(spark, data_dir, "song_records"))
