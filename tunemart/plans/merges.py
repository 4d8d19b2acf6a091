"""Jobs that merge a batch into a single dimension. Each publishes the merged table without modifying its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.model import ARTISTS, SOURCE_COLUMNS, SONGS, TIME, USERS
from tunemart.operators.keyed import (
    first_per_key,
    insert_if_absent,
    last_per_key,
    upsert,
)
from tunemart.plans import records
from tunemart.plans.dimensions import (
    build_artists,
    build_songs,
    build_time_dimension,
    build_users,
)
from tunemart.plans.publishing import publish_table
from tunemart.plans.records import REJECTED_SONGS
from tunemart.sources.inputs import read_input, read_raw_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.delimited import build_song_tsv_stager
from tunemart.staging.logs import build_log_stager
from tunemart.staging.stager import lines_to_raw_input


def replay_users(existing: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the users table as if each log file had been upserted as a separate batch, in path order.

    The last file containing a user takes precedence, so a single pass is equivalent to running every upsert.
    ``source_file`` is that file, and ``stale`` flags users for whom it overwrote data from a more recent play.
    """
    order_by = ["file_path", "start_time", "line_no"]
    last_plays = last_per_key(
        plays.select(*USERS.columns, *order_by),
        [USERS.key],
        order_by,
        newest=F.max("start_time"),
    )
    is_stale = F.col("newest") > F.col("start_time")
    incoming = last_plays.select(
        *USERS.columns, F.col("file_path").alias("source_file"), is_stale.alias("stale")
    )
    return (
        upsert(existing, incoming, [USERS.key]).drop("outcome").fillna({"stale": False})
    )


def upsert_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert users from the event log into the users dimension."""
    incoming = build_users(records.read_valid_plays(spark, data_dir))
    merged = upsert(read_input(spark, data_dir, "stored_users"), incoming, [USERS.key])
    return publish_table(Warehouse(spark, target), USERS, merged, audited=True)


def replay_user_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert users in log file order and flag those overwritten with stale data by a late-arriving file."""
    replayed = replay_users(
        read_input(spark, data_dir, "stored_users"),
        records.read_valid_plays(spark, data_dir),
    )
    return publish_table(Warehouse(spark, target), USERS, replayed)


def merge_songs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new songs from the catalogue, leaving existing rows unchanged."""
    catalogue = read_input(spark, data_dir, "song_records")
    existing = read_input(spark, data_dir, "stored_songs")
    merged = insert_if_absent(
        existing, build_songs(records.get_valid_songs(catalogue)), [SONGS.key]
    )
    quarantine = {REJECTED_SONGS: records.rejected_songs(catalogue)}
    return publish_table(Warehouse(spark, target), SONGS, merged, quarantine)


def merge_artists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new artists from the catalogue, leaving existing rows unchanged."""
    catalogue = read_input(spark, data_dir, "song_records")
    existing = read_input(spark, data_dir, "stored_artists")
    merged = insert_if_absent(
        existing, build_artists(records.get_valid_songs(catalogue)), [ARTISTS.key]
    )
    quarantine = {REJECTED_SONGS: records.rejected_songs(catalogue)}
    return publish_table(Warehouse(spark, target), ARTISTS, merged, quarantine)


def merge_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the time dimension and insert new timestamps from the event log."""
    existing = read_input(spark, data_dir, "stored_time").distinct()
    merged = insert_if_absent(
        existing,
        build_time_dimension(records.read_valid_plays(spark, data_dir)),
        [TIME.key],
    )
    return publish_table(Warehouse(spark, target), TIME, merged)


def merge_delimited_songs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new songs from TSV input, keeping the first line for each song id."""
    stager = build_song_tsv_stager()
    existing = read_input(spark, data_dir, "stored_songs")
    with stager.scope(
        lines_to_raw_input(read_input(spark, data_dir, "song_tsv_lines"))
    ) as staged:
        songs = records.conform_staged_songs(
            records.unknowns_to_null(staged.accepted, stager.columns)
        )
        incoming = SONGS.conform(
            first_per_key(
                SONGS.conform(songs, *SOURCE_COLUMNS), [SONGS.key], SOURCE_COLUMNS
            )
        )
        merged = insert_if_absent(existing, incoming, [SONGS.key])
        return publish_table(
            Warehouse(spark, target),
            SONGS,
            merged,
            records.build_song_quarantine(staged),
        )


def upsert_users_from_raw_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the users dimension directly from raw log lines."""
    stager = build_log_stager()
    existing = read_input(spark, data_dir, "stored_users")
    with stager.scope(
        lines_to_raw_input(read_raw_input(spark, data_dir, "log_lines"))
    ) as staged:
        merged = upsert(
            existing,
            build_users(records.conform_staged_plays(staged.accepted)),
            [USERS.key],
        )
        return publish_table(
            Warehouse(spark, target),
            USERS,
            merged,
            records.build_play_quarantine(staged),
        )
