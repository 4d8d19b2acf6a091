"""Streaming loads for staging and star schema tables, using the same transformations as the batch loads."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, scratch_block, staging_table
from tunemart.model import PLAY_ORDER, SONGS, USERS
from tunemart.operators.keyed import anti_join, last_per_key, upsert
from tunemart.plans import records
from tunemart.plans.dimensions import get_first_song_records
from tunemart.plans.facts import MATCHED_COLUMNS, match_plays
from tunemart.plans.layout import get_layout
from tunemart.plans.publishing import merge_by_bucket
from tunemart.plans.records import REJECTED_PLAYS, REJECTED_SONGS
from tunemart.sources.files import (
    add_line_numbers,
    list_ignored_files,
    scan_lines,
    scan_listed_lines,
)
from tunemart.sources.inputs import read_input, read_raw_input
from tunemart.sources.warehouse import COMPACT, Transaction, TableLayout, Warehouse
from tunemart.staging.logs import build_log_stager
from tunemart.staging.stager import Stager, lines_to_raw_input
from tunemart.streaming.runner import run_available_now, replay

# These tables have more columns than their star schema counterparts. Distinct names let both share a warehouse.
STREAMED_FACTS = "streamed_songplays"
STREAMED_SONGS = "streamed_songs"
STREAMED_USERS = "streamed_users"


def _stage_batch(stager: Stager, lines: DataFrame, draft: Transaction) -> None:
    with stager.scope(lines_to_raw_input(lines)) as staged:
        tables = {
            stager.table_name: staged.accepted,
            stager.quarantine_name: staged.rejected,
        }
        draft.append_all(tables, {stager.quarantine_name: COMPACT})


def stream_to_staging(lines: DataFrame, stager: Stager, warehouse: Warehouse) -> None:
    """Append a stream of numbered lines to the staging and quarantine tables."""
    run_available_now(
        lines, warehouse, stager.table_name, partial(_stage_batch, stager)
    )


def stage_new_files(
    root: str, stager: Stager, warehouse: Warehouse, files_per_batch: int = 1000
) -> None:
    """Stage the JSON Lines files added under `root` since the last run.

    Paths that Spark's streaming file source ignores are loaded in an extra batch and tracked in a separate table.
    """
    stream = scan_lines(warehouse.spark, root, "*.json", files_per_batch)
    run_available_now(
        stream,
        warehouse,
        stager.table_name,
        lambda batch, draft: _stage_batch(stager, add_line_numbers(batch), draft),
    )

    draft = warehouse.draft()
    tracking_table = f"{stager.table_name}_overlooked_files"
    with scratch_block():
        ignored_files = list_ignored_files(warehouse.spark, root, "*.json")
        new_files = anti_join(
            ignored_files,
            draft.read_or_empty(tracking_table, ignored_files),
            ["file_path"],
        )
        if not new_files.isEmpty():
            _stage_batch(
                stager,
                add_line_numbers(
                    scan_listed_lines(
                        draft.append(tracking_table, new_files, COMPACT), root
                    )
                ),
                draft,
            )
            draft.commit()


def stream_facts(events: DataFrame, catalogue: DataFrame, warehouse: Warehouse) -> None:
    """Join an event stream to a static catalogue and append the resulting facts, keyed by their lineage."""
    with _fact_stream_writer(catalogue, warehouse) as write_facts:
        write_facts(events)


@contextmanager
def _fact_stream_writer(
    catalogue: DataFrame, warehouse: Warehouse
) -> Iterator[Callable[[DataFrame], None]]:
    """Yield a fact stream writer, validating the catalogue once for all batches processed in the context."""

    def append_batch(batch: DataFrame, draft: Transaction) -> None:
        quarantine = {REJECTED_PLAYS: records.rejected_plays(batch)}
        if REJECTED_SONGS not in draft:
            quarantine[REJECTED_SONGS] = records.rejected_songs(catalogue)
        draft.append_all(
            {
                STREAMED_FACTS: match_plays(records.get_valid_plays(batch), songs),
                **quarantine,
            },
            {
                STREAMED_FACTS: TableLayout("start_time", "month"),
                **dict.fromkeys(quarantine, COMPACT),
            },
        )

    with staging_table(
        records.get_valid_songs(catalogue).select(*MATCHED_COLUMNS)
    ) as songs:
        yield lambda events: run_available_now(
            events, warehouse, STREAMED_FACTS, append_batch
        )


def keep_users(events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each user's attributes from their latest play, along with ``last_played`` and a ``plays`` count.

    The streaming state holds one row per user, so late plays are counted without overwriting newer attributes.
    The table is hash-bucketed by user ID, and each batch rewrites only the affected buckets.
    """
    plays = records.get_valid_plays(events).select(*USERS.columns, *PLAY_ORDER)
    latest_plays = last_per_key(plays, [USERS.key], PLAY_ORDER, plays=F.count("*"))
    user_updates = latest_plays.select(
        *USERS.columns, F.col("start_time").alias("last_played"), "plays"
    )

    def upsert_batch(batch: DataFrame, draft: Transaction) -> None:
        updates_df, key = materialize(batch), USERS.key
        merge_by_bucket(
            draft,
            STREAMED_USERS,
            key,
            updates_df,
            lambda existing_df: upsert(existing_df, updates_df, [key]).drop("outcome"),
        )

    run_available_now(
        user_updates, warehouse, STREAMED_USERS, upsert_batch, mode="update"
    )


def stream_songs(song_records: DataFrame, warehouse: Warehouse) -> None:
    """Insert the first valid record for each new song ID, along with its ``source_file``."""

    def insert_batch(batch: DataFrame, draft: Transaction) -> None:
        incoming_songs = get_first_song_records(
            records.get_valid_songs(batch)
        ).withColumnRenamed("file_path", "source_file")
        new_songs = anti_join(
            incoming_songs,
            draft.read_or_empty(STREAMED_SONGS, incoming_songs),
            [SONGS.key],
        )
        draft.append_all(
            {STREAMED_SONGS: new_songs, REJECTED_SONGS: records.rejected_songs(batch)},
            {STREAMED_SONGS: get_layout(SONGS.name), REJECTED_SONGS: COMPACT},
        )

    run_available_now(song_records, warehouse, STREAMED_SONGS, insert_batch)


def stream_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw logs as a stream, producing the same rows as the batch job."""
    warehouse = Warehouse(spark)
    stager = build_log_stager()
    replay(
        [read_raw_input(spark, data_dir, "log_lines")],
        lambda lines: stream_to_staging(lines, stager, warehouse),
    )
    return warehouse.read(stager.table_name)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build songplay facts from a stream of play events."""
    warehouse = Warehouse(spark)
    with _fact_stream_writer(
        read_input(spark, data_dir, "song_records"), warehouse
    ) as write_facts:
        replay([read_input(spark, data_dir, "log_events")], write_facts)
    return warehouse.read(STREAMED_FACTS)


def stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the user dimension from a stream of play events."""
    warehouse = Warehouse(spark)
    replay(
        [read_input(spark, data_dir, "log_events")],
        lambda events: keep_users(events, warehouse),
    )
    return warehouse.read(STREAMED_USERS)


def stream_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new songs into the song dimension from a stream of catalogue records."""
    warehouse = Warehouse(spark)
    replay(
        [read_input(spark, data_dir, "song_records")],
        lambda song_records: stream_songs(song_records, warehouse),
    )
    return warehouse.read(STREAMED_SONGS)
