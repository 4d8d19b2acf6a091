"""Incremental load of the full star schema from two streams: song files and log lines.

A play may arrive long before its song, and a re-catalogued song produces additional facts for earlier plays. Neither
side of the join can ever be evicted, so both are stored in warehouse tables rather than in streaming state. Each batch
joins its new plays to all songs, and its new songs to the earlier plays.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, run_concurrently
from tunemart.model import PLAY_ORDER, SONGPLAYS, USERS
from tunemart.operators.keyed import last_per_key
from tunemart.operators.numbering import number_rows
from tunemart.plans.dimensions import dimensions_from
from tunemart.plans.exports import denormalize_facts
from tunemart.plans.facts import (
    LINEAGE_COLUMNS,
    MATCHED_COLUMNS,
    offset_fact_ids,
    match_plays,
)
from tunemart.plans.full_load import staged_batch
from tunemart.plans.incremental import merge_tables, prepare_tables
from tunemart.plans.publishing import merge_by_bucket, read_star
from tunemart.plans.records import Batch, drop_missing_join_keys
from tunemart.sources.inputs import read_raw_input
from tunemart.sources.warehouse import Transaction, Warehouse
from tunemart.streaming.runner import run_available_now, replay

ARRIVED_SONGS = "arrived_songs"
ARRIVED_PLAYS = "arrived_plays"
LATEST_PLAYS = "latest_plays"
FACT_LINEAGE = "songplay_lineage"


def keep_star(
    song_files: DataFrame, log_lines: DataFrame, warehouse: Warehouse, zone: str = "UTC"
) -> None:
    """Merge new data from both streams into the star schema. Each batch is audited and committed atomically."""

    def process_batch(raw_batch: DataFrame, draft: Transaction) -> None:
        is_song = F.col("line_no").isNull()
        with staged_batch(
            draft.spark, raw_batch.filter(is_song), raw_batch.filter(~is_song), zone
        ) as batch:
            _merge_batch(batch, draft)

    run_available_now(
        song_files.unionByName(log_lines, allowMissingColumns=True),
        warehouse,
        "star",
        process_batch,
    )


def _merge_batch(batch: Batch, draft: Transaction) -> None:
    songs = batch.songs.select(*MATCHED_COLUMNS)
    plays = drop_missing_join_keys(batch.plays).drop(
        "first_name", "last_name", "gender"
    )
    new_play_matches = match_plays(
        plays, draft.read_or_empty(ARRIVED_SONGS, songs).unionByName(songs)
    )
    new_song_matches = match_plays(draft.read_or_empty(ARRIVED_PLAYS, plays), songs)
    matches = (
        new_play_matches
        if songs.isEmpty()
        else new_play_matches.unionByName(new_song_matches)
    )

    dimensions = {
        **dimensions_from(batch),
        USERS.name: _get_latest_users(batch.plays, draft),
    }
    incoming_tables = prepare_tables(
        dimensions, lambda: offset_fact_ids(draft, number_rows(matches, SONGPLAYS.key))
    )
    facts = incoming_tables[SONGPLAYS.name]
    state_tables = {
        ARRIVED_SONGS: songs,
        ARRIVED_PLAYS: plays,
        FACT_LINEAGE: facts.select(*LINEAGE_COLUMNS, SONGPLAYS.key),
    }
    run_concurrently(
        draft.spark,
        partial(
            merge_tables,
            draft,
            {**incoming_tables, SONGPLAYS.name: facts.drop(*LINEAGE_COLUMNS)},
            batch.quarantine,
        ),
        partial(draft.append_all, state_tables),
    )


def _get_latest_users(plays: DataFrame, draft: Transaction) -> DataFrame:
    """Update `LATEST_PLAYS` and return the batch's users as of their latest play, which may be from an earlier batch."""
    get_latest_plays = partial(last_per_key, keys=[USERS.key], order=PLAY_ORDER)
    incoming_df = materialize(
        get_latest_plays(plays.select(*USERS.columns, *PLAY_ORDER))
    )
    merged_df = merge_by_bucket(
        draft,
        LATEST_PLAYS,
        USERS.key,
        incoming_df,
        lambda existing_df: get_latest_plays(existing_df.union(incoming_df)),
    )
    return USERS.conform(merged_df.join(incoming_df, USERS.key, "left_semi"))


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream songs and plays into all five star schema tables and return the denormalized facts with their lineage."""
    warehouse = Warehouse(spark)
    inputs = [
        read_raw_input(spark, data_dir, name) for name in ("song_files", "log_lines")
    ]
    replay(inputs, partial(keep_star, warehouse=warehouse))
    snapshot = warehouse.snapshot()
    facts_with_lineage = denormalize_facts(read_star(snapshot)).join(
        snapshot.read(FACT_LINEAGE), SONGPLAYS.key
    )
    return facts_with_lineage.select(
        *LINEAGE_COLUMNS,
        *SONGPLAYS.columns,
        "title",
        "artist_name",
        "user_level",
        "week",
    )
