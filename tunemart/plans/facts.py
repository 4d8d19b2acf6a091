"""Build the fact table by resolving plays to song and artist ids on title and artist name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, run_concurrently, scratch_block
from tunemart.model import SOURCE_COLUMNS, SONGPLAYS
from tunemart.operators.joins import skew_join
from tunemart.operators.numbering import number_rows
from tunemart.plans import records
from tunemart.plans.layout import get_layout
from tunemart.plans.publishing import publish_table
from tunemart.plans.records import SONG_JOIN_KEY, by_name
from tunemart.sources.inputs import read_raw_input
from tunemart.sources.warehouse import Transaction, Warehouse
from tunemart.staging.songs import build_song_stager
from tunemart.staging.stager import json_files_to_raw_input

# The source log line and song file, which together uniquely identify a fact.
LINEAGE_COLUMNS = (*SOURCE_COLUMNS, "song_path")
# The song record columns required for matching.
MATCHED_COLUMNS = ("title", "artist_name", "song_id", "artist_id", "file_path")


def match_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Join plays to songs on exact title and artist name, returning facts with lineage but no surrogate key.

    Duplicate catalogue records fan out the matching plays. Neither side is aggregated before the join, so
    adaptive query execution can broadcast a small catalogue or else split the skewed partitions of popular songs.
    """
    catalogue = by_name(songs).select(
        *SONG_JOIN_KEY, "song_id", "artist_id", F.col("file_path").alias("song_path")
    )
    return plays.join(catalogue, SONG_JOIN_KEY).select(
        *LINEAGE_COLUMNS, *SONGPLAYS.attributes
    )


def find_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the plays that have no matching song record."""
    song_keys = by_name(songs).select(*SONG_JOIN_KEY).distinct()
    return skew_join(plays, song_keys, SONG_JOIN_KEY, "left_anti").select(
        *plays.columns
    )


def facts_from(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the fact table with surrogate keys starting at 1."""
    return number_rows(match_plays(plays, songs).drop(*LINEAGE_COLUMNS), SONGPLAYS.key)


def offset_fact_ids(
    txn: Transaction, facts: DataFrame, table_name: str = SONGPLAYS.name
) -> DataFrame:
    """Offset 1-based fact ids by the maximum id in the target table."""
    max_id = (
        txn.read(table_name).agg(F.max(SONGPLAYS.key)).first()[0]
        if table_name in txn
        else None
    )
    return facts.withColumn(SONGPLAYS.key, F.col(SONGPLAYS.key) + (max_id or 0))


def append_facts(
    txn: Transaction, facts: DataFrame, table_name: str = SONGPLAYS.name
) -> DataFrame:
    """Append facts, offsetting their 1-based ids past the existing ones, and return the written rows.

    The table's primary key stays unique as long as it is unique within the appended rows.
    """
    return txn.append(
        table_name, offset_fact_ids(txn, facts, table_name), get_layout(SONGPLAYS.name)
    )


def filter_facts_with_artist(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("artist_id").isNotNull())


def count_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the fact count as ``matched_plays``, pre-aggregating both sides by join key to avoid fan-out."""
    play_counts = plays.groupBy(*SONG_JOIN_KEY).agg(F.count("*").alias("plays"))
    song_counts = (
        by_name(songs)
        .groupBy(*SONG_JOIN_KEY)
        .agg(F.count("artist_id").alias("records"))
    )
    total = F.sum(F.col("plays") * F.col("records"))
    return play_counts.join(song_counts, SONG_JOIN_KEY).agg(
        F.coalesce(total, F.lit(0)).alias("matched_plays")
    )


def fact_songplays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fact table from the event log and the song catalogue."""
    batch = records.read_batch(spark, data_dir)
    with scratch_block():
        facts = facts_from(batch.plays, batch.songs)
        return publish_table(
            Warehouse(spark, target), SONGPLAYS, facts, batch.quarantine, audited=True
        )


def count_matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that a load would resolve to a catalogue artist, without running the load."""
    return count_matches(
        records.read_valid_plays(spark, data_dir),
        records.read_valid_songs(spark, data_dir),
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless fact ids in event-time order and return them with the lineage columns."""
    facts = match_plays(
        records.read_valid_plays(spark, data_dir),
        records.read_valid_songs(spark, data_dir),
    )
    order_by = ["start_time", *LINEAGE_COLUMNS]
    return number_rows(facts.select(*order_by), SONGPLAYS.key, order_by)


def rematch_late_songs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join unmatched plays to late-arriving songs, and publish the recovered facts and the still unmatched plays."""
    plays = records.read_valid_plays(spark, data_dir)
    staged = build_song_stager().stage(
        json_files_to_raw_input(read_raw_input(spark, data_dir, "song_files"))
    )
    unmatched, late_songs = run_concurrently(
        spark,
        lambda: materialize(
            find_unmatched_plays(plays, records.read_valid_songs(spark, data_dir))
        ),
        lambda: records.conform_staged_songs(materialize(staged.accepted)),
    )
    txn = Warehouse(spark, target).draft()
    written = txn.replace_all(
        {
            "recovered_songplays": match_plays(unmatched, late_songs),
            "waiting_plays": find_unmatched_plays(unmatched, late_songs),
        }
    )
    txn.commit()
    return written["recovered_songplays"].select(
        *LINEAGE_COLUMNS, *SONGPLAYS.also_required
    )
