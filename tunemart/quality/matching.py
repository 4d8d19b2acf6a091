"""Normalized and fuzzy matching for plays with no exact catalogue match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.text import normal_form
from tunemart.model import SOURCE_COLUMNS
from tunemart.operators.edit_join import edit_distance_join
from tunemart.operators.joins import skew_join
from tunemart.operators.keyed import first_per_key
from tunemart.plans.records import (
    SONG_JOIN_KEY,
    by_name,
    drop_missing_join_keys,
    read_plays,
)
from tunemart.quality.catalogue import count_records_per_song
from tunemart.sources.inputs import read_input


def _get_unmatched_song_names(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return distinct (song, artist) keys with no exact match, so matching runs once per key rather than per play."""
    play_counts = (
        drop_missing_join_keys(plays)
        .groupBy(*SONG_JOIN_KEY)
        .agg(F.count("*").alias("plays"))
    )
    return play_counts.join(
        count_records_per_song(catalogue), SONG_JOIN_KEY, "left_anti"
    )


def find_normalized_matches(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return plays that match only after normalization, with the first match and the number of ``candidates``."""
    norm_keys = {
        f"normal_{column}": normal_form(F.col(column)) for column in SONG_JOIN_KEY
    }
    candidates = (
        by_name(catalogue)
        .withColumns(norm_keys)
        .select(*norm_keys, "file_path", "song_id", "artist_id")
    )
    lookup = first_per_key(
        candidates, list(norm_keys), ["file_path"], candidates=F.count("*")
    )
    unmatched = (
        _get_unmatched_song_names(plays, catalogue)
        .withColumns(norm_keys)
        .filter("normal_song != '' AND normal_artist != ''")
    )
    # Materialize the matches so Spark knows their size and can broadcast a small result instead of shuffling plays.
    matches = materialize(
        skew_join(unmatched, lookup, list(norm_keys)).select(
            *SONG_JOIN_KEY, "song_id", "artist_id", "candidates"
        )
    )
    return plays.join(matches, SONG_JOIN_KEY).select(
        *SOURCE_COLUMNS, "song_id", "artist_id", "candidates"
    )


def suggest_spelling_corrections(
    plays: DataFrame, catalogue: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched song, return the closest title by the same artist within edit distance `max_edits`."""
    records = drop_missing_join_keys(by_name(catalogue)).select(
        *SONG_JOIN_KEY, "file_path", "song_id"
    )
    titles = first_per_key(records, SONG_JOIN_KEY, ["file_path"]).withColumnRenamed(
        "song", "title"
    )
    candidates = edit_distance_join(
        _get_unmatched_song_names(plays, catalogue),
        titles,
        ["artist"],
        "song",
        "title",
        max_edits,
    )
    best_matches = first_per_key(candidates, SONG_JOIN_KEY, ["distance", "file_path"])
    return best_matches.select(*SONG_JOIN_KEY, "title", "song_id", "distance", "plays")


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays that differ from the catalogue only in case, whitespace or Unicode normalization form."""
    return find_normalized_matches(
        read_plays(spark, data_dir), read_input(spark, data_dir, "song_records")
    )


def match_misspelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue song for each misspelled title."""
    return suggest_spelling_corrections(
        read_plays(spark, data_dir), read_input(spark, data_dir, "song_records")
    )
