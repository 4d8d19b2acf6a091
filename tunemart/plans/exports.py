"""Export jobs: a denormalized table for analysts, TSV files for bulk loading, and catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.cleaning import zero_to_null
from tunemart.functions.clock import format_timestamp
from tunemart.model import ARTISTS, SOURCE_COLUMNS, SONGPLAYS, SONGS, TIME, USERS, Star
from tunemart.operators.joins import skew_join
from tunemart.plans.records import read_plays
from tunemart.plans.serving import publish_star
from tunemart.sources.delimited import read_tsv, write_tsv
from tunemart.sources.inputs import read_stored_star
from tunemart.sources.warehouse import Warehouse


def denormalize_facts(star: Star) -> DataFrame:
    """Left join the fact table to its dimensions, returning exactly one row per fact.

    Narrow dimensions are joined first so that long string columns go through as few shuffles as possible.
    """
    # Loads that appended without checking for existing keys may have left duplicate timestamps.
    time_dim = star[TIME.name].distinct()
    users = star[USERS.name].withColumnRenamed("level", "user_level")
    songs = star[SONGS.name].drop("artist_id").withColumnRenamed("year", "song_year")
    artists = star[ARTISTS.name].withColumnsRenamed(
        {name: f"artist_{name}" for name in ARTISTS.attributes}
    )
    return (
        skew_join(star[SONGPLAYS.name], time_dim, [TIME.key], "left")
        .join(users, USERS.key, "left")
        .join(songs, SONGS.key, "left")
        .join(artists, ARTISTS.key, "left")
    )


def songplays_wide(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the stored star schema as a single denormalized table."""
    wide_df = denormalize_facts(read_stored_star(spark, data_dir)).select(
        *("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id"),
        *("gender", "user_level"),
        *("title", "duration", "song_year"),
        *("artist_name", "artist_location"),
        *("hour", "week", "weekday"),
    )
    return Warehouse(spark, target).publish("songplays_wide", wide_df)


def write_delimited(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the plays as TSV files and return the data read back from them."""
    plays = read_plays(spark, data_dir).select(
        *SOURCE_COLUMNS,
        *("song", "artist", "user_id", "level"),
        zero_to_null(F.col("session_id")).alias("session_id"),
        *("location", "user_agent"),
        format_timestamp(F.col("start_time")).alias("start_time"),
    )
    output_dir = f"{Warehouse(spark, target).root}/exports/plays-{uuid.uuid4().hex}"
    write_tsv(plays, output_dir)
    return read_tsv(spark, output_dir, plays.schema)


def export_to_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Copy the stored star schema into a catalog namespace (a new one by default) and return its fact table."""
    namespace = namespace or f"star_{uuid.uuid4().hex}"
    publish_star(
        spark,
        read_stored_star(spark, data_dir),
        namespace,
        Warehouse(spark, target).root,
    )
    return spark.table(f"`{namespace}`.{SONGPLAYS.name}").select(*SONGPLAYS.columns)
