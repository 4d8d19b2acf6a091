"""Detect stale dimension values by comparing stored rows with newer input.

Merges never update existing artist, song or time rows, so late-arriving corrections otherwise go unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.cleaning import format_key
from tunemart.model import ARTISTS, SONGS, TIME, Table
from tunemart.operators.joins import union_all
from tunemart.plans.dimensions import build_artists, build_songs, build_time_dimension
from tunemart.plans.records import read_valid_songs
from tunemart.sources.inputs import read_stored_star


def diff_column_values(table: Table, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare stored and fresh rows by key and return one row per differing column, with both values as strings."""
    stored_structs, fresh_structs = (
        df.select(table.key, F.struct(*table.attributes).alias(side))
        for side, df in (("stored", stored), ("fresh", fresh))
    )
    comparisons = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(
                F.col(side)[column].cast("string").alias(f"{side}_value")
                for side in ("stored", "fresh")
            ),
        )
        for column in table.attributes
    )
    key_value = format_key(stored, table.key).alias("key_value")
    return (
        stored_structs.join(fresh_structs, table.key)
        .filter("stored != fresh")
        .select(
            F.lit(table.name).alias("table_name"),
            key_value,
            F.inline(F.array(*comparisons)),
        )
        .filter("stored_value IS DISTINCT FROM fresh_value")
    )


def find_stale_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored artist and song values that differ from the catalogue, and incorrect time dimension fields."""
    star = read_stored_star(spark, data_dir)
    songs = read_valid_songs(spark, data_dir)
    stored_time = star[TIME.name].distinct()
    return union_all(
        [
            diff_column_values(ARTISTS, star[ARTISTS.name], build_artists(songs)),
            diff_column_values(SONGS, star[SONGS.name], build_songs(songs)),
            diff_column_values(
                TIME, stored_time, build_time_dimension(star[TIME.name])
            ),
        ]
    )
