"""Physical layout of the star schema tables. Partitioning, clustering and Bloom filters take the place of indexes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import run_concurrently
from tunemart.functions.cleaning import format_key
from tunemart.model import RELATIONSHIPS, SONGPLAYS, SONGS
from tunemart.operators.joins import union_all
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import (
    DAY_COLUMN,
    UNORDERED,
    TableLayout,
    Snapshot,
    Warehouse,
)

LAYOUTS = {
    # Time lookups scan a single day. Artist and song lookups scan about one row group per day, since plays
    # are clustered by artist. User lookups rely on the Bloom filter to skip row groups.
    # The id is the last clustering column so that even a song with a third of all plays spans many files.
    SONGPLAYS.name: TableLayout(
        time="start_time",
        period="month",
        cluster_by=(DAY_COLUMN, "artist_id", "song_id", "songplay_id"),
        bloom_filters=("user_id", "song_id"),
    ),
    SONGS.name: TableLayout(
        cluster_by=("artist_id", "song_id"), bloom_filters=("song_id",)
    ),
}


def get_layout(table_name: str) -> TableLayout:
    return LAYOUTS.get(table_name, UNORDERED)


def look_up(snapshot: Snapshot, table_name: str, column: str, value: str) -> DataFrame:
    """Return the rows where `column` equals `value` cast to its type, using the table layout to skip data."""
    is_time_lookup = value and column == get_layout(table_name).time
    df = (
        snapshot.read_day(table_name, datetime.fromisoformat(value).date())
        if is_time_lookup
        else snapshot.read(table_name)
    )
    return df.filter(F.col(column) == F.lit(value).cast(df.schema[column].dataType))


def write_clustered(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write facts and songs in their clustered layouts and run sample lookups on each foreign key.

    The lookup values come from the facts with the lowest and highest ids.
    """
    txn = Warehouse(spark, target).draft()
    tables = txn.replace_all(
        {name: read_input(spark, data_dir, f"stored_{name}") for name in LAYOUTS},
        LAYOUTS,
    )
    txn.commit()

    facts = tables[SONGPLAYS.name]
    keys = F.struct(
        *(format_key(facts, column).alias(column) for column in SONGPLAYS.also_required)
    )
    probes_df = facts.agg(
        F.min_by(keys, SONGPLAYS.key).alias("first"),
        F.max_by(keys, SONGPLAYS.key).alias("last"),
    )
    probes, *counts = run_concurrently(
        spark, probes_df.first, *(df.count for df in tables.values())
    )
    row_counts = dict(zip(tables, counts))

    def run_lookup(table_name: str, column: str, probe: str) -> DataFrame:
        value = probes[probe] and probes[probe][column]
        return look_up(txn, table_name, column, value).agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(probe).alias("probe"),
            F.lit(value).cast("string").alias("lookup_value"),
            F.count("*").alias("matching_rows"),
            F.lit(row_counts[table_name]).cast("bigint").alias("table_rows"),
        )

    lookups = (
        run_lookup(fk.child.name, fk.column, probe)
        for fk in RELATIONSHIPS
        for probe in probes_df.columns
    )
    return union_all(lookups).filter(F.col("lookup_value").isNotNull())
