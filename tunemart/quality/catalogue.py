"""Song catalogue quality checks: missing songs, duplicate songs and inconsistent artist records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.cleaning import empty_to_null
from tunemart.operators.graphs import connected_components
from tunemart.operators.joins import skew_join
from tunemart.plans.records import (
    SONG_JOIN_KEY,
    by_name,
    drop_missing_join_keys,
    read_plays,
)
from tunemart.sources.inputs import read_input


def count_records_per_song(catalogue: DataFrame) -> DataFrame:
    """Count the catalogue ``records`` for each (song, artist) join key."""
    return (
        drop_missing_join_keys(by_name(catalogue))
        .groupBy(*SONG_JOIN_KEY)
        .agg(F.count("*").alias("records"))
    )


def _with_artist_known(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    artists = (
        by_name(catalogue)
        .select("artist")
        .distinct()
        .withColumn("artist_known", F.lit(True))
    )
    return skew_join(df, artists, ["artist"], "left").fillna({"artist_known": False})


def compute_daily_match_rates(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the daily catalogue match rate, play counts by match status and the resulting fact row count."""
    daily_counts = plays.groupBy(
        F.col("start_time").cast("date").alias("play_date"), *SONG_JOIN_KEY
    ).count()
    joined = _with_artist_known(
        skew_join(
            daily_counts, count_records_per_song(catalogue), SONG_JOIN_KEY, "left"
        ),
        catalogue,
    )
    has_join_key = ((F.col("song") != "") & (F.col("artist") != "")).eqNullSafe(True)
    match_status = (
        F.when(~has_join_key, "unnamed")
        .when(F.col("records").isNotNull(), "matched")
        .when(F.col("artist_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    status_counts = (
        F.sum(F.when(F.col("verdict") == status, F.col("count")).otherwise(0)).alias(
            status
        )
        for status in ("unnamed", "matched", "unknown_title", "unknown_artist")
    )
    joined_row_count = F.sum(F.col("count") * F.coalesce("records", F.lit(0)))
    return (
        joined.withColumn("verdict", match_status)
        .groupBy("play_date")
        .agg(
            F.sum("count").alias("plays"),
            *status_counts,
            joined_row_count.alias("joined_rows"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def find_missing_songs(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played songs that are missing from the catalogue, with play statistics for each."""
    play_stats = (
        drop_missing_join_keys(plays)
        .groupBy(*SONG_JOIN_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            F.min("start_time").alias("first_played"),
            F.max("start_time").alias("last_played"),
        )
    )
    missing_songs = play_stats.join(
        count_records_per_song(catalogue), SONG_JOIN_KEY, "left_anti"
    )
    return _with_artist_known(missing_songs, catalogue).select(
        *play_stats.columns, "artist_known"
    )


def find_duplicate_songs(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return songs with multiple catalogue records and the number of extra fact rows caused by join fan-out."""
    duplicates = (
        drop_missing_join_keys(by_name(catalogue))
        .groupBy(*SONG_JOIN_KEY)
        .agg(
            F.count("*").alias("records"),
            F.countDistinct(empty_to_null(F.col("song_id"))).alias("song_ids"),
            F.countDistinct(empty_to_null(F.col("artist_id"))).alias("artist_ids"),
        )
        .filter("records > 1")
    )
    play_counts = plays.groupBy(*SONG_JOIN_KEY).agg(F.count("*").alias("plays"))
    return (
        duplicates.join(play_counts, SONG_JOIN_KEY, "left")
        .fillna({"plays": 0})
        .withColumn("surplus_facts", F.col("plays") * (F.col("records") - 1))
        .withColumnsRenamed({"song": "title", "artist": "artist_name"})
    )


def find_artist_conflicts(catalogue: DataFrame) -> DataFrame:
    """Return artists with conflicting names or locations, with the retained and the most frequent value."""
    artist_attributes = catalogue.filter(F.col("artist_id") != "").select(
        "artist_id",
        "file_path",
        *(
            empty_to_null(F.col(f"artist_{name}")).alias(name)
            for name in ("name", "location")
        ),
    )
    value_counts = (
        artist_attributes.unpivot(
            ["artist_id", "file_path"], None, "attribute", "value"
        )
        .groupBy("artist_id", "attribute", "value")
        .agg(F.count("*").alias("uses"), F.min("file_path").alias("first_file"))
    )

    def when_value_not_null(column: Column) -> Column:
        return F.when(F.col("value").isNotNull(), column)

    non_null_count = when_value_not_null(F.col("uses")).otherwise(0)
    return (
        value_counts.groupBy("artist_id", "attribute")
        .agg(
            F.min_by("value", "first_file").alias("kept_value"),
            F.min_by(
                "value", when_value_not_null(F.struct(-F.col("uses"), "value"))
            ).alias("common_value"),
            F.count("value").alias("variants"),
            F.sum("uses").alias("records"),
            (F.sum(non_null_count) - F.min_by(non_null_count, "first_file")).alias(
                "discarded"
            ),
            (F.count("*") > 1).alias("disagree"),
        )
        .filter("disagree")
        .drop("disagree")
    )


def resolve_artist_identities(catalogue: DataFrame) -> DataFrame:
    """Group artist IDs into connected components by shared name or song ID, using the minimum ID as the group ID.

    IDs that share a value are linked to their minimum rather than pairwise, so the edge count grows linearly.
    """
    artist_records = catalogue.filter(F.col("artist_id") != "")
    match_keys = artist_records.unpivot(
        "artist_id", ["artist_name", "song_id"], "kind", "value"
    ).filter("value != ''")
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("artist_id").alias("least"), F.max("artist_id").alias("greatest"))
        .filter("least < greatest")
    )
    edges = skew_join(match_keys, shared_keys, ["kind", "value"]).select(
        "artist_id", "least"
    )
    components = connected_components(edges).toDF("artist_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        artist_records.select("artist_id")
        .distinct()
        .join(skew_join(components, group_sizes, ["group_id"]), "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("group_id", "artist_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play counts with fact row counts."""
    return compute_daily_match_rates(
        read_plays(spark, data_dir), read_input(spark, data_dir, "song_records")
    )


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs that are missing from the catalogue."""
    return find_missing_songs(
        read_plays(spark, data_dir), read_input(spark, data_dir, "song_records")
    )


def catalogue_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are catalogued more than once for an artist and so inflate the fact table."""
    return find_duplicate_songs(
        read_plays(spark, data_dir), read_input(spark, data_dir, "song_records")
    )


def artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for curator review, the artist attributes that the dimension drops by keeping only the first record."""
    return find_artist_conflicts(read_input(spark, data_dir, "song_records"))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that likely refer to the same artist."""
    return resolve_artist_identities(read_input(spark, data_dir, "song_records"))
