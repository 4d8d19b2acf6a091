"""Song and artist rankings and listening breakdowns computed from the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.clock import is_weekday, month_start, week_start
from tunemart.operators.joins import skew_join
from tunemart.operators.keyed import top_per_key
from tunemart.sources.inputs import read_facts, read_input

BASELINE_WEEKS = 4


def _plays_and_listeners() -> list[Column]:
    return [F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners")]


def total_seconds(duration: Column) -> Column:
    """Sum `duration`, treating nulls as zero."""
    return F.coalesce(F.sum(duration), F.lit(0)).cast("decimal(28,5)")


def song_chart(facts: DataFrame, songs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's most played songs, with their rank among all songs in the previous week.

    The previous rank is computed by counting the songs that ranked at least as high, which avoids sorting a
    full week. Each song is compared with at most the `top_n` songs in the following week's chart.
    """
    weekly = materialize(
        facts.groupBy(
            week_start(F.col("start_time")).alias("week_start"), "song_id"
        ).agg(*_plays_and_listeners())
    )
    chart = materialize(
        top_per_key(
            weekly,
            ["week_start"],
            [F.desc("plays"), F.desc("listeners"), "song_id"],
            top_n,
        )
    )

    sort_key = F.struct(-F.col("plays"), -F.col("listeners"), "song_id")
    last_week = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "song_id",
        sort_key.alias("standing"),
    )
    charted_songs = last_week.join(chart, ["week_start", "song_id"], "left_semi")
    comparison_keys = last_week.select("week_start", F.col("standing").alias("rival"))
    previous_ranks = (
        skew_join(comparison_keys, charted_songs, ["week_start"])
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy("week_start", "song_id")
        .agg(F.count("*").alias("previous_place"))
    )
    return (
        chart.join(previous_ranks, ["week_start", "song_id"], "left")
        .join(songs, "song_id", "left")
        .select(
            "week_start",
            "place",
            "song_id",
            "title",
            "plays",
            "listeners",
            "previous_place",
        )
    )


def rank_artists_by_location(
    facts: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most played artists in each listener location, with their share of its plays."""
    counts = (
        facts.filter(F.col("location").isNotNull())
        .groupBy("location", "artist_id")
        .agg(*_plays_and_listeners())
    )
    totals = facts.groupBy("location").agg(F.count("*").alias("total"))
    share = F.col("plays") / F.col("total")
    return (
        top_per_key(counts, ["location"], [F.desc("plays"), "artist_id"], top_n)
        .join(totals, "location")
        .join(
            artists.select("artist_id", F.col("name").alias("artist_name")),
            "artist_id",
            "left",
        )
        .select(
            "location",
            "place",
            "artist_id",
            "artist_name",
            "plays",
            "listeners",
            share.alias("share"),
        )
    )


def rank_artists_by_growth(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top artists by listener gain over their average for the previous four weeks."""
    weekly = facts.groupBy(
        week_start(F.col("start_time")).alias("week_start"), "artist_id"
    ).agg(F.countDistinct("user_id").alias("listeners"))
    # Each artist has one row per week, so window partitions stay small even for popular artists.
    baseline_window = (
        Window.partitionBy("artist_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    gains = (
        weekly.withColumn(
            "baseline",
            F.coalesce(F.sum("listeners").over(baseline_window), F.lit(0))
            / BASELINE_WEEKS,
        )
        .withColumn("gain", F.col("listeners") - F.col("baseline"))
        .filter("gain > 0")
    )
    top_artists = top_per_key(
        gains, ["week_start"], [F.desc("gain"), "artist_id"], top_n
    )
    return top_artists.select(
        "week_start", "place", "artist_id", "listeners", "baseline", "gain"
    )


def listening_subtotals(
    facts: DataFrame, users: DataFrame, songs: DataFrame
) -> DataFrame:
    """Aggregate plays, listeners and seconds over a cube of day type, hour, level and gender.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension: 8, 4, 2 and 1, in that order. Facts are
    pre-aggregated per user because the cube expands each row into sixteen grouping sets.
    """
    start_time = F.col("start_time")
    user_totals = (
        facts.join(songs.select("song_id", "duration"), "song_id", "left")
        .groupBy(
            "user_id",
            is_weekday(start_time).alias("weekday"),
            F.hour(start_time).alias("hour"),
            "level",
        )
        .agg(F.count("*").alias("plays"), F.sum("duration").alias("seconds"))
        .join(users.select("user_id", "gender"), "user_id", "left")
    )
    dimensions = ["weekday", "hour", "level", "gender"]
    cube = user_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        total_seconds(F.col("seconds")).alias("seconds"),
    )
    return cube.select("rolled_up", *dimensions, "plays", "listeners", "seconds")


def decade_shares(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each release decade's share of monthly plays. The decade is null if the release year is unknown."""
    monthly = facts.groupBy(
        month_start(F.col("start_time")).alias("month_start"), "song_id"
    ).count()
    decades = songs.filter("year > 0").select(
        "song_id", _round_down("year", 10).alias("decade")
    )
    return (
        monthly.join(decades, "song_id", "left")
        .groupBy("month_start", "decade")
        .agg(F.sum("count").alias("plays"), F.count("*").alias("songs"))
        .withColumn(
            "share",
            F.col("plays") / F.sum("plays").over(Window.partitionBy("month_start")),
        )
    )


def aggregate_by_origin_grid(
    facts: DataFrame, artists: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count artists, plays and listeners by the grid cell of the artist's coordinates."""
    cell_keys = ["lat_cell", "lon_cell"]
    artist_cells = artists.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select(
        "artist_id",
        _round_down("latitude", cell_degrees).alias("lat_cell"),
        _round_down("longitude", cell_degrees).alias("lon_cell"),
    )
    play_stats = (
        facts.join(artist_cells, "artist_id")
        .groupBy(*cell_keys)
        .agg(*_plays_and_listeners())
    )
    return (
        artist_cells.groupBy(*cell_keys)
        .agg(F.count("*").alias("artists"))
        .join(play_stats, cell_keys, "left")
        .fillna(0)
    )


def _round_down(column: str, step: int) -> Column:
    return (F.floor(F.col(column) / step) * step).cast("int")


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's 20 most played songs and include their previous week's rank."""
    return song_chart(
        read_facts(spark, data_dir), read_input(spark, data_dir, "stored_songs")
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most played artists in each listener location."""
    return rank_artists_by_location(
        read_facts(spark, data_dir), read_input(spark, data_dir, "stored_artists")
    )


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's ten artists with the fastest growing audience."""
    return rank_artists_by_growth(read_facts(spark, data_dir))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening by day type, hour, level and gender, with all subtotals."""
    users = read_input(spark, data_dir, "stored_users")
    songs = read_input(spark, data_dir, "stored_songs")
    return listening_subtotals(read_facts(spark, data_dir), users, songs)


def release_decade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's plays by release decade."""
    return decade_shares(
        read_facts(spark, data_dir), read_input(spark, data_dir, "stored_songs")
    )


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate artists and their plays by artist location on a ten-degree grid."""
    return aggregate_by_origin_grid(
        read_facts(spark, data_dir), read_input(spark, data_dir, "stored_artists")
    )
