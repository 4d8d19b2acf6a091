"""Allocate subscription revenue to artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.clock import month_start
from tunemart.operators.joins import skew_join
from tunemart.sources.inputs import read_facts, read_input


def payout_shares(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly revenue, where each paying listener contributes one unit.

    ``pooled_units`` is pro rata to the artist's share of all paid plays. ``listener_units`` is user-centric: each
    listener's unit is split among the artists they played, so a high-volume account cannot redirect others' revenue.
    """
    month = month_start(F.col("start_time")).alias("month_start")
    play_counts = materialize(
        facts.filter("level = 'paid'").groupBy(month, "user_id", "artist_id").count()
    )
    user_totals = play_counts.groupBy("month_start", "user_id").agg(
        F.sum("count").alias("own_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.count("*").alias("units"), F.sum("own_plays").alias("all_plays")
    )
    shares = (
        skew_join(play_counts, user_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("count").alias("plays"),
            F.count("*").alias("listeners"),
            F.sum(F.col("count") / F.col("own_plays")).alias("listener_units"),
        )
    )
    enriched_shares = shares.join(
        artists.select("artist_id", F.col("name").alias("artist_name")),
        "artist_id",
        "left",
    )
    pooled_units = (
        F.col("units").cast("double") * F.col("plays") / F.col("all_plays")
    ).alias("pooled_units")
    return skew_join(
        enriched_shares, materialize(monthly_totals), ["month_start"]
    ).select(
        "month_start",
        "artist_id",
        "artist_name",
        "plays",
        "listeners",
        pooled_units,
        "listener_units",
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly subscription revenue to artists under the pro-rata and user-centric models."""
    return payout_shares(
        read_facts(spark, data_dir), read_input(spark, data_dir, "stored_artists")
    )
