"""Approximate audience sizes and session lengths, using mergeable sketches to avoid expensive shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.analytics.sessions import session_spans
from tunemart.execution import materialize_with_metrics
from tunemart.functions.clock import month_start, seconds_between, week_start
from tunemart.plans.records import SONG_JOIN_KEY, drop_missing_join_keys, read_plays
from tunemart.sources.inputs import read_facts
from tunemart.sources.warehouse import Warehouse

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _audience_sketch() -> Column:
    return F.hll_sketch_agg("user_id", SKETCH_BITS)


def estimate_artist_audiences(plays: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count for each played artist."""
    listeners = F.hll_sketch_estimate(_audience_sketch())
    return (
        plays.filter("artist != ''")
        .groupBy("artist")
        .agg(F.count("*").alias("plays"), listeners.alias("listeners"))
    )


def daily_audiences(plays: DataFrame) -> DataFrame:
    """Return the play count and a bounded-size ``audience`` HyperLogLog sketch for each ``day``."""
    day = F.col("start_time").cast("date").alias("day")
    return plays.groupBy(day).agg(
        F.count("*").alias("plays"), _audience_sketch().alias("audience")
    )


def estimate_period_audiences(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into plays and estimated listeners per day, week and month."""
    day = F.col("day")
    periods = daily_summaries.withColumns(
        {"week": week_start(day), "month": month_start(day)}
    ).unpivot(["plays", "audience"], ["day", "week", "month"], "grain", "period_start")
    listeners = F.hll_sketch_estimate(F.hll_union_agg("audience"))
    return periods.groupBy("grain", "period_start").agg(
        F.sum("plays").alias("plays"), listeners.alias("listeners")
    )


def session_length_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session length percentiles in seconds, grouped by session start week."""
    duration = seconds_between(F.col("begins"), F.col("ends"))
    estimates = F.percentile_approx(
        duration, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        session_spans(facts)
        .groupBy(week_start(F.col("begins")).alias("week_start"))
        .agg(F.count("*").alias("sessions"), estimates.alias("estimates"))
        .select(
            "week_start",
            "sessions",
            F.explode(by_percentile).alias("percentile", "seconds"),
        )
        .select("week_start", "percentile", "sessions", "seconds")
    )


def heavy_hitters(plays: DataFrame, share_denominator: int = 5000) -> DataFrame:
    """Return songs accounting for at least 1 / `share_denominator` of all plays that have a song join key.

    At most `share_denominator` songs qualify, and counts are exact. Partial aggregation emits one count per song
    per task, which costs little more than a sketch and avoids the single-task merge that sketches need.
    """
    counts = (
        drop_missing_join_keys(plays)
        .groupBy(*SONG_JOIN_KEY)
        .agg(F.count("*").alias("plays"))
    )
    counts, metrics = materialize_with_metrics(counts, plays=F.sum("plays"))
    total_plays = F.lit(metrics["plays"]).cast("bigint")
    return counts.filter(F.col("plays") * share_denominator >= total_plays).withColumn(
        "total_plays", total_plays
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's number of distinct listeners."""
    return estimate_artist_audiences(read_plays(spark, data_dir))


def approx_period_listeners(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish daily audience summaries and roll them up to weeks and months without rereading the log."""
    daily_summaries = daily_audiences(read_plays(spark, data_dir))
    return estimate_period_audiences(
        Warehouse(spark, target).publish("daily_audiences", daily_summaries)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session lengths per week."""
    return session_length_percentiles(read_facts(spark, data_dir))


def heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter songs, which top the charts and skew the catalogue join."""
    return heavy_hitters(read_plays(spark, data_dir))
