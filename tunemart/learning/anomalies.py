"""Anomaly detection for shared accounts and automated playback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.clock import epoch_seconds
from tunemart.plans.records import (
    SONG_JOIN_KEY,
    clean_plays,
    drop_missing_join_keys,
    read_plays,
)

# Maps each per-account signal to the anomaly type that an unusually high value suggests.
SIGNALS = {
    "overlaps": "shared",
    "locations": "shared",
    "devices": "shared",
    "plays_per_day": "automated",
    "peak_daily_hours": "automated",
    "plays_per_song": "automated",
}
SLOT_SECONDS = 600
# Average plays over at least this many days so a single long evening is not flagged as automated.
MIN_DAYS = 7
# Number of standard deviations between the median and the 95th percentile of a normal distribution.
Z_SCORE_P95 = 1.645
# Lower bound on a signal's log-scale standard deviation, for signals that barely vary across accounts.
MIN_SPREAD = 0.3


def account_behaviour(plays: DataFrame) -> DataFrame:
    """Aggregate cleaned plays into a ``plays`` count and the `SIGNALS` for each user.

    ``overlaps`` counts ten-minute slots with plays from multiple sessions. ``peak_daily_hours`` is the total
    duration of active slots on the account's busiest day.
    """
    slot = F.floor(epoch_seconds(F.col("start_time")) / SLOT_SECONDS)
    activity_stats = (
        plays.groupBy("user_id", F.col("start_time").cast("date").alias("day"), slot)
        .agg(
            F.count("*").alias("plays"),
            (F.min("session_id") < F.max("session_id")).alias("overlaps"),
        )
        .groupBy("user_id", "day")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_if("overlaps").alias("overlaps"),
            F.count("*").alias("slots"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("overlaps").alias("overlaps"),
            (F.sum("plays") / F.greatest(F.count("*"), F.lit(MIN_DAYS))).alias(
                "plays_per_day"
            ),
            (F.max("slots") * SLOT_SECONDS / 3600).alias("peak_daily_hours"),
        )
    )
    access_stats = (
        plays.select("user_id", "location", "user_agent")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.countDistinct("location").alias("locations"),
            F.countDistinct("user_agent").alias("devices"),
        )
    )
    song_stats = (
        drop_missing_join_keys(plays)
        .groupBy("user_id")
        .agg((F.count("*") / F.countDistinct(*SONG_JOIN_KEY)).alias("plays_per_song"))
    )
    joined = (
        activity_stats.join(access_stats, "user_id")
        .join(song_stats, "user_id", "left")
        .fillna({"plays_per_song": 1.0})
    )
    return joined.select("user_id", "plays", *SIGNALS)


def score_accounts(plays: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each account's signals with an anomaly ``score``, a ``flagged`` indicator and a ``reason`` if flagged.

    The baseline is the median and spread of each log-transformed signal across all accounts, both of which are
    robust to outliers. The score is the account's highest z-score across the signals.
    """
    accounts = materialize(account_behaviour(plays))
    signal_quantiles = accounts.agg(
        *(F.percentile_approx(F.log1p(signal), [0.5, 0.95]) for signal in SIGNALS)
    ).first()
    z_scores = []
    for (signal, anomaly_type), quantiles in zip(SIGNALS.items(), signal_quantiles):
        median, p95 = quantiles or (0.0, 0.0)
        z_score = (F.log1p(signal) - median) / max(
            (p95 - median) / Z_SCORE_P95, MIN_SPREAD
        )
        z_scores.append(
            F.struct(
                z_score.alias("score"),
                F.lit(f"{anomaly_type}: {signal}").alias("reason"),
            )
        )
    flagged = F.col("worst.score") > threshold
    reason = F.when(flagged, F.col("worst.reason"))
    scored = accounts.withColumn("worst", F.greatest(*z_scores))
    return scored.select(
        *accounts.columns,
        "worst.score",
        flagged.alias("flagged"),
        reason.alias("reason"),
    )


def flag_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shared or automated accounts, whose plays distort the charts."""
    return score_accounts(clean_plays(read_plays(spark, data_dir)))
