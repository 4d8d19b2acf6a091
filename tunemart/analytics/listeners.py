"""Listener analytics: profiles, activity, retention and the subscription funnel.

Standard windows partitioned by user run only after reducing the data to one row per user and day or week.
This avoids skew, even when a shared account generates a third of all plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart.analytics.charts import total_seconds
from tunemart.execution import materialize
from tunemart.functions.clock import MILLIS_PER_HOUR, event_date, week_start
from tunemart.model import PLAY_ORDER
from tunemart.operators import ordered
from tunemart.operators.joins import skew_join
from tunemart.plans.records import filter_play_events, read_plays, user_events
from tunemart.sources.inputs import read_facts, read_input
from tunemart.sources.warehouse import Warehouse


def listener_profiles(
    users: DataFrame, facts: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return each user's listening totals, first and last play, and top artist. Users with no plays get zero totals."""
    song_counts = (
        facts.groupBy("user_id", "song_id")
        .count()
        .join(songs.select("song_id", "duration"), "song_id", "left")
    )
    song_stats = song_counts.groupBy("user_id").agg(
        F.sum("count").alias("plays"),
        F.count("*").alias("songs"),
        total_seconds(F.col("count") * F.col("duration")).alias("seconds"),
    )
    artist_stats = (
        facts.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("artists"),
            F.min_by("artist_id", F.struct(-F.col("count"), "artist_id")).alias(
                "top_artist_id"
            ),
        )
    )
    activity_stats = facts.groupBy("user_id").agg(
        F.countDistinct(F.col("start_time").cast("date")).alias("active_days"),
        F.min("start_time").alias("first_played"),
        F.max("start_time").alias("last_played"),
    )
    metric_columns = ["plays", "songs", "artists", "active_days", "seconds"]
    return (
        users.join(
            song_stats.join(artist_stats, "user_id").join(activity_stats, "user_id"),
            "user_id",
            "left",
        )
        .fillna(0, metric_columns)
        .select(
            "user_id",
            "level",
            *metric_columns,
            "first_played",
            "last_played",
            "top_artist_id",
        )
    )


def subscription_level_periods(plays: DataFrame) -> DataFrame:
    """Collapse each user's consecutive plays at one subscription level into numbered validity periods (SCD Type 2)."""
    plays_with_level = plays.filter(F.col("level") != "").select(
        "user_id", "level", *PLAY_ORDER
    )
    ranked_plays = ordered.apply_ordered_functions(
        plays_with_level,
        ["user_id"],
        PLAY_ORDER,
        level_before=ordered.previous(F.col("level")),
        position=ordered.rank(),
        total=ordered.group_size(),
    )
    level_changes = materialize(
        ranked_plays.filter(~F.col("level").eqNullSafe(F.col("level_before")))
    )
    periods = ordered.apply_ordered_functions(
        level_changes.select("user_id", "level", "start_time", "position", "total"),
        ["user_id"],
        ["position"],
        period_no=ordered.rank(),
        valid_to=ordered.lead_value(F.col("start_time")),
        next_position=ordered.lead_value(F.col("position")),
    )
    play_count = F.coalesce("next_position", F.col("total") + 1) - F.col("position")
    return periods.select(
        "user_id",
        "period_no",
        "level",
        F.col("start_time").alias("valid_from"),
        "valid_to",
        play_count.alias("plays"),
    )


def count_rolling_active_users(
    plays: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with plays, count new users and exact distinct users over each trailing window in `window_days`.

    Each active day represents its user until their next active day. Rows are pre-aggregated by day and gap,
    so only the counts, rather than individual users, are exploded across the days they cover.
    """
    user_days = plays.select(
        "user_id", F.col("start_time").cast("date").alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(window_days))
    )
    interval_counts = (
        user_days.select(
            "day",
            days_covered.alias("covered"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "covered", "is_first")
        .count()
    )
    day_offset = F.col("age")
    user_count = F.col("count")
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
        )
        .groupBy(F.date_add("day", day_offset).alias("play_date"))
        .agg(
            *(
                F.sum(F.when(day_offset < days, user_count)).alias(f"users_{days}d")
                for days in window_days
            ),
            F.sum(
                F.when(day_offset == 0, user_count * F.col("is_first").cast("int"))
            ).alias("new_users"),
        )
        .filter(F.col("new_users").isNotNull())
    )


def weekly_cohorts(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first play."""
    user_weeks = plays.select(
        "user_id", week_start(F.col("start_time")).alias("week")
    ).distinct()
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def subscription_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel step (free play, plans page, subscription) by the week of their first free play."""
    free_plays = filter_play_events(events).filter(F.col("level") == "free")
    first_free_plays = materialize(
        free_plays.groupBy("user_id").agg(F.min("ts").alias("listened"))
    )

    def find_first_visits(page: str, previous_step: DataFrame, step: str) -> DataFrame:
        visits = events.filter(F.col("page") == page).select("user_id", "ts")
        later_visits = skew_join(
            visits, previous_step.toDF("user_id", "since"), ["user_id"]
        ).filter("ts > since")
        return later_visits.groupBy("user_id").agg(F.min("ts").alias(step))

    plan_views = find_first_visits("Plans", first_free_plays, "saw_plans")
    subscriptions = find_first_visits("Subscribe", plan_views, "subscribed")
    # Convert to hours after averaging, because whole milliseconds sum exactly in any order.
    mean_hours = F.avg(F.col("subscribed") - F.col("listened")) / MILLIS_PER_HOUR
    return (
        first_free_plays.join(plan_views, "user_id", "left")
        .join(subscriptions, "user_id", "left")
        .groupBy(week_start(event_date(F.col("listened"))).alias("week_start"))
        .agg(
            *(
                F.count(step).alias(step)
                for step in ("listened", "saw_plans", "subscribed")
            ),
            mean_hours.alias("mean_hours"),
        )
    )


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening profile for every user in the user dimension."""
    users = read_input(spark, data_dir, "stored_users")
    songs = read_input(spark, data_dir, "stored_songs")
    return listener_profiles(users, read_facts(spark, data_dir), songs)


def user_level_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish subscription level history, since the user dimension keeps only the latest level."""
    return Warehouse(spark, target).publish(
        "user_level_history", subscription_level_periods(read_plays(spark, data_dir))
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-day, 7-day and 28-day active users for each day."""
    return count_rolling_active_users(read_plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly listener retention by first-play cohort."""
    return weekly_cohorts(read_plays(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from free play to plans page to subscription."""
    return subscription_funnel(user_events(read_input(spark, data_dir, "log_events")))
