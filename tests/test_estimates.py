from collections import defaultdict

from tests.support.compare import run_sql
from tunemart.analytics import estimates
from tunemart.equivalent_sql import with_shared_ctes


def assert_listener_estimates_close(approx, exact):
    approx = {
        tuple(key): (plays, listeners) for *key, plays, listeners in approx.collect()
    }
    exact = {
        tuple(key): (plays, listeners)
        for *key, plays, listeners in map(dict.values, exact.to_pylist())
    }
    assert {key: plays for key, (plays, _) in approx.items()} == {
        key: plays for key, (plays, _) in exact.items()
    }
    for key, (_, listeners) in exact.items():
        assert abs(approx[key][1] - listeners) <= max(2, 0.05 * listeners)


def test_artist_listeners(spark, data_dir):
    exact_sql = "SELECT artist, count(*), count(DISTINCT user_id) FROM plays WHERE artist <> '' GROUP BY artist"
    approx_df = estimates.approx_artist_listeners(spark, data_dir)
    assert_listener_estimates_close(
        approx_df, run_sql(data_dir, with_shared_ctes(exact_sql, "plays"))
    )


def test_period_listeners(spark, data_dir):
    exact_sql = """
        SELECT grain, CAST(date_trunc(grain, start_time) AS DATE), count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM plays)
        GROUP BY ALL
    """
    approx_df = estimates.approx_period_listeners(spark, data_dir)
    assert_listener_estimates_close(
        approx_df, run_sql(data_dir, with_shared_ctes(exact_sql, "plays"))
    )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    plays_df = spark.range(900_000).selectExpr(
        "id % 400000 AS user_id",
        "make_timestamp_ntz(2024, 11, CAST(4 + id % 3 AS int), 0, 0, 0) AS start_time",
    )
    daily_sketches_df = estimates.daily_audiences(plays_df)
    assert all(len(row.audience) < 17_000 for row in daily_sketches_df.collect())
    weekly_estimate = (
        estimates.estimate_period_audiences(daily_sketches_df)
        .filter("grain = 'week'")
        .first()
    )
    assert abs(weekly_estimate.listeners / 400_000 - 1) < 0.03


def test_session_quantiles(spark, data_dir):
    sessions_sql = """
        SELECT CAST(date_trunc('week', min(start_time)) AS DATE), date_diff('second', min(start_time), max(start_time))
        FROM stored_songplays WHERE session_id IS NOT NULL GROUP BY user_id, session_id
    """
    durations_by_week = defaultdict(list)
    for week, duration in map(dict.values, run_sql(data_dir, sessions_sql).to_pylist()):
        durations_by_week[week].append(duration)

    quantiles = estimates.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        (week, p) for week in durations_by_week for p in (50, 90, 99)
    )
    for week, percentile, session_count, quantile_seconds in quantiles:
        durations = durations_by_week[week]
        assert session_count == len(durations) and quantile_seconds in durations
        assert (
            100 * sum(duration < quantile_seconds for duration in durations)
            <= (percentile + 1) * session_count
        )
        assert (
            100 * sum(duration <= quantile_seconds for duration in durations)
            >= (percentile - 1) * session_count
        )
