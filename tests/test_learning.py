"""Evaluate models on held-out data or synthetic data with known structure, and check for temporal leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows, run_sql
from tests.support.tables import make_event, make_songplay, millis, write_data_folder
from tunemart.analytics.affinity import extract_song_transitions
from tunemart.equivalent_sql import with_shared_ctes
from tunemart.learning import (
    anomalies,
    clusters,
    embeddings,
    propensity,
    recommendations,
    release_years,
)
from tunemart.plans.records import user_events
from tunemart.sources.inputs import read_facts, read_input

CUTOFF = millis("2024-12-16 00:00:00")
FEATURE_WINDOW_FILTER = f"ts >= {CUTOFF - propensity.WINDOW_MILLIS} AND ts < {CUTOFF}"
LABEL_WINDOW_FILTER = f"ts >= {CUTOFF} AND ts < {CUTOFF + propensity.WINDOW_MILLIS}"


def sql_rows(data_dir, query, *cte_names):
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query, *cte_names)).to_pylist()
    )


def test_recommendations_are_top_scoring_unplayed_songs(spark, data_dir, warehouse):
    actual = defaultdict(list)
    for user, rank, song, score in rows(
        recommendations.recommend_songs(spark, data_dir, warehouse.root)
    ):
        actual[user].append((song, score))
        assert rank == len(actual[user])
    prior = warehouse.read("recommendations_report").first().prior

    songs_by_user = defaultdict(set)
    artist_by_song = {}
    training_sql = "SELECT artist_id, song_id, user_id FROM stored_songplays WHERE start_time < '2024-10-01'"
    for artist, song, user in sql_rows(data_dir, training_sql):
        songs_by_user[user].add(song)
        artist_by_song.setdefault(song, artist)
    listener_counts = Counter(
        song for songs in songs_by_user.values() for song in songs
    )
    artist_counts = Counter(artist_by_song[song] for song in listener_counts.elements())

    assert set(actual) <= set(songs_by_user)
    for user, songs in songs_by_user.items():
        user_artist_counts = Counter(map(artist_by_song.get, songs))
        affinity = {
            a: (user_artist_counts[a] + prior * n / listener_counts.total())
            / (len(songs) + prior)
            / n
            for a, n in artist_counts.items()
        }
        scores = {
            song: affinity[artist_by_song[song]] * n
            for song, n in listener_counts.items()
            if song not in songs
        }
        assert [score for _, score in actual[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert [score for _, score in actual[user]] == pytest.approx(
            [scores[song] for song in dict(actual[user])]
        )


def test_recommendations_beat_popularity_baseline_on_held_out_plays(
    spark, sample_dir, warehouse
):
    recommended = set(
        rows(
            recommendations.recommend_songs(spark, sample_dir, warehouse.root),
            "user_id",
            "song_id",
        )
    )
    held_out = sql_rows(
        sample_dir,
        "SELECT user_id, song_id FROM stored_songplays WHERE start_time >= '2024-10-01'",
    )
    report = warehouse.read("recommendations_report").first()
    assert (
        report.hits
        == len(recommended.intersection(held_out))
        > 1.5 * report.popularity_hits
        > 0
    )


def test_lapse_is_predicted_for_every_recent_listener(spark, data_dir):
    expected_sql = f"""
        SELECT user_id, count(*) FILTER ({FEATURE_WINDOW_FILTER}) AS recent, NOT bool_or({LABEL_WINDOW_FILTER})
        FROM plays GROUP BY user_id HAVING recent > 0
    """
    predictions_df = propensity.predict_lapse(spark, data_dir)
    assert rows(predictions_df, "user_id", "recent_plays", "lapsed") == sql_rows(
        data_dir, expected_sql, "plays"
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows(predictions_df, "probability")
    )


def test_upgrade_is_predicted_for_every_free_user(spark, data_dir):
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (page = 'Subscribe' AND {LABEL_WINDOW_FILTER}) > 0
        FROM user_events GROUP BY user_id
        HAVING last(level ORDER BY ts, file_path, line_no) FILTER ({FEATURE_WINDOW_FILTER}) = 'free'
    """
    predictions_df = propensity.predict_upgrade(spark, data_dir)
    assert rows(predictions_df, "user_id", "upgraded") == sql_rows(
        data_dir, expected_sql, "user_events"
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows(predictions_df, "probability")
    )


@pytest.mark.parametrize(
    "question",
    [propensity.LAPSE_TASK, propensity.UPGRADE_TASK],
    ids=lambda task: task.name,
)
def test_predictions_beat_baseline_without_temporal_leakage(
    spark, sample_dir, question
):
    events_df = user_events(read_input(spark, sample_dir, "log_events"))
    result = propensity.predict(events_df, question, "2024-12-16")
    label = F.col(question.name)
    positives, negatives = (
        np.array(rows(result.rows.filter(condition), "probability"))
        for condition in (label, ~label)
    )
    assert result.metrics["auc"] == pytest.approx(
        (np.sign(positives - negatives.T).mean() + 1) / 2, abs=0.005
    )
    assert result.metrics["auc"] > result.metrics["baseline_auc"] > 0.6

    pre_cutoff_result = propensity.predict(
        events_df.filter(F.col("ts") < CUTOFF), question, "2024-12-16"
    )
    without_future, with_future = (
        dict(rows(run.rows, "user_id", "probability"))
        for run in (pre_cutoff_result, result)
    )
    assert without_future == pytest.approx(with_future)


def test_release_year_estimates_match_baseline_without_target_leakage(
    spark, sample_dir
):
    songs_df = read_input(spark, sample_dir, "stored_songs")
    result = release_years.estimate_years(songs_df)
    actual = rows(result.rows)
    errors = [abs(estimate - year) for _, year, estimate in actual if year]
    assert len(actual) == songs_df.count() and all(
        math.isfinite(estimate) for *_, estimate in actual
    )
    assert np.mean(errors) == pytest.approx(result.metrics["error"])
    assert result.metrics["error"] < 1.05 * result.metrics["baseline_error"] < 5

    song_id, _, estimate = next(row for row in actual if row[1])
    perturbed_df = songs_df.withColumn(
        "year", F.when(F.col("song_id") == song_id, 30000).otherwise(F.col("year"))
    )
    perturbed_row = (
        release_years.estimate_years(perturbed_df)
        .rows.filter(F.col("song_id") == song_id)
        .first()
    )
    assert perturbed_row.estimated_year == estimate


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, sample_dir):
    actual = np.array(rows(clusters.listener_segments(spark, sample_dir)))
    shares = ", ".join(
        f"avg(CAST(hour(start_time) // 6 = {quarter} AS INT))" for quarter in range(4)
    )
    expected_sql = f"SELECT user_id, {shares}, avg(CAST(isodow(start_time) > 5 AS INT)) FROM stored_songplays GROUP BY 1"
    assert actual[:, :6] == pytest.approx(np.array(sql_rows(sample_dir, expected_sql)))

    features = actual[:, 1:6]
    segments = actual[:, 6].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.98
    assert (
        distances.min(axis=1).sum()
        < 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "hours", [[0] * 400 + [6, 12, 18], [0, 0, 6], [0]], ids=["lopsided", "two", "one"]
)
def test_distinct_feature_vectors_get_separate_segments_up_to_k(spark, tmp_path, hours):
    facts = [
        make_songplay(user, f"2024-09-02 {hour:02}:00:00", user_id=user)
        for user, hour in enumerate(hours)
    ]
    actual = rows(
        clusters.listener_segments(
            spark, write_data_folder(tmp_path, stored_songplays=facts)
        )
    )
    assert (
        len({row[-1] for row in actual})
        == len({row[1:] for row in actual})
        == len(set(hours))
    )


def test_recovers_planted_communities_despite_session_with_all_artists(spark, tmp_path):
    rng = random.Random(0)
    sessions = [
        [f"{community} {rng.randrange(20)}" for _ in range(4)]
        for community in "abcde" * 120
    ]
    sessions = [
        [*session, f"{rng.choice('abcde')} {rng.randrange(20)}"] for session in sessions
    ]
    sessions += [
        [artist for session in sessions[:300] for artist in session],
        ["hermit"],
    ]
    plays = [
        (session_id, artist)
        for session_id, session in enumerate(sessions)
        for artist in session
    ]
    facts = [
        make_songplay(i, session_id=session_id, artist_id=artist)
        for i, (session_id, artist) in enumerate(plays)
    ]

    actual = rows(
        clusters.artist_communities(
            spark, write_data_folder(tmp_path, stored_songplays=facts)
        )
    )
    assert actual.pop() == ("hermit", "hermit", 1)
    assert len(actual) == 100 and all(
        community[0] == artist[0] and size == 20 for artist, community, size in actual
    )


def test_artists_in_single_long_session_form_one_community(spark, tmp_path):
    facts = [make_songplay(i, session_id=1, artist_id=f"{i:04}") for i in range(1000)]
    actual = rows(
        clusters.artist_communities(
            spark, write_data_folder(tmp_path, stored_songplays=facts)
        )
    )
    assert actual == [(f"{i:04}", "0000", 1000) for i in range(1000)]


@pytest.mark.parametrize("scenes", [40, 200])
def test_community_count_is_inferred_from_data(spark, tmp_path, scenes):
    rng = random.Random(0)
    plays = [
        (session, f"{session % scenes} {rng.randrange(12)}")
        for session in range(60 * scenes)
        for _ in range(5)
    ]
    facts = [
        make_songplay(i, session_id=session, artist_id=artist)
        for i, (session, artist) in enumerate(plays)
    ]
    actual = rows(
        clusters.artist_communities(
            spark, write_data_folder(tmp_path, stored_songplays=facts)
        )
    )
    assert len(actual) == 12 * scenes
    assert all(
        community.split()[0] == artist.split()[0] and size == 12
        for artist, community, size in actual
    )


def test_embeddings_predict_neighbours_in_held_out_sessions(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    is_held_out = F.col("session_id") % 5 == 0
    vectors = {
        song: np.array(vector)
        for song, vector in embeddings.embed_songs(
            facts_df.filter(~is_held_out)
        ).collect()
    }
    transitions = [
        (a, b)
        for a, b, _ in rows(extract_song_transitions(facts_df.filter(is_held_out)))
        if a in vectors and b in vectors
    ]
    negatives = random.Random(0).sample([b for _, b in transitions], len(transitions))
    hits = [
        vectors[a] @ vectors[b] > vectors[a] @ vectors[negative]
        for (a, b), negative in zip(transitions, negatives)
    ]
    assert np.mean(hits) > 0.65


def test_flags_only_injected_anomalous_accounts(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 11, 4)
    plays = [
        {
            "user_id": str(user),
            "minute": 1440 * day + 4 * step,
            "session_id": day + 1,
            "song": str(rng.randrange(99)),
        }
        for user in range(1, 151)
        for day in range(rng.randint(1, 5))
        for step in range(rng.randint(2, 15))
    ]
    plays += [{"user_id": "900", "minute": minute} for minute in range(0, 2880, 3)]
    plays += [
        {
            "user_id": "901",
            "minute": 1440 * day,
            "session_id": location,
            "location": str(location),
            "song": f"{day} {location}",
        }
        for day in range(20)
        for location in range(1, 7)
    ]
    events = [
        make_event(i, str(start + timedelta(minutes=play["minute"])), **play)
        for i, play in enumerate(plays)
    ]
    result_df = anomalies.flag_unusual_accounts(
        spark, write_data_folder(tmp_path, log_events=events)
    )
    flagged = {
        user: reason.split(":")[0]
        for user, reason in rows(result_df.filter("flagged"), "user_id", "reason")
    }
    assert flagged == {900: "automated", 901: "shared"}


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_unsupervised_jobs_cover_all_keys_on_edge_case_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    job_sources = {
        clusters.listener_segments: ("user_id", "stored_songplays"),
        clusters.artist_communities: ("artist_id", "stored_songplays"),
        release_years.estimate_release_year: ("song_id", "stored_songs"),
        anomalies.flag_unusual_accounts: ("user_id", "plays"),
    }
    for job, (key, table) in job_sources.items():
        assert rows(job(spark, data_dir), key) == sql_rows(
            data_dir, f"SELECT DISTINCT {key} FROM {table}", "plays"
        )

    vectors = rows(embeddings.song_embeddings(spark, data_dir))
    assert [(song,) for song, _ in vectors] == sql_rows(
        data_dir, "SELECT DISTINCT song_id FROM stored_songplays"
    )
    assert all(
        len(vector) == 32 and math.hypot(*vector) == pytest.approx(1)
        for _, vector in vectors
    )
