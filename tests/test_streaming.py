"""Test that streaming results match batch results regardless of arrival order or failures."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tests.support.compare import rows
from tests.support.tables import make_event, write_table, write_tree
from tunemart.plans.audit import audit_tables
from tunemart.plans.publishing import read_star
from tunemart.sources.files import read_lines
from tunemart.sources.warehouse import Transaction
from tunemart.staging.logs import build_log_stager
from tunemart.staging.stager import lines_to_raw_input
from tunemart.streaming import loads, star, summaries
from tunemart.streaming.runner import read_parquet_stream


def summary(table):
    return (
        "log_events",
        table,
        lambda events, warehouse, _: summaries.stream_summary(events, table, warehouse),
    )


# Maps each job to its source table, its target table, and a function that runs it on a stream.
STREAMING_JOBS = {
    loads.stream_stage_logs: (
        "log_lines",
        "log_staging",
        lambda lines, warehouse, _: loads.stream_to_staging(
            lines, build_log_stager(), warehouse
        ),
    ),
    loads.stream_songplays: (
        "log_events",
        loads.STREAMED_FACTS,
        lambda events, warehouse, catalogue: loads.stream_facts(
            events, catalogue, warehouse
        ),
    ),
    loads.stream_users: (
        "log_events",
        loads.STREAMED_USERS,
        lambda events, warehouse, _: loads.keep_users(events, warehouse),
    ),
    loads.stream_catalogue: (
        "song_records",
        loads.STREAMED_SONGS,
        lambda records, warehouse, _: loads.stream_songs(records, warehouse),
    ),
    summaries.stream_hourly_plays: summary(summaries.HOURLY_PLAYS),
    summaries.stream_top_songs: summary(summaries.TOP_SONGS),
    summaries.stream_listening_sessions: summary(summaries.LISTENING_SESSIONS),
}


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, warehouse):
    warehouse.draft().commit({f"last_batch.{loads.STREAMED_USERS}": 4})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        loads.keep_users(read_parquet_stream(spark, tmp_path, "log_events"), warehouse)


def test_late_play_merges_sessions_spanning_multiple_days(spark, tmp_path, warehouse):
    long_session_times = [
        str(datetime(2024, 11, 1, 0, 10) + timedelta(minutes=20 * step))
        for step in range(288)
    ]
    isolated_times = ["2024-10-01 12:00:00", "2024-11-05 00:20:00"]

    def ingest_batch(name, times):
        write_table(
            tmp_path / "inbox" / name,
            "log_events",
            [make_event(i, time) for i, time in enumerate(times)],
        )
        events = read_parquet_stream(spark, tmp_path / "inbox", "log_events")
        summaries.stream_summary(events, summaries.LISTENING_SESSIONS, warehouse)
        return warehouse.read(summaries.LISTENING_SESSIONS)

    before = ingest_batch("on_time.parquet", long_session_times + isolated_times)
    assert rows(before, "plays") == [(1,), (1,), (288,)]
    after = ingest_batch("late.parquet", ["2024-11-05 00:19:59"])
    session_start = datetime(2024, 11, 1, 0, 10)
    session_end = datetime(2024, 11, 5, 0, 20)
    assert rows(after)[1:] == [
        (7, session_start, session_end, 290, session_start.date(), session_end.date())
    ]
    assert [path for path in before.inputFiles() if "2024-10-01" in path][
        0
    ] in after.inputFiles()


def test_incremental_json_staging_matches_batch_staging(spark, tmp_path, warehouse):
    line = '{"page": "NextSong", "userId": "7", "ts": %d}\n'
    for day in (1, 2):
        files = {
            f"{day}/{name}.json": line % day + "not json\n" + line % 2000
            for name in ("on_time", "_late")
        }
        root = write_tree(tmp_path / "logs", files)
        loads.stage_new_files(root, build_log_stager(), warehouse, files_per_batch=day)
    batch_result = build_log_stager().stage(lines_to_raw_input(read_lines(spark, root)))
    assert batch_result.accepted.count() == 8
    assert rows(warehouse.read("log_staging")) == rows(batch_result.accepted)
    assert rows(warehouse.read("log_staging_quarantine")) == rows(batch_result.rejected)


def test_user_upsert_rewrites_only_affected_buckets(spark, tmp_path, warehouse):
    def ingest_batch(name, user_ids):
        write_table(
            tmp_path / "inbox" / name,
            "log_events",
            [make_event(uid, user_id=str(uid)) for uid in user_ids],
        )
        loads.keep_users(
            read_parquet_stream(spark, tmp_path / "inbox", "log_events"), warehouse
        )
        return warehouse.read(loads.STREAMED_USERS)

    before = ingest_batch("all.parquet", range(100))
    after = ingest_batch("one.parquet", [5])
    assert rows(after, "user_id", "plays") == [
        (uid, 1 + (uid == 5)) for uid in range(100)
    ]
    assert (
        len(before.inputFiles()) == 8
        and len(set(before.inputFiles()) - set(after.inputFiles())) == 1
    )


def test_unmatched_plays_load_when_song_arrives_and_ids_stay_stable(
    spark, tmp_path, warehouse, monkeypatch
):
    def write_record(table, name, **values):
        text = json.dumps(values)
        row = {"file_path": f"{name}.json", "line_no": 1, "line": text, "body": text}
        write_table(tmp_path / table / name, table, [row])

    def run_pipeline():
        streams = (
            read_parquet_stream(spark, tmp_path / table, table)
            for table in ("song_files", "log_lines")
        )
        star.keep_star(*streams, warehouse)
        audit_tables(read_star(warehouse.snapshot()))
        return rows(warehouse.read("songplays"), "songplay_id", "song_id", "level")

    play = {"page": "NextSong", "userId": "7", "song": "Fjord", "artist": "Børge"}
    song = {"artist_id": "A1", "artist_name": "Børge"}
    write_record("log_lines", "a", **play, ts=9000, level="paid")
    write_record("song_files", "a", **song, song_id="S0", title="Other")
    assert run_pipeline() == []
    write_record("song_files", "b", **song, song_id="S1", title="Fjord")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(Transaction, "commit", lambda *_: 1 / 0)
        run_pipeline()
    assert run_pipeline() == [(1, "S1", "paid")]
    write_record("log_lines", "b", **play, ts=1000, level="free")
    assert run_pipeline() == [(1, "S1", "paid"), (2, "S1", "free")]
    assert rows(warehouse.read("users"), "level") == [("paid",)]
