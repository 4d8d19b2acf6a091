"""Test the warehouse state after each load. Return values are covered by the SQL equivalence tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    configured,
    is_staging_empty,
    count_scanned_partitions,
    rows,
    count_scanned_rows,
)
from tests.support.tables import (
    make_event,
    make_songplay,
    make_song_record,
    write_data_folder,
    write_tree,
)
from tests.support.tiny_service import EXPECTED_STAR, write_source_folders
from tunemart.model import DIMENSIONS, SONGS, TABLES
from tunemart.plans import (
    curation,
    erasure,
    full_load,
    incremental,
    merges,
    records,
    repairs,
    restartable,
    serving,
)
from tunemart.plans.audit import IntegrityError, audit_tables
from tunemart.plans.layout import look_up
from tunemart.plans.publishing import read_star, write_tables
from tunemart.quality.constraints import conform_to_schema, find_foreign_key_violations
from tunemart.sources.inputs import read_facts, read_input, read_stored_star
from tunemart.sources.warehouse import DAY_COLUMN, Transaction, Warehouse


def collect_star_rows(warehouse):
    return {
        name: rows(df.drop("songplay_id"))
        for name, df in read_star(warehouse.snapshot()).items()
    }


@pytest.fixture
def small_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data",
        song_records=[
            make_song_record("1.json"),
            make_song_record("2.json", song_id="S2", title="Other", artist_id="A2"),
        ],
        log_events=[
            make_event(1, first_name="Kim"),
            make_event(2, "2024-11-05 12:03:00", user_id="8", song="Other"),
            make_event(
                1,
                "2024-12-01 09:00:00",
                file_path="log_data/2024/12/b.json",
                level="paid",
            ),
        ],
        stored_songplays=[make_songplay(2**33, user_id=99)],
        stored_users=[{"user_id": 7, "first_name": "Old", "level": "free"}],
        stored_songs=[{"song_id": "S1", "title": "As stored"}],
        stored_time=[{"start_time": datetime(2024, 11, 5, 12), "hour": -1}] * 2,
    )


def test_full_load_builds_expected_star_schema_idempotently(spark, tmp_path, warehouse):
    # Synthetic inputs, intentionally invalid.
    songs = {
        "cut.json": '{"song_id": "S',
        "year.json": '{"song_id": "S9", "artist_id": "A9", "year": 40000}',
    }
    lines = [
        "not json",
        '{"page": "NextSong", "userId": 9, "ts": 1, "sessionId": "expired"}',
    ]
    source_dirs = write_source_folders(tmp_path, songs, lines)
    warehouse.publish("left_over", spark.range(1))
    for _ in range(2):
        assert full_load.load_star(*source_dirs, warehouse).matched_plays == 4

    assert collect_star_rows(warehouse) == EXPECTED_STAR
    assert rows(warehouse.read("songplays"), "songplay_id") == [(1,), (2,), (3,), (4,)]
    assert all(
        warehouse.read(table.name).dtypes == list(table.types.items())
        for table in TABLES
    )
    assert {
        name: rows(warehouse.read(name), "reason")
        for name in records.STAGING_QUARANTINES
    } == {
        "song_staging_quarantine": [("malformed",)],
        "log_staging_quarantine": [("malformed",)],
        "rejected_staged_songs": [("year: out_of_range",)],
        "rejected_staged_plays": [("session_id: not_a_number",)],
    }
    assert "left_over" in warehouse.snapshot() and is_staging_empty(spark)


def test_strict_load_fails_on_single_malformed_line(spark, tmp_path, warehouse):
    with pytest.raises(IntegrityError, match="log_staging_quarantine: 1 rows"):
        full_load.load_star(
            *write_source_folders(tmp_path, extra_lines=["{"]), warehouse, strict=True
        )
    assert not Path(warehouse.root).exists() and is_staging_empty(spark)


def test_empty_source_dirs_produce_empty_tables(tmp_path, warehouse):
    result = full_load.load_star(
        write_tree(tmp_path / "songs", {}), write_tree(tmp_path / "logs", {}), warehouse
    )
    assert result.matched_plays == 0
    assert collect_star_rows(warehouse) == {table.name: [] for table in TABLES}


def test_failed_audit_publishes_nothing(spark, awkward_dir, warehouse, monkeypatch):
    build_dimensions = full_load.dimensions_from

    def build_with_empty_users(batch):
        dimensions = build_dimensions(batch)
        return {**dimensions, "users": dimensions["users"].limit(0)}

    monkeypatch.setattr(full_load, "dimensions_from", build_with_empty_users)
    with pytest.raises(IntegrityError, match="foreign key songplays.user_id"):
        full_load.star_full_load(spark, awkward_dir, warehouse.root)
    assert not warehouse.snapshot().tables and is_staging_empty(spark)


def test_audit_reports_all_constraint_violations(spark, small_dir):
    star = dict(read_stored_star(spark, small_dir))
    star["songs"] = star["songs"].withColumns(
        {"song_id": F.lit(None).cast("string"), "artist_id": F.lit("A7")}
    )
    star["songplays"] = star["songplays"].union(
        star["songplays"].withColumn("user_id", F.lit(None))
    )
    with pytest.raises(IntegrityError) as exc_info:
        audit_tables(star)
    assert exc_info.value.violations == {
        "primary key songs": 1,
        "primary key time": 2,
        "primary key songplays": 2,
        "not null songplays.user_id": 1,
        "foreign key songplays.start_time": 2,
        "foreign key songplays.user_id": 1,
        "foreign key songplays.song_id": 2,
        "foreign key songplays.artist_id": 2,
        "foreign key songs.artist_id": 1,
    }


def test_strict_load_is_atomic(spark, small_dir, awkward_dir, warehouse):
    assert (
        rows(
            full_load.star_load_strict(spark, awkward_dir, warehouse.root), "published"
        )
        == [(False,)] * 9
    )
    assert not Path(warehouse.root).exists()
    assert (
        rows(full_load.star_load_strict(spark, small_dir, warehouse.root), "published")
        == [(True,)] * 9
    )
    assert [
        len(table_rows) for table_rows in collect_star_rows(warehouse).values()
    ] == [2, 2, 2, 3, 3]
    assert is_staging_empty(spark)


def test_merge_preserves_existing_rows_and_upserts_only_users(
    spark, small_dir, warehouse
):
    incremental.star_incremental_load(spark, small_dir, warehouse.root)
    assert rows(warehouse.read("songs"), "song_id", "title") == [
        ("S1", "As stored"),
        ("S2", "Other"),
    ]
    assert rows(warehouse.read("users"), "user_id", "first_name", "level") == [
        (7, None, "paid"),
        (8, None, "free"),
    ]
    assert rows(warehouse.read("time"), "hour") == [(-1,), (9,), (12,)]
    fact_files = set(warehouse.read("songplays").inputFiles())

    rerun_report_df = incremental.star_incremental_load(
        spark, small_dir, warehouse.root
    )
    assert rows(rerun_report_df.filter("inserted > 0"), "table_name", "inserted") == [
        ("songplays", 3)
    ]
    assert rows(warehouse.read("songplays"), "songplay_id") == [
        (2**33 + offset,) for offset in range(7)
    ]
    assert fact_files < set(warehouse.read("songplays").inputFiles())


def test_merge_rejects_duplicate_batch_name(spark, small_dir, warehouse):
    batch = records.read_batch(spark, small_dir)
    incremental.import_tables(read_stored_star(spark, small_dir), warehouse)
    incremental.merge_batch(batch, warehouse, "tuesday")
    with pytest.raises(ValueError, match="merged already"):
        incremental.merge_batch(batch, warehouse, "tuesday")
    assert warehouse.read("songplays").count() == 4


def test_single_table_merge_publishes_only_schema_columns(spark, small_dir, warehouse):
    assert "inserted" in merges.merge_songs(spark, small_dir, warehouse.root).columns
    assert warehouse.read("songs").columns == SONGS.columns
    report_df = incremental.star_incremental_load(spark, small_dir, warehouse.root)
    assert rows(report_df.filter("table_name = 'songs'"), "inserted", "skipped") == [
        (0, 2)
    ]


def test_resumed_load_matches_uninterrupted_load(spark, small_dir, warehouse):
    batch = records.read_batch(spark, small_dir)
    reference_warehouse = Warehouse(spark)
    full_load.rebuild_star(batch, reference_warehouse)

    def fail_on_time_table(table_name):
        if table_name == "time":
            raise restartable.LoadStopped

    with pytest.raises(restartable.LoadStopped):
        restartable.load_table_by_table(batch, warehouse, "monday", fail_on_time_table)
    partial_snapshot = warehouse.snapshot()
    assert list(partial_snapshot.tables) == [
        "artists",
        "songs",
        "users",
    ] and is_staging_empty(spark)
    assert list(Path(warehouse.root, "time").rglob("*.parquet"))

    restartable.load_table_by_table(batch, warehouse, "monday")
    assert collect_star_rows(warehouse) == collect_star_rows(reference_warehouse)
    assert all(
        warehouse.snapshot().paths(name) == partial_snapshot.paths(name)
        for name in partial_snapshot.tables
    )


def test_retry_after_failed_commit_does_not_duplicate_facts(
    spark, small_dir, warehouse, monkeypatch
):
    events_df = read_input(spark, small_dir, "log_events")
    songs_df = records.read_valid_songs(spark, small_dir)
    original_commit = Transaction.commit

    def fail_on_fact_commit(transaction, notes=None):
        if restartable.TRACED_FACTS in transaction:
            raise restartable.LoadStopped
        original_commit(transaction, notes)

    with monkeypatch.context() as patch, pytest.raises(restartable.LoadStopped):
        patch.setattr(Transaction, "commit", fail_on_fact_commit)
        restartable.load_unseen_files(events_df, songs_df, warehouse)

    december_df = events_df.filter("file_path LIKE '%/12/%'")
    assert [
        restartable.load_unseen_files(df, songs_df, warehouse)
        for df in (december_df, events_df, events_df)
    ] == [1, 1, 0]
    assert rows(warehouse.read(restartable.TRACED_FACTS), "songplay_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows(restartable.build_file_report(warehouse), "loaded_run", "facts") == [
        (2, 1),
        (3, 2),
    ]


def test_every_record_is_either_conformed_or_quarantined_unchanged(
    spark, awkward_dir, warehouse
):
    conform_to_schema(spark, awkward_dir, warehouse.root)
    inputs = {
        "songs": read_input(spark, awkward_dir, "song_records"),
        "plays": records.filter_candidate_plays(
            read_input(spark, awkward_dir, "log_events")
        ),
    }
    for kind, source_df in inputs.items():
        rejected_df = warehouse.read(f"rejected_{kind}").drop("reason")
        assert (
            0
            < rejected_df.count()
            == source_df.count() - warehouse.read(f"conformed_{kind}").count()
        )
        assert rejected_df.exceptAll(source_df).isEmpty()


def test_delete_restrict_removes_only_reported_keys_and_creates_no_orphans(
    spark, sample_dir, warehouse
):
    before = read_stored_star(spark, sample_dir)
    outcomes_df = curation.delete_restrict(spark, sample_dir, warehouse.root)
    after = {
        **before,
        **{table.name: warehouse.read(table.name) for table in DIMENSIONS},
    }
    deleted_keys = {
        (name, str(row[0]))
        for name in before
        for row in before[name].exceptAll(after[name]).collect()
    }
    assert deleted_keys and deleted_keys == set(
        rows(outcomes_df.filter("outcome = 'deleted'"), "entity", "old_key")
    )
    assert rows(find_foreign_key_violations(after)) == rows(
        find_foreign_key_violations(before)
    )


def test_update_cascade_updates_all_references_and_preserves_other_values(
    spark, sample_dir, warehouse
):
    before = read_stored_star(spark, sample_dir)
    curation.update_cascade(spark, sample_dir, warehouse.root)
    requests = warehouse.read("rekey_requests").collect()
    assert {request.refusal for request in requests} == {
        None,
        "absent",
        "malformed",
        "taken",
        "conflicting",
    }

    primary_keys = {table.name: table.key for table in DIMENSIONS}
    changes = {
        (primary_keys[entity], old): new
        for entity, old, new, reject_reason in requests
        if reject_reason is None
    }
    for name, df in before.items():
        expected = [
            [changes.get((c, str(v)), str(v)) for c, v in row.asDict().items()]
            for row in df.collect()
        ]
        assert sorted(
            list(map(str, row)) for row in warehouse.read(name).collect()
        ) == sorted(expected)


def test_placeholder_rows_resolve_all_foreign_key_violations(
    spark, awkward_dir, warehouse
):
    before = read_stored_star(spark, awkward_dir)
    inserted_count = repairs.repair_orphans(spark, awkward_dir, warehouse.root).count()
    after = {
        **before,
        **{table.name: warehouse.read(table.name) for table in DIMENSIONS},
    }
    assert find_foreign_key_violations(after).isEmpty()
    assert (
        0
        < inserted_count
        == sum(after[name].count() - before[name].distinct().count() for name in before)
    )


def test_fact_layout_enables_data_skipping_on_all_lookup_columns(spark, warehouse):
    facts_df = spark.range(200_000).selectExpr(
        "id AS songplay_id",
        "make_timestamp_ntz(2024, 9, CAST(1 + id % 4 AS int), 0, 0, 0) AS start_time",
        "id DIV 3 AS user_id",
        "concat('S', pmod(hash(id), 5000)) AS song_id",
        "concat('A', pmod(hash(id), 500)) AS artist_id",
    )
    many_files_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    transaction = warehouse.draft()
    with configured(spark, many_files_conf):
        write_tables(transaction, {"songplays": facts_df})

    lookups = {
        "start_time": "2024-09-02 00:00:00",
        "user_id": "777",
        "song_id": "S1234",
        "artist_id": "A234",
    }
    for column, value in lookups.items():
        assert (
            0
            < count_scanned_rows(look_up(transaction, "songplays", column, value))
            <= 200_000 * 11 / 32
        ), column


@pytest.mark.parametrize(
    "mend", [repairs.repair_orphans, curation.update_cascade, curation.delete_restrict]
)
def test_merge_succeeds_after_repair_or_curation(spark, sample_dir, warehouse, mend):
    mend(spark, sample_dir, warehouse.root)
    timestamp_count = warehouse.read("time").select("start_time").distinct().count()
    report = incremental.star_incremental_load(
        spark, sample_dir, warehouse.root
    ).collect()
    assert all(row.rows_after == row.rows_before + row.inserted for row in report)
    assert [row.rows_before for row in report if row.table_name == "time"] == [
        timestamp_count
    ]


def test_reload_overwrites_full_days_and_is_rerunnable(spark, tmp_path, warehouse):
    times = [
        "2024-10-31 12:00:00",
        "2024-11-04 23:59:59",
        "2024-11-05 00:00:00",
        "2024-11-06 08:00:00",
    ]
    events = [
        make_event(1, "2024-11-04 23:59:59.6"),
        make_event(2),
        make_event(3, times[3], song="Unknown"),
        make_event(4, level="premium"),
    ]
    facts = [make_songplay(10 * i, time) for i, time in enumerate(times, 1)]
    data_dir = write_data_folder(
        tmp_path / "in",
        song_records=[make_song_record("1")],
        log_events=events,
        stored_songplays=facts,
    )
    assert rows(incremental.star_reload_days(spark, data_dir, warehouse.root)) == [
        (date(2024, 10, 31), False, 1, 1, 1, 1),
        (date(2024, 11, 4), False, 1, 1, 1, 1),
        (date(2024, 11, 5), True, 1, 2, 1, 1),
        (date(2024, 11, 6), True, 1, 0, 0, 0),
    ]
    assert rows(warehouse.read("songplays"), "songplay_id") == [
        (10,),
        (20,),
        (41,),
        (42,),
    ]

    first_run_rows = collect_star_rows(warehouse)
    october_paths = warehouse.snapshot().paths("songplays", [date(2024, 10, 1)])
    incremental.star_reload_days(spark, data_dir, warehouse.root)
    assert (
        collect_star_rows(warehouse) == first_run_rows
        and warehouse.read("rejected_plays").count() == 1
    )
    assert warehouse.snapshot().paths("songplays", [date(2024, 10, 1)]) == october_paths


def test_erasure_removes_all_user_id_variants_and_preserves_other_rows(
    spark, tmp_path, warehouse
):
    keys = ["007", "7", "0", "99", " 8", None]
    lines = [
        '{"userId": "07"}',
        '{"userId": 7}',
        '{"userId": 0}',
        '{"userID": 7}',
        '{"userId": 7.0}',
        '{"userId": 7',
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        key_changes=[
            {"entity": "users", "op": "delete", "old_key": key} for key in keys
        ],
        stored_users=[{"user_id": 7}, {"user_id": 8}],
        stored_songplays=[
            make_songplay(1),
            make_songplay(2),
            make_songplay(3, user_id=8),
        ],
        log_events=[
            make_event(1, user_id="0007", page="Home", ts=None),
            make_event(2, user_id="7 "),
            make_event(3, user_id=None),
        ],
        log_lines=[
            {"file_path": "a.json", "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ],
    )
    report_df = erasure.erase_users(spark, data_dir, warehouse.root)
    assert rows(report_df) == [
        (0, 1, 0, 0, 0, 1),
        (7, 2, 1, 2, 1, 2),
        (99, 1, 0, 0, 0, 0),
    ]
    assert (
        rows(warehouse.read("log_lines"))
        == rows(read_input(spark, data_dir, "log_lines"))[3:]
    )
    assert (
        rows(warehouse.read("log_events"))
        == rows(read_input(spark, data_dir, "log_events"))[1:]
    )
    assert (
        rows(warehouse.read("songplays"), "user_id")
        == rows(warehouse.read("users"), "user_id")
        == [(8,)]
    )
    assert rows(warehouse.read(erasure.UNUSABLE_REQUESTS), "old_key") == [
        (None,),
        (" 8",),
    ]
    assert rows(warehouse.read(erasure.UNREADABLE_LINES)) == [
        ("a.json", 6, "malformed")
    ]


def test_date_filter_prunes_to_one_partition_in_warehouse_and_catalog(
    spark, tmp_path, warehouse
):
    times = [
        "2024-08-31 23:59:59",
        "2024-09-01 00:00:00",
        "2024-09-02 00:00:00",
        "2024-09-02 23:59:59",
        "2024-10-02",
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        stored_songplays=[make_songplay(i, time) for i, time in enumerate(times)],
        stored_users=[{"user_id": 7}],
        stored_artists=[{"artist_id": "A1"}],
        stored_songs=[{"song_id": "S1", "duration": Decimal("1.5")}],
        stored_time=[{"start_time": datetime(2024, 9, 2)}] * 2,
    )
    day = date(2024, 9, 2)
    for _ in range(2):
        report_df = serving.serve_star_sql(
            spark, data_dir, namespace="served", first=str(day), last=str(day)
        )
    assert (
        rows(report_df) == [(day, 2, 1, 1, Decimal(3), 1)]
        and dict(report_df.dtypes)["seconds"] == "decimal(28,5)"
    )

    incremental.import_tables(read_stored_star(spark, data_dir), warehouse)
    for facts_df in (
        spark.sql(f"SELECT * FROM served.songplays WHERE play_date = '{day}'"),
        read_facts(spark, warehouse.root, day, day),
        warehouse.snapshot().read_dated("songplays").filter(f"{DAY_COLUMN} = '{day}'"),
    ):
        assert (
            rows(facts_df, "songplay_id") == [(2,), (3,)]
            and count_scanned_partitions(facts_df) == 1
        )
