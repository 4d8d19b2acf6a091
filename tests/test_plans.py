"""Check that physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.compare import LARGE_DATA_CONF, configured, executed_plan
from tunemart.jobs import all_jobs
from tunemart.plans import records
from tunemart.plans.dimensions import build_time_dimension
from tunemart.plans.facts import match_plays
from tunemart.sources.inputs import read_input

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.mark.parametrize(
    "name",
    [
        "star_full_load",
        "stage_log_lines",
        "surrogate_keys",
        "user_level_history",
        "weekly_song_chart",
        "active_users_rolling",
        "peak_concurrent_sessions",
        "related_artists",
        "match_misspelled",
        "recommend_songs",
        "artist_payout_shares",
        "profile_star",
    ],
)
def test_job_plans_have_no_unscalable_operators(
    spark, awkward_dir, written_plans, name
):
    result_df = all_jobs()[name](spark, awkward_dir)
    assert not any(
        map(UNSCALABLE_OPERATORS.search, [*written_plans, get_physical_plan(result_df)])
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, written_plans
):
    all_jobs()["latest_per_key"](spark, awkward_dir)
    assert re.search("Exchange.*WindowGroupLimit.*Partial", written_plans[0], re.DOTALL)


def test_incremental_load_copies_stored_facts_without_shuffle(
    spark, awkward_dir, written_plans
):
    all_jobs()["star_incremental_load"](spark, awkward_dir)
    (copy_plan,) = (plan for plan in written_plans if "stored_songplays" in plan)
    assert "Exchange" not in copy_plan


def test_log_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            build_time_dimension(records.read_valid_plays(spark, awkward_dir))
        )
    assert "EqualTo(page,NextSong)" in plan and "GreaterThanOrEqual(ts,0)" in plan
    assert (
        "ReadSchema: struct<level:string,page:string,ts:bigint,user_id:string>" in plan
    )


def test_match_plays_uses_skew_join_when_catalogue_is_too_large_to_broadcast(
    spark, awkward_dir
):
    log_df = read_input(spark, awkward_dir, "log_events")
    events_df = log_df.withColumn(
        "line_no",
        F.expr("explode(transform(sequence(1, 20), copy -> xxhash64(line_no, copy)))"),
    )
    facts_df = match_plays(
        records.get_valid_plays(events_df.repartition(8)),
        records.read_valid_songs(spark, awkward_dir),
    )
    with configured(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(facts_df)
