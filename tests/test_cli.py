from pathlib import Path

import pytest

from tests.support.compare import rows
from tests.support.tiny_service import EXPECTED_STAR, write_source_folders
from tunemart import cli
from tunemart.jobs import all_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


def test_pipeline_end_to_end(spark, run, tmp_path, warehouse):
    source_dirs = write_source_folders(tmp_path)
    run("ingest", *source_dirs, warehouse.root)
    assert "4 plays carry an artist" in run(
        "load", *source_dirs, warehouse.root, "--namespace", "listening"
    )
    assert rows(spark.table("listening.users")) == EXPECTED_STAR["users"]
    assert "Night Bus" in run(
        "sql", warehouse.root, "SELECT title FROM songplays JOIN songs USING (song_id)"
    )
    assert "Fjord" in run("run", "weekly_song_chart", warehouse.root)

    run(
        "run",
        "epoch_to_local_time",
        warehouse.root,
        "--set",
        "zone=Asia/Tokyo",
        "--output",
        tmp_path / "out",
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "hour") == [
        (6,),
        (6,),
        (9,),
        (9,),
    ]

    run("merge", *source_dirs, warehouse.root)
    assert warehouse.read("songplays").count() == 8
    run("follow", source_dirs[1], warehouse.root, "--table", "log_staging")
    assert warehouse.read("log_staging").count() == 5


def test_lists_jobs_and_reports_invalid_arguments(run):
    assert "dim_users" in run("jobs")
    with pytest.raises(SystemExit, match="no job"):
        run("run", "nonsense", "data")
    with pytest.raises(SystemExit, match="target"):
        run("run", "dim_users", "data", "--set", "colour=red")


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"- `{name}`" not in job_docs] == []
