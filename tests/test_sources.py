import gzip
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.support.compare import configured, rows
from tests.support.tables import write_tree
from tunemart.execution import (
    iterate,
    materialize,
    run_concurrently,
    scratch_block,
    shared_folder,
)
from tunemart.model import TABLES
from tunemart.quality.constraints import preview_rows, preview_tables
from tunemart.sources import catalog, files
from tunemart.sources.delimited import read_tsv, write_tsv
from tunemart.sources.folders import SharedPath
from tunemart.sources.inputs import read_stored_star
from tunemart.sources.warehouse import TableLayout


def test_lists_and_reads_json_files_recursively(spark, tmp_path):
    included = {
        "top.json": "{}",
        "a/b/c/_deep é+%20.json": "é\r\n",
        "a/empty.json": "",
        ".hidden/in.json": "x",
    }
    root = write_tree(
        tmp_path / "my songs",
        {**included, "a/.no.json": "", "a/no.JSON": "", "no.json.bak": ""},
    )
    assert rows(files.list_json_files(spark, root)) == [
        (".hidden/in.json", ".hidden", 1, 1),
        ("a/b/c/_deep é+%20.json", "a/b/c", 3, 4),
        ("a/empty.json", "a", 1, 0),
        ("top.json", "", 0, 2),
    ]
    assert dict(files.read_documents(spark, root).collect()) == included


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    file_lines = {
        "a b+c%/é.json": [f"line {n}" * (n % 3) for n in range(500)],
        "year=1/b.json": ["only"],
    }
    root = write_tree(
        tmp_path / "my logs",
        {path: "\n".join(lines) + "\n" for path, lines in file_lines.items()},
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows(files.read_lines(spark, root))
    assert actual == [
        (path, n, line)
        for path, lines in file_lines.items()
        for n, line in enumerate(lines, 1)
    ]


def test_reads_every_listed_log_file(spark, tmp_path):
    paths = [
        "a.json",
        "_b.json",
        "_late/c.json",
        ".old/d.json",
        "_day=1/e.json",
        "f/_g=1.json",
        "_metadata.json",
    ]
    root = write_tree(
        tmp_path / "logs",
        dict.fromkeys([*paths, ".hidden.json", "_SUCCESS"], "\ufeffé\r\n\rlast"),
    )
    assert rows(files.list_json_files(spark, root), "file_path") == sorted(
        (path,) for path in paths
    )
    expected = [
        (path, n, line)
        for path in sorted(paths)
        for n, line in enumerate(["é", "", "last"], 1)
    ]
    assert rows(files.read_lines(spark, root)) == expected


@pytest.mark.parametrize("split_bytes", [1, 7])
def test_large_file_ignored_by_spark_is_split_across_partitions(
    spark, tmp_path, split_bytes
):
    content = b"first\r\n\n\r\r\n" + "é".encode() * 20 + b"\rx\ny\r\nlast\n"
    (tmp_path / "_a.json").write_bytes(content)
    (tmp_path / "_a.json.gz").write_bytes(gzip.compress(content))
    lines_df = files.scan_listed_lines(
        files.list_ignored_files(spark, str(tmp_path), "*"), str(tmp_path), split_bytes
    )
    lines = list(enumerate(content.decode().splitlines(), 1))
    assert rows(files.add_line_numbers(lines_df)) == [
        (path, *line) for path in ("_a.json", "_a.json.gz") for line in lines
    ]
    assert (
        len(
            set(
                rows(
                    lines_df.filter("file_path = '_a.json'").selectExpr(
                        "spark_partition_id()"
                    )
                )
            )
        )
        > 1
    )


def test_lists_flat_directory_in_batches(spark, tmp_path):
    for index in range(2 * files.ROWS_PER_BATCH + 1):
        (tmp_path / f"{index}.json").touch()
    assert (
        files.list_json_files(spark, str(tmp_path)).distinct().count()
        == 2 * files.ROWS_PER_BATCH + 1
    )


def test_tsv_round_trip(spark, tmp_path):
    texts = [
        "﻿mark",
        "a\tb",
        "a\r\nb\r",
        "\\",
        "\\t",
        "\\\t\\\\n",
        '"q"',
        " pad ",
        "\0",
        " 🎵",
        "\\N",
        None,
    ]
    typed_values = (Decimal("-0.50"), datetime(2024, 3, 10, 2, 30), True)
    df = spark.createDataFrame(
        [
            (text, index or None, *typed_values, text)
            for index, text in enumerate(texts)
        ],
        "first string, number bigint, amount decimal(4,2), time timestamp_ntz, flag boolean, last string",
    )
    write_tsv(df, str(tmp_path / "out"))
    assert rows(read_tsv(spark, str(tmp_path / "out"), df.schema)) == rows(df)
    with pytest.raises(Exception, match="does not have 5 fields"):
        read_tsv(spark, str(tmp_path / "out"), df.drop("last").schema).collect()


def test_draft_changes_are_isolated_until_commit(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    old_snapshot = warehouse.snapshot()
    draft = warehouse.draft()
    assert rows(draft.append("numbers", spark.range(2, 3))) == [(2,)]
    draft.replace("others", spark.range(1))
    assert draft.read("numbers").count() == 3
    assert (
        warehouse.read("numbers").count() == 2 and "others" not in warehouse.snapshot()
    )

    draft.commit({"batch": 1})
    assert warehouse.read("numbers").count() == 3 and warehouse.snapshot().notes == {
        "batch": 1
    }
    assert old_snapshot.read("numbers").count() == 2


def test_stale_draft_fails_with_commit_conflict(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.replace("numbers", spark.range(5))
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert warehouse.read("numbers").count() == 2


def test_exactly_one_concurrent_commit_succeeds(warehouse):
    def try_commit(writer):
        draft = warehouse.draft()
        barrier.wait()
        try:
            draft.commit({"writer": writer})
        except FileExistsError:
            return None
        return writer

    barrier = Barrier(3)
    with ThreadPoolExecutor(3) as pool:
        for version in range(1, 101):
            (winner,) = filter(None, pool.map(try_commit, "abc"))
            snapshot = warehouse.snapshot()
            assert (snapshot.version, snapshot.notes) == (version, {"writer": winner})
    assert len(list(Path(warehouse.root, "_commits").iterdir())) == 100


def test_old_commit_files_can_be_deleted(spark, warehouse):
    for row_count in (1, 2):
        warehouse.publish("numbers", spark.range(row_count))
    min(Path(warehouse.root, "_commits").glob("*.json")).unlink()
    assert warehouse.read("numbers").count() == 2
    warehouse.publish("numbers", spark.range(3))
    assert warehouse.snapshot().version == 3


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(ValueError):
        warehouse.draft().append("numbers", spark.range(2).toDF("other"))


def test_overwrites_only_specified_partitions(spark, warehouse):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    layout = TableLayout(time="day")
    warehouse.publish(
        "visits",
        spark.createDataFrame([(day, "old") for day in days], "day date, age string"),
        layout,
    )
    draft = warehouse.draft()
    unchanged_files = draft.read("visits", days[:1]).inputFiles()
    draft.replace_parts(
        "visits",
        spark.createDataFrame([(days[1], "new")], "day date, age string"),
        layout,
        days[1:],
    )
    assert rows(draft.read("visits")) == [(days[0], "old"), (days[1], "new")]
    assert draft.read("visits", days[:1]).inputFiles() == unchanged_files


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, warehouse
):
    draft = warehouse.draft()
    layout = TableLayout(time="day", period="month")
    for day in (1, 2, 3):
        draft.append(
            "visits", spark.sql(f"SELECT DATE '2024-01-0{day}' AS day"), layout
        )
    draft.commit()
    assert warehouse.unused_folders() == []

    warehouse.compact("visits")
    assert rows(warehouse.read("visits")) == rows(draft.read("visits"))
    assert len(warehouse.read("visits").inputFiles()) == 1
    assert rows(warehouse.snapshot().read_day("visits", date(2024, 1, 2))) == [
        (date(2024, 1, 2),)
    ]
    assert warehouse.unused_folders() == sorted(
        path.rpartition("/")[0] for path in draft.paths("visits")
    )


def test_materialize_writes_to_shared_directory(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_tables_are_deleted_after_their_block_or_iteration(spark):
    def exists(df):
        return SharedPath(spark, df.inputFiles()[0]).exists()

    def step(state_df):
        assert not any(map(exists, previous_dfs))
        previous_dfs.extend(
            [state_df, next_df := materialize(state_df.selectExpr("id + 1 AS id"))]
        )
        return next_df if len(previous_dfs) < 6 else None

    previous_dfs = []
    outer_df = materialize(spark.range(1))
    with scratch_block():
        final_df, concurrent_df = run_concurrently(
            spark, lambda: iterate(spark.range(1), step), lambda: materialize(outer_df)
        )
        assert rows(final_df) == [(2,)] and exists(concurrent_df)
    assert exists(outer_df) and not exists(final_df) and not exists(concurrent_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_reset_deletes_managed_files_in_owned_namespace(spark, awkward_dir, tmp_path):
    catalog.export_star(
        spark, read_stored_star(spark, awkward_dir), "old_star", str(tmp_path)
    )
    extra_df = spark.range(4).selectExpr("id", "concat('p/', id % 2) AS part")
    extra_df.write.partitionBy("part").saveAsTable("old_star.extra")
    spark.sql("CREATE VIEW old_star.shown AS SELECT 1 AS one")
    assert spark.table("old_star.songplays").count() == 2400
    data_files = list(tmp_path.rglob("*.parquet"))
    extra_df.write.saveAsTable("old_star.external", path=str(tmp_path / "external"))
    assert ("extra", 4) in rows(
        catalog.describe_namespace(spark, "old_star"), "table_name", "row_count"
    )

    for _ in range(2):
        catalog.reset_namespace(spark, "old_star", str(tmp_path))
    assert rows(
        spark.sql("SHOW TABLES IN old_star").filter("NOT isTemporary"), "tableName"
    ) == sorted((table.name,) for table in TABLES)
    assert rows(catalog.describe_namespace(spark, "old_star")) == sorted(
        (
            table.name,
            position,
            column,
            data_type,
            position == 1,
            column in table.required,
            0,
        )
        for table in TABLES
        for position, (column, data_type) in enumerate(table.types.items(), 1)
    )
    assert not any(map(Path.exists, data_files))
    assert spark.read.parquet(str(tmp_path / "external")).count() == 4


def test_reset_preserves_files_in_externally_created_namespace(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE inherited LOCATION '{tmp_path}/inherited'")
    spark.range(4).selectExpr("id", "concat('p/', id % 2) AS part").write.saveAsTable(
        "inherited.t", partitionBy="part"
    )
    catalog.reset_namespace(spark, "inherited", str(tmp_path))
    assert (
        not spark.catalog.tableExists("inherited.t")
        and spark.read.parquet(f"{tmp_path}/inherited/t").count() == 4
    )


@pytest.mark.parametrize("name", ["default", "a`; DROP", ""])
def test_reset_rejects_unsafe_names(spark, name):
    with pytest.raises(ValueError):
        catalog.reset_namespace(spark, name)


def test_append_resolves_columns_by_name(spark, tmp_path):
    catalog.reset_namespace(spark, "by_name", str(tmp_path))
    for _ in range(2):
        catalog.append_to_table(
            spark.sql("SELECT 'paid' AS level, 7 AS user_id"), "by_name.users"
        )
    assert rows(spark.table("by_name.users")) == [(7, None, None, None, "paid")] * 2
    with pytest.raises(ValueError):
        catalog.append_to_table(spark.range(1), "by_name.users")


def test_preview_returns_five_complete_rows_per_table(spark, awkward_dir):
    preview = [
        (name, json.loads(row_json))
        for name, row_json in preview_tables(spark, awkward_dir).collect()
    ]
    for table in TABLES:
        assert [list(row) for name, row in preview if name == table.name] == [
            table.columns
        ] * 5
    stored_users = [
        row.asDict() for row in read_stored_star(spark, awkward_dir)["users"].collect()
    ]
    assert all(row in stored_users for name, row in preview if name == "users")


def test_preview_reads_only_first_partition_when_it_has_enough_rows(spark):
    df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 10, id, raise_error('a later split was read')) AS id"
    )
    assert preview_rows({"songplays": df}).count() == 5
