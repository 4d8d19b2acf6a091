"""Schemas and readers for job input tables.

A data directory stores each table as a ``<name>.parquet`` file or directory. A warehouse can also be used as
a data directory: its tables are resolved by name, and its star schema provides the ``stored_`` tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.clock import is_between
from tunemart.model import SOURCE_COLUMNS, SONGPLAYS, TABLES, Star
from tunemart.sources.folders import SharedPath
from tunemart.sources.warehouse import Snapshot, Warehouse

# Typical size of a Parquet row group, which a scan cannot split across tasks.
ROW_GROUP_BYTES = 128 * 2**20

_LINES_SCHEMA = "file_path string, line_no bigint, line string"

SCHEMAS = {
    "log_events": (
        "file_path string, line_no bigint, artist string, auth string, first_name string, gender string, "
        "item_in_session int, last_name string, level string, location string, method string, page string, "
        "registration bigint, session_id bigint, song string, status int, ts bigint, user_agent string, "
        "user_id string"
    ),
    "song_records": (
        "file_path string, num_songs int, artist_id string, artist_name string, artist_location string, "
        "artist_latitude decimal(38,18), artist_longitude decimal(38,18), song_id string, title string, "
        "year int, duration decimal(38,18)"
    ),
    "log_lines": _LINES_SCHEMA,
    "song_tsv_lines": _LINES_SCHEMA,
    "song_files": "file_path string, body string",
    "key_changes": "request_id bigint, entity string, op string, old_key string, new_key string",
    **{f"stored_{table.name}": table.ddl for table in TABLES},
}


def _resolve_table_paths(snapshot: Snapshot, name: str) -> list[str]:
    table_name = name.removeprefix("stored_")
    return (
        snapshot.paths(table_name)
        if table_name in snapshot
        else [f"{snapshot.root}/{name}.parquet"]
    )


def _read_table(snapshot: Snapshot, name: str) -> DataFrame:
    return snapshot.spark.read.schema(SCHEMAS[name]).parquet(
        *_resolve_table_paths(snapshot, name)
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return _read_table(Warehouse(spark, data_dir).snapshot(), name)


def get_input_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of an input table's files in bytes."""
    return sum(
        SharedPath(spark, path).size_bytes()
        for path in _resolve_table_paths(Warehouse(spark, data_dir).snapshot(), name)
    )


def read_raw_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning it if it has too few row groups to use half the cores.

    Parsing costs far more than this small shuffle. Larger tables are parsed without repartitioning.
    """
    df = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if get_input_size_bytes(spark, data_dir, name) >= num_cores * ROW_GROUP_BYTES / 2:
        return df
    return df.repartition(
        num_cores, *(column for column in SOURCE_COLUMNS if column in df.columns)
    )


def read_facts(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the fact table, optionally within an inclusive date range. Warehouse reads prune monthly partitions."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if (start_date or end_date) and SONGPLAYS.name in snapshot:
        return snapshot.read_dated(SONGPLAYS.name, start_date, end_date).select(
            *SONGPLAYS.columns
        )
    return _read_table(snapshot, "stored_songplays").filter(
        is_between(F.col("start_time").cast("date"), start_date, end_date)
    )


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the previously loaded star schema tables from `data_dir`, keyed by table name."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return {
        table.name: _read_table(snapshot, f"stored_{table.name}") for table in TABLES
    }
