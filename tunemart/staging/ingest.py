"""Ingest raw JSON directories into the input tables used by downstream jobs. No cleaning is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.sources.files import read_documents, read_lines
from tunemart.sources.inputs import read_raw_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.logs import build_json_stager
from tunemart.staging.songs import SONG_COLUMNS
from tunemart.staging.stager import Stager, json_files_to_raw_input, lines_to_raw_input

# Every JSON key that the event collectors log, mapped to its Spark SQL type.
EVENT_KEYS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "bigint",
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}


def build_event_stager() -> Stager:
    return build_json_stager("log_events", EVENT_KEYS)


def build_song_record_stager() -> Stager:
    return build_json_stager("song_records", {"num_songs": "int", **SONG_COLUMNS})


def ingest_folders(song_dir: str, log_dir: str, warehouse: Warehouse) -> None:
    """Publish the raw ``song_files`` and ``log_lines``, then parse them into ``song_records`` and ``log_events``."""
    song_files_df = warehouse.publish(
        "song_files", read_documents(warehouse.spark, song_dir)
    )
    log_lines_df = warehouse.publish("log_lines", read_lines(warehouse.spark, log_dir))
    build_song_record_stager().load(json_files_to_raw_input(song_files_df), warehouse)
    build_event_stager().load(lines_to_raw_input(log_lines_df), warehouse)


def stage_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every raw log field into a typed column and quarantine lines that do not match the schema."""
    return build_event_stager().load(
        lines_to_raw_input(read_raw_input(spark, data_dir, "log_lines")),
        Warehouse(spark, output_dir),
    )
