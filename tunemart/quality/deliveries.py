"""Quality checks on collector input: malformed records, schema drift, duplicates and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.cleaning import ISO_DATE_PATTERN, matches
from tunemart.functions.clock import event_date
from tunemart.functions.json_values import explode_keys
from tunemart.functions.text import file_name
from tunemart.model import SOURCE_COLUMNS
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import first_per_key
from tunemart.sources.inputs import read_input, read_raw_input
from tunemart.sources.warehouse import COMPACT, Warehouse
from tunemart.staging.logs import LOG_KEYS, build_log_stager
from tunemart.staging.songs import build_song_stager
from tunemart.staging.stager import json_files_to_raw_input, lines_to_raw_input


def profile_keys(lines: DataFrame, expected_keys: Sequence[str]) -> DataFrame:
    """Count lines by top-level key and JSON type, with the first and last file containing each combination.

    Lines that lack one of `expected_keys` are reported under the type ``missing`` for that key. This count is
    computed per file, as total lines minus lines containing the key.
    """
    file_key_counts = materialize(
        explode_keys(lines, "line").groupBy("file_path", "key", "json_type").count()
    )
    is_expected = F.col("key").isin(*expected_keys)
    line_totals = file_key_counts.filter("key IS NULL").withColumn(
        "key", F.explode(F.lit(list(expected_keys)))
    )
    missing_counts = (
        line_totals.unionByName(
            file_key_counts.filter(is_expected).withColumn("count", -F.col("count"))
        )
        .groupBy("file_path", "key")
        .agg(F.lit("missing").alias("json_type"), F.sum("count").alias("count"))
    )
    return (
        file_key_counts.unionByName(missing_counts)
        .filter("key IS NOT NULL AND count > 0")
        .groupBy(
            F.col("key").alias("key_name"), "json_type", is_expected.alias("is_read")
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct event, with its occurrence count in ``copies``."""
    payload_columns = [
        column for column in events.columns if column not in SOURCE_COLUMNS
    ]
    # Leading the key with a hash lets the sort distinguish most rows without comparing strings.
    hashed = events.withColumn("digest", F.xxhash64(*payload_columns))
    return first_per_key(
        hashed, ["digest", *payload_columns], SOURCE_COLUMNS, copies=F.count("*")
    ).drop("digest")


def summarize_arrival_delays(events: DataFrame) -> DataFrame:
    """Count events and files by file date (parsed from the file name) and event date."""
    file_event_counts = events.groupBy(
        "file_path", event_date(F.col("ts")).alias("event_date")
    ).count()
    date_prefix = F.substring(file_name(F.col("file_path")), 1, 10)
    file_date = F.when(
        matches(date_prefix, ISO_DATE_PATTERN), date_prefix.try_cast("date")
    )
    return (
        file_event_counts.withColumn("file_date", file_date)
        .groupBy(
            "file_date",
            "event_date",
            F.datediff("file_date", "event_date").alias("days_late"),
        )
        .agg(F.sum("count").alias("events"), F.count("*").alias("file_count"))
    )


def quarantine_json_input(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw log lines and song files that fail staging, with the rejection reason, for repair and replay."""
    sources = {
        "log_lines": build_log_stager().stage(
            lines_to_raw_input(read_raw_input(spark, data_dir, "log_lines"))
        ),
        "song_files": build_song_stager().stage(
            json_files_to_raw_input(read_raw_input(spark, data_dir, "song_files"))
        ),
    }
    rejected = union_all(
        staged.rejected.select(F.lit(name).alias("source_table"), "*")
        for name, staged in sources.items()
    )
    return Warehouse(spark, target).publish("quarantine", rejected, COMPACT)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields, missing fields and type changes in the raw logs, which the load's fixed schema hides."""
    return profile_keys(read_raw_input(spark, data_dir, "log_lines"), LOG_KEYS)


def dedup_resent_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the deduplicated event log and report how many times each event was delivered."""
    events = deduplicate_events(read_input(spark, data_dir, "log_events"))
    written = Warehouse(spark, target).publish("distinct_events", events)
    return written.select(
        *SOURCE_COLUMNS,
        "user_id",
        "session_id",
        "item_in_session",
        "ts",
        "page",
        "copies",
    )


def late_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event dates in each day's log files, to identify dates that need reloading due to late events."""
    return summarize_arrival_delays(read_input(spark, data_dir, "log_events"))
