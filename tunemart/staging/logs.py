"""Staging for event logs in JSON Lines format."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tunemart.functions.cleaning import empty_to_null, parse_identifier, strip_quotes
from tunemart.functions.clock import calendar_fields, event_time, utc_to_local
from tunemart.functions.json_values import parse_objects
from tunemart.model import PLAY_PAGE
from tunemart.sources.inputs import read_raw_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.stager import Columns, Stager, build_schema, lines_to_raw_input

# JSON keys read from each event. TEXT_KEYS is the subset that is staged as strings.
TEXT_KEYS = (
    "song",
    "artist",
    "firstName",
    "lastName",
    "gender",
    "level",
    "sessionId",
    "location",
    "userAgent",
)
LOG_KEYS = ("page", "ts", "userId", *TEXT_KEYS)

# JSON keys included in the untyped staging table used for debugging.
INSPECTED_KEYS = [
    "userId",
    "sessionId",
    "page",
    "level",
    "ts",
    "status",
    "song",
    "artist",
    "userAgent",
]

PLAY_COLUMNS = {
    "song": StringType(),
    "artist": StringType(),
    "user_id": LongType(),
    "first_name": StringType(),
    "last_name": StringType(),
    "gender": StringType(),
    "level": StringType(),
    "session_id": StringType(),
    "location": StringType(),
    "user_agent": StringType(),
    "start_time": TimestampNTZType(),
    "hour": IntegerType(),
    "day": IntegerType(),
    "week": IntegerType(),
    "month": IntegerType(),
    "year": IntegerType(),
    "weekday": BooleanType(),
}


def to_snake_case(key: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", key).lower()


def parse_plays(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse song play events that have a user ID, converting their timestamps to local time in `zone`.

    Other events are dropped. Malformed lines and plays with an invalid user ID or timestamp get a rejection reason.
    """
    events = parse_objects(raw, "raw_text", LOG_KEYS)
    user_id = events["userId"].text_if_set()
    is_play = (events["page"].text == PLAY_PAGE) & user_id.isNotNull()
    plays = events.rows.filter(~events.is_object | is_play).select(
        *raw.columns,
        events.reason.alias("reason"),
        user_id.alias("user_id"),
        events["ts"].whole_number().alias("ts"),
        *(events[key].text_if_set().alias(to_snake_case(key)) for key in TEXT_KEYS),
    )
    typed_df = plays.withColumns(
        {
            "user_id": parse_identifier(F.col("user_id")),
            "user_agent": empty_to_null(strip_quotes(F.col("user_agent"))),
            "start_time": utc_to_local(event_time(F.col("ts")), zone),
        }
    )
    rejection_reason = F.when(F.col("user_id").isNull(), "bad_user").when(
        F.col("start_time").isNull(), "bad_ts"
    )
    return typed_df.withColumns(
        {
            "reason": F.coalesce("reason", rejection_reason),
            **calendar_fields(F.col("start_time")),
        }
    )


def build_log_stager(zone: str = "UTC") -> Stager:
    return Stager("log_staging", PLAY_COLUMNS, partial(parse_plays, zone=zone))


def build_json_stager(table_name: str, keys: Columns) -> Stager:
    """Build a generic JSON stager that extracts `keys` into snake_case columns without filtering rows.

    A list of keys produces string columns; a mapping produces typed ones. Only ``""`` and JSON null become null.
    """
    schema = build_schema(keys)

    def extract_fields(raw: DataFrame) -> DataFrame:
        objects = parse_objects(raw, "raw_text", schema.names)
        values = (
            empty_to_null(objects[key].text).alias(to_snake_case(key))
            for key in schema.names
        )
        return objects.rows.select(
            *raw.columns, objects.reason.alias("reason"), *values
        )

    return Stager(
        table_name,
        {to_snake_case(field.name): field.dataType for field in schema},
        extract_fields,
    )


def stage_log_lines(
    spark: SparkSession, data_dir: str, target: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Load plays with a user ID from raw logs into a typed staging table, numbered in arrival order."""
    raw = lines_to_raw_input(read_raw_input(spark, data_dir, "log_lines"))
    return build_log_stager(zone).load(raw, Warehouse(spark, target), numbered=True)


def stage_untyped(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage every parseable log line as string columns, for inspecting the raw values the collectors sent."""
    raw = lines_to_raw_input(read_raw_input(spark, data_dir, "log_lines"))
    return build_json_stager("log_text_staging", INSPECTED_KEYS).load(
        raw, Warehouse(spark, target)
    )
