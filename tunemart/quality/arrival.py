"""Out-of-order arrival metrics per collector, which show how long consumers must wait for late events."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize, ship_package
from tunemart.functions.clock import EPOCH_MILLIS_LIMIT
from tunemart.operators import ordered
from tunemart.staging.stager import (
    ARRIVAL_ID,
    Stager,
    build_python_transformer,
    files_to_raw_input,
)

_COLUMNS = {"file_date": "date", "collector": "text", "ts": "bigint"}
_FILE_NAME_PATTERN = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})-(.+)-events\.json", re.DOTALL
)
# Parse integers as Decimal to distinguish them from booleans and floats. NaN and Infinity raise ValueError.
_parse_json = json.JSONDecoder(parse_int=Decimal, parse_constant=int).decode


def event_times(path: str, text: str) -> Iterator[tuple[date | None, str | None, int]]:
    """Yield ``(file_date, collector, ts)`` for each log line with a valid timestamp.

    The date and collector are parsed from the file name.
    """
    file_date = collector = None
    if name_match := _FILE_NAME_PATTERN.fullmatch(path.rpartition("/")[2]):
        with suppress(ValueError):
            file_date, collector = date.fromisoformat(name_match[1]), name_match[2]
    for line in text.split("\n"):
        try:
            event = _parse_json(line)
        except (ValueError, RecursionError):
            continue
        if (
            isinstance(event, dict)
            and isinstance(ts := event.get("ts"), Decimal)
            and 0 <= ts < EPOCH_MILLIS_LIMIT
        ):
            yield file_date, collector, int(ts)


def compute_arrival_lag(files: DataFrame) -> DataFrame:
    """Return the late event count and maximum lag for each log file (``file_path``, ``body``) with events.

    An event's lag is the maximum timestamp its collector has delivered so far minus its own timestamp.
    """
    ship_package(files.sparkSession)
    stager = Stager(
        "event_times", _COLUMNS, build_python_transformer(list(_COLUMNS), event_times)
    )
    with stager.scope(files_to_raw_input(files), numbered=True) as staged:
        running_max_ts = ordered.running_maximum(F.col("ts"))
        events = ordered.apply_ordered_functions(
            staged.accepted, ["collector"], [ARRIVAL_ID], newest=running_max_ts
        )
        lag_ms = F.col("newest") - F.col("ts")
        return materialize(
            events.groupBy("file_path", "file_date", "collector").agg(
                F.count("*").alias("events"),
                F.min(ARRIVAL_ID).alias("first_id"),
                F.max(ARRIVAL_ID).alias("last_id"),
                F.count_if(lag_ms > 0).alias("late_events"),
                F.max(lag_ms).alias("max_lag_ms"),
            )
        )
