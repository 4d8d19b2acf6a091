"""Helpers for building small input tables and directory trees. All test users, songs and events are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunemart.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_type(sql_type):
    if sql_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, sql_type.removeprefix("decimal").strip("()").split(","))
        )
    return _ARROW_TYPES[sql_type]


def write_table(path, table_name, rows):
    """Write dicts to a Parquet file using the named input table's schema. Missing keys become nulls."""
    schema = pa.schema(
        (name, _arrow_type(sql_type))
        for name, sql_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(data_dir, **tables):
    """Write every input table to `data_dir`. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_tree(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    root.mkdir(parents=True, exist_ok=True)
    return str(root)


def millis(time):
    return round(datetime.fromisoformat(time).replace(tzinfo=UTC).timestamp() * 1000)


def make_event(line_no, time="2024-11-05 12:00:00", **overrides):
    defaults = {
        "page": "NextSong",
        "user_id": "7",
        "level": "free",
        "song": "Fjord",
        "artist": "Børge",
        "session_id": 1,
    }
    return {
        "file_path": "log_data/2024/11/a.json",
        "line_no": line_no,
        "ts": millis(time),
        **defaults,
        **overrides,
    }


def make_song_record(file_path, **overrides):
    defaults = {
        "song_id": "S1",
        "title": "Fjord",
        "artist_id": "A1",
        "artist_name": "Børge",
    }
    return {"file_path": file_path, **defaults, **overrides}


def make_songplay(songplay_id, time="2024-09-02 12:00:00", **overrides):
    defaults = {"user_id": 7, "song_id": "S1", "artist_id": "A1", "session_id": 1}
    return {
        "songplay_id": songplay_id,
        "start_time": datetime.fromisoformat(time),
        **defaults,
        **overrides,
    }
