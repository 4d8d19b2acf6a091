"""Star schema for song plays: five tables with their primary and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum length in characters of song and artist ids, and of the subscription level.
ID_LENGTH = 18
LEVEL_LENGTH = 4

# The page value that identifies a log event as a song play.
PLAY_PAGE = "NextSong"

# Lineage columns. Sorting by them gives the arrival order.
SOURCE_COLUMNS = ("file_path", "line_no")
# Break ties between plays in the same second by arrival order, not by milliseconds.
PLAY_ORDER = ("start_time", *SOURCE_COLUMNS)

# Fact date, exposed to SQL users as an extra column because filtering on it enables file pruning.
PLAY_DATE = "play_date"

Star = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Table:
    """A table in the star schema. The first column is the primary key."""

    name: str
    types: Mapping[str, str]
    also_required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns."""
        return (self.key, *self.also_required)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the columns of `df` to match the table schema, followed by `extra_columns`."""
        return df.select(
            *(F.col(name).cast(data_type) for name, data_type in self.types.items()),
            *extra_columns,
        )


@dataclass(frozen=True)
class Relationship:
    """A foreign key. The child column has the same name as the parent's primary key."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.column}"


ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(7,5)",
        "longitude": "decimal(8,5)",
    },
)
SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "decimal(9,5)",
    },
)
USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
)
TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "weekday": "boolean",
    },
)
SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    also_required=("start_time", "user_id", "song_id", "artist_id"),
)

# Parent tables precede their children, so this is also the load order.
DIMENSIONS = (ARTISTS, SONGS, USERS, TIME)
TABLES = (*DIMENSIONS, SONGPLAYS)

RELATIONSHIPS = (
    Relationship(SONGPLAYS, TIME),
    Relationship(SONGPLAYS, USERS),
    Relationship(SONGPLAYS, SONGS),
    Relationship(SONGPLAYS, ARTISTS),
    Relationship(SONGS, ARTISTS),
)
