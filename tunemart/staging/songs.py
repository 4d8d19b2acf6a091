"""Staging for the song catalogue, which arrives as one JSON object per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType

from tunemart.functions.cleaning import empty_to_null
from tunemart.functions.json_values import parse_objects
from tunemart.sources.inputs import read_raw_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.stager import Stager, json_files_to_raw_input

WIDE_DECIMAL = DecimalType(38, 18)

# Catalogue record schema. The field order matches the column order of delimited input files.
SONG_COLUMNS = {
    "artist_id": StringType(),
    "artist_name": StringType(),
    "artist_location": StringType(),
    "artist_latitude": WIDE_DECIMAL,
    "artist_longitude": WIDE_DECIMAL,
    "song_id": StringType(),
    "title": StringType(),
    "year": IntegerType(),
    "duration": WIDE_DECIMAL,
}


def parse_songs(raw: DataFrame) -> DataFrame:
    """Parse the catalogue fields of each file, treating ``""``, false and numeric zero as null."""
    songs = parse_objects(raw, "raw_text", list(SONG_COLUMNS))
    values = {name: songs[name].text_if_set() for name in SONG_COLUMNS}
    return songs.rows.withColumns({**values, "reason": songs.reason})


def build_song_stager() -> Stager:
    return Stager("song_staging", SONG_COLUMNS, parse_songs)


def split_credits(raw: DataFrame) -> DataFrame:
    """Explode credits of the form ``A feat. B feat. C`` into one row per artist."""
    songs = parse_objects(raw, "raw_text", ["song_id", "artist_name"])
    song_id = songs["song_id"]
    artist_name = songs["artist_name"]
    credits_df = songs.rows.filter(
        (song_id.string() != "") & (artist_name.string() != "")
    ).select(
        *raw.columns,
        song_id.text.alias("song_id"),
        F.posexplode(F.split(artist_name.text, r" feat\. ")).alias("index", "piece"),
    )
    return credits_df.withColumns(
        {
            "credit_no": F.col("index") + 1,
            "credited_name": empty_to_null(F.col("piece")),
        }
    )


def stage_song_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load JSON song files into a typed staging table, numbered in file path order."""
    raw = json_files_to_raw_input(read_raw_input(spark, data_dir, "song_files"))
    return (
        build_song_stager()
        .load(raw, Warehouse(spark, target), numbered=True)
        .drop("line_no")
    )


def stage_artist_credits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the artists credited in each song file. This is an example of a stager with a custom transformer."""
    columns = {"credit_no": "int", "song_id": "text", "credited_name": "text"}
    raw = json_files_to_raw_input(read_raw_input(spark, data_dir, "song_files"))
    return (
        Stager("credit_staging", columns, split_credits)
        .load(raw, Warehouse(spark, target))
        .drop("line_no")
    )
