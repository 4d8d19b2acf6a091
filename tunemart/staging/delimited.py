"""Stage TSV input files, which have no header, quoting or escaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tunemart.functions.cleaning import DECIMAL_PATTERN, empty_to_null, matches
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.songs import SONG_COLUMNS
from tunemart.staging.stager import Columns, Stager, build_schema, lines_to_raw_input


def build_delimited_stager(table_name: str, columns: Columns) -> Stager:
    """Build a stager that maps fields to `columns` by position. Empty fields become null; values are not trimmed."""
    schema = build_schema(columns)

    def split_fields(raw_df: DataFrame) -> DataFrame:
        fields = F.col("_fields")
        values = {
            name: empty_to_null(F.get(fields, i)) for i, name in enumerate(schema.names)
        }
        reason = F.when(F.col("raw_text") == "", "blank").when(
            F.size(fields) != len(schema), "field_count"
        )
        for field in schema:
            if isinstance(field.dataType, DecimalType):
                reason = reason.when(
                    ~matches(values[field.name], DECIMAL_PATTERN), "bad_number"
                )
        return raw_df.withColumn("_fields", F.split("raw_text", "\t")).withColumns(
            {**values, "reason": reason}
        )

    return Stager(table_name, columns, split_fields)


def build_song_tsv_stager() -> Stager:
    return build_delimited_stager("song_tsv_staging", SONG_COLUMNS)


def read_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load song TSV data into a typed staging table and quarantine malformed lines."""
    raw_df = lines_to_raw_input(read_input(spark, data_dir, "song_tsv_lines"))
    return build_song_tsv_stager().load(raw_df, Warehouse(spark, output_dir))
