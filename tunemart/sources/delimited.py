"""Read and write TSV files for bulk loaders.

Each record is one line, and null is an empty field. Delimiters and line breaks are backslash-escaped so that,
unlike quoted CSV, a large file remains splittable at any line boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tunemart.functions.cleaning import empty_to_null

# Line readers strip a byte order mark at the start of a file, so it is escaped like the delimiters.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": "\\\ufeff"}


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": "\\\\", **ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(char))
        return segment

    segments = F.split(text, r"\\\\")
    unescaped = F.array_join(F.transform(segments, unescape_segment), "\\")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as headerless UTF-8 TSV. Both ``''`` and null become empty fields."""
    fields = (
        (
            _escape(F.col(field.name))
            if isinstance(field.dataType, StringType)
            else F.col(field.name).cast("string")
        )
        for field in df.schema
    )
    df.select(F.array_join(F.array(*fields), "\t", null_replacement="")).write.text(
        path
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_tsv`. Fails if a line's field count does not match `schema`."""
    fields = F.col("fields")
    field_count_error = F.raise_error(
        F.lit(f"a line in {path} does not have {len(schema)} fields")
    )
    validated_df = (
        spark.read.text(path)
        .select(F.split("value", "\t").alias("fields"))
        .select(
            F.when(F.size(fields) == len(schema), fields)
            .otherwise(field_count_error)
            .alias("fields")
        )
    )
    strings_df = validated_df.select(
        *(empty_to_null(fields[i]).alias(name) for i, name in enumerate(schema.names))
    )
    return strings_df.select(
        *(
            (
                _unescape(F.col(field.name)).alias(field.name)
                if isinstance(field.dataType, StringType)
                else F.col(field.name).cast(field.dataType)
            )
            for field in schema
        )
    )
