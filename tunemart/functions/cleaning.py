"""Column expressions for data cleaning and strict type conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tunemart.functions.clock import format_timestamp

# Accepted number and date formats. Spark's casts alone would also accept padding and control characters.
IDENTIFIER_PATTERN = "[0-9]{1,18}"
INTEGER = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_PATTERN = r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast `text` to a number, returning null if it does not match `pattern` or fit `data_type`."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def parse_identifier(text: Column) -> Column:
    """Parse a user or session ID of 1 to 18 ASCII digits, returning null for anything else."""
    return parse_number(text, IDENTIFIER_PATTERN, "bigint")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def zero_to_null(number: Column) -> Column:
    return F.when(number != 0, number)


def falsy_to_null(value: Column, data_type: DataType) -> Column:
    """Replace the sources' missing-value placeholder (``''``, zero or false, depending on type) with null."""
    if isinstance(data_type, StringType):
        return empty_to_null(value)
    if isinstance(data_type, NumericType):
        return zero_to_null(value)
    if isinstance(data_type, BooleanType):
        return F.when(value, value)
    return value


def strip_quotes(text: Column) -> Column:
    """Remove all leading and trailing double quotes, preserving inner ones."""
    return F.when(
        text.startswith('"') | text.endswith('"'), F.btrim(text, F.lit('"'))
    ).otherwise(text)


def format_key(df: DataFrame, column: str) -> Column:
    """Format a key column as used by reports and curators: plain decimal numbers, timestamps to the second."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    return (
        format_timestamp(F.col(column))
        if is_timestamp
        else F.col(column).cast("string")
    )
