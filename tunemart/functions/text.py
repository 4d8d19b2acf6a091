"""String expressions for titles, names and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(text: Column) -> Column:
    """Normalize `text` to lowercase Unicode NFC, collapsing and trimming whitespace. Accents are preserved."""
    # Spark has no NFC function, but it bundles ICU. ASCII text is already in NFC and skips the call.
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    composed = F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)
    # Use the root collation so lowercasing does not depend on the system locale.
    lowercased = F.collate(F.lower(F.collate(composed, "UNICODE")), "UTF8_BINARY")
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of `path` before the last slash, or ``''`` if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def is_json_file(path: Column) -> Column:
    """Check whether a file is eligible for ingestion: it has a lowercase ``.json`` extension and is not hidden."""
    return path.endswith(".json") & ~file_name(path).startswith(".")
