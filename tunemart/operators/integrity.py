"""Primary key and foreign key checks, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of `key`, with ``problem`` and ``row_count``."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    problem = F.when(F.col(key).isNull(), "null").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.select(key, problem.alias("problem"), "row_count").filter(
        F.col("problem").isNotNull()
    )


def count_references(child_df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each non-null value of `column`, as ``child_rows``."""
    return (
        child_df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("child_rows"))
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of `column` that are missing from `parent_df`, with their ``child_rows`` count.

    Both sides are aggregated together, so a single shuffle moves one row per value and task.
    """
    tagged_df = child_df.select(column, F.lit(True).alias("is_child")).unionByName(
        parent_df.select(column, F.lit(False).alias("is_child"))
    )
    return (
        tagged_df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("child_rows"), F.every("is_child").alias("orphaned"))
        .filter("orphaned")
        .drop("orphaned")
    )
