"""Checks for constraints that a database would enforce: primary keys, foreign keys, NOT NULL and column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.cleaning import (
    empty_to_null,
    format_key,
    strip_quotes,
    zero_to_null,
)
from tunemart.model import (
    ARTISTS,
    SOURCE_COLUMNS,
    RELATIONSHIPS,
    SONGPLAYS,
    TABLES,
    Star,
)
from tunemart.operators.integrity import find_key_violations, find_orphan_keys
from tunemart.operators.joins import union_all
from tunemart.operators.rules import list_violations
from tunemart.plans import records
from tunemart.plans.publishing import write_tables
from tunemart.plans.records import SONG_JOIN_KEY, Batch, by_name, drop_missing_join_keys
from tunemart.sources.inputs import read_input, read_stored_star
from tunemart.sources.warehouse import Warehouse


def find_invalid_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return null and duplicate values of `key` as strings, so results from different tables can be unioned."""
    return find_key_violations(df, key).select(
        F.lit(table_name).alias("table_name"),
        format_key(df, key).alias("key_value"),
        "problem",
        "row_count",
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return the orphaned foreign keys for each of the five relationships."""
    return union_all(
        find_orphan_keys(
            star[relationship.child.name],
            star[relationship.parent.name],
            relationship.column,
        ).select(
            F.lit(relationship.name).alias("relationship"),
            format_key(star[relationship.child.name], relationship.column).alias(
                "missing_key"
            ),
            "child_rows",
        )
        for relationship in RELATIONSHIPS
    )


def count_missing_fact_values(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the nulls that each fact column would contain if the input were loaded without validation.

    Each side is aggregated by join key and the counts are multiplied, which avoids building the fact rows.
    """
    play_exprs = {
        "start_time": F.col("ts"),
        "user_id": empty_to_null(F.col("user_id")),
        "level": empty_to_null(F.col("level")),
        "session_id": zero_to_null(F.col("session_id")),
        "location": empty_to_null(F.col("location")),
        "user_agent": empty_to_null(strip_quotes(F.col("user_agent"))),
    }
    song_exprs = {
        column: empty_to_null(F.col(column)) for column in ("song_id", "artist_id")
    }

    def count_nulls_per_key(
        df: DataFrame, count_alias: str, exprs: dict[str, Column]
    ) -> DataFrame:
        null_counts = (
            F.count_if(expr.isNull()).alias(column) for column, expr in exprs.items()
        )
        return (
            drop_missing_join_keys(df)
            .groupBy(*SONG_JOIN_KEY)
            .agg(F.count("*").alias(count_alias), *null_counts)
        )

    def count_joined_rows(left_count_column: str, right_count_column: str) -> Column:
        return F.coalesce(
            F.sum(F.col(left_count_column) * F.col(right_count_column)), F.lit(0)
        )

    play_counts = count_nulls_per_key(
        records.filter_play_events(events), "plays", play_exprs
    )
    song_counts = count_nulls_per_key(by_name(catalogue), "records", song_exprs)
    checks = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(column in SONGPLAYS.required).alias("required"),
            count_joined_rows("plays", "records").alias("rows_checked"),
            count_joined_rows(
                column, "records" if column in play_exprs else "plays"
            ).alias("null_rows"),
        )
        for column in SONGPLAYS.attributes
    )
    report = (
        play_counts.join(song_counts, SONG_JOIN_KEY)
        .agg(F.array(*checks).alias("verdicts"))
        .select(F.inline("verdicts"))
    )
    return report.withColumn("passed", ~F.col("required") | (F.col("null_rows") == 0))


def find_schema_violations(catalogue: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per record and column whose value violates the target schema."""
    song_lineage = [
        F.lit("song_records").alias("source_table"),
        "file_path",
        F.lit(1).alias("line_no"),
    ]
    play_lineage = [F.lit("log_events").alias("source_table"), *SOURCE_COLUMNS]
    return list_violations(
        records.filter_candidate_plays(events), records.play_rules(), play_lineage
    ).unionByName(list_violations(catalogue, records.song_rules(), song_lineage))


def preview_rows(star: Star, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows per table as JSON. Scanning stops once enough rows are found."""
    json_expr = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    rows = [
        (name, row_json)
        for name, df in star.items()
        for (row_json,) in df.select(json_expr).take(num_rows)
    ]
    return star[SONGPLAYS.name].sparkSession.createDataFrame(
        rows, "table_name string, row_json string"
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the stored star schema and the incoming catalogue."""
    star = read_stored_star(spark, data_dir)
    incoming_songs = records.clean_songs(read_input(spark, data_dir, "song_records"))
    stored_violations = (
        find_invalid_keys(star[table.name], f"stored_{table.name}", table.key)
        for table in TABLES
    )
    return union_all(
        [
            *stored_violations,
            find_invalid_keys(incoming_songs, "song_records", "song_id"),
        ]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the facts that the input would produce, and flag required columns that would fail the load."""
    return count_missing_fact_values(
        read_input(spark, data_dir, "log_events"),
        read_input(spark, data_dir, "song_records"),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored star schema."""
    return find_foreign_key_violations(read_stored_star(spark, data_dir))


def conform_to_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish records that conform to the target schema, quarantine the rest, and return all violations."""
    catalogue = read_input(spark, data_dir, "song_records")
    events = read_input(spark, data_dir, "log_events")
    batch = Batch.from_records(catalogue, events)
    songs = batch.songs.withColumnsRenamed(
        {f"artist_{name}": name for name in ARTISTS.attributes}
    )
    txn = Warehouse(spark, target).draft()
    written = write_tables(
        txn,
        {"conformed_songs": songs, "conformed_plays": batch.plays},
        batch.quarantine,
    )
    txn.commit()
    return find_schema_violations(
        written[records.REJECTED_SONGS], written[records.REJECTED_PLAYS]
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows of each stored table as a quick check after a load."""
    return preview_rows(read_stored_star(spark, data_dir))
