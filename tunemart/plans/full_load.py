"""Full load of the star schema: stage the input, build the tables, then write, audit and publish them."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_block,
)
from tunemart.model import SONGPLAYS, TABLES, Star
from tunemart.operators.joins import union_all
from tunemart.operators.rules import count_violations
from tunemart.plans import records
from tunemart.plans.audit import audit_tables, require_empty_quarantine
from tunemart.plans.dimensions import dimensions_from
from tunemart.plans.exports import denormalize_facts
from tunemart.plans.facts import count_matches, facts_from, filter_facts_with_artist
from tunemart.plans.publishing import MERGED_DELIVERIES, read_star, write_tables
from tunemart.plans.records import Batch
from tunemart.sources.files import read_documents, read_lines
from tunemart.sources.inputs import read_input, read_raw_input
from tunemart.sources.warehouse import Warehouse
from tunemart.staging.logs import build_log_stager
from tunemart.staging.songs import build_song_stager
from tunemart.staging.stager import (
    StagingResult,
    json_files_to_raw_input,
    lines_to_raw_input,
)

log = logging.getLogger(__name__)

RawInput = DataFrame | str


@dataclass(frozen=True)
class LoadResult:
    """The published tables and, as a post-load check, the number of facts with a non-null artist id."""

    star: Star
    matched_plays: int


def rebuild_star(batch: Batch, warehouse: Warehouse) -> LoadResult:
    """Drop the star schema and quarantine tables and rebuild them from `batch` in a single commit.

    Readers see the previous version until the new one passes its audit. If the audit fails, nothing is committed.
    """
    spark, txn = warehouse.spark, warehouse.draft()
    txn.drop(
        *(table.name for table in TABLES),
        *records.RECORD_QUARANTINES,
        *records.STAGING_QUARANTINES,
    )
    with scratch_block():
        run_concurrently(
            spark,
            lambda: write_tables(
                txn, {SONGPLAYS.name: facts_from(batch.plays, batch.songs)}
            ),
            lambda: write_tables(txn, dimensions_from(batch), batch.quarantine),
        )
    star = read_star(txn)
    facts_with_artist = filter_facts_with_artist(star[SONGPLAYS.name])
    _, matched_plays = run_concurrently(
        spark, lambda: audit_tables(star), facts_with_artist.count
    )
    txn.commit({"matched_plays": matched_plays, MERGED_DELIVERIES: []})
    log.info(
        "Published the star in %s; %d plays carry an artist",
        warehouse.root,
        matched_plays,
    )
    return LoadResult(star, matched_plays)


@contextmanager
def staged_batch(
    spark: SparkSession, songs: RawInput, logs: RawInput, zone: str = "UTC"
) -> Iterator[Batch]:
    """Stage raw JSON and yield it as a batch. The staged data is dropped on exit, even on failure.

    `songs` is a directory of song files or a DataFrame of ``file_path`` and ``body``. `logs` is a directory of log
    files or a DataFrame of ``file_path``, ``line_no`` and ``line``. Timestamps are local to the time zone `zone`.
    """

    def stage_songs() -> StagingResult:
        files = songs if isinstance(songs, DataFrame) else read_documents(spark, songs)
        return stack.enter_context(
            build_song_stager().scope(json_files_to_raw_input(files))
        )

    def stage_plays() -> StagingResult:
        lines = logs if isinstance(logs, DataFrame) else read_lines(spark, logs)
        return stack.enter_context(
            build_log_stager(zone).scope(lines_to_raw_input(lines))
        )

    with ExitStack() as stack:
        yield Batch.from_staging(*run_concurrently(spark, stage_songs, stage_plays))


def load_star(
    songs: RawInput,
    logs: RawInput,
    warehouse: Warehouse,
    zone: str = "UTC",
    strict: bool = False,
) -> LoadResult:
    """Rebuild the star schema from raw JSON directories or DataFrames, quarantining malformed or invalid records.

    If `strict` is true, any such record raises `IntegrityError` instead, before any table is written.
    """
    with staged_batch(warehouse.spark, songs, logs, zone) as batch:
        if strict:
            require_empty_quarantine(batch.quarantine)
        return rebuild_star(batch, warehouse)


def compute_expected_row_counts(batch: Batch) -> DataFrame:
    """Return the ``row_count`` that each star schema and quarantine table would have after loading `batch`."""
    counts = {
        name: df.agg(F.count("*"))
        for name, df in {**dimensions_from(batch), **batch.quarantine}.items()
    }
    counts[SONGPLAYS.name] = count_matches(batch.plays, batch.songs)
    return union_all(
        df.select(F.lit(name), "*").toDF("table_name", "row_count")
        for name, df in counts.items()
    )


def load_star_strictly(
    catalogue: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the star schema only if every record passes validation, and return a per-rule report either way."""
    rule_results = count_violations(
        records.filter_candidate_plays(events), records.play_rules(), "file_path"
    ).unionByName(count_violations(catalogue, records.song_rules(), "file_path"))
    report, metrics = materialize_with_metrics(
        rule_results, violations=F.sum("violations")
    )
    is_valid = metrics["violations"] == 0
    if is_valid:
        with Batch(
            records.get_valid_songs(catalogue),
            records.get_valid_plays(events),
            quarantine={},
        ).staged() as batch:
            rebuild_star(batch, warehouse)
    else:
        log.warning(
            "Refused the load into %s: %d violations",
            warehouse.root,
            metrics["violations"],
        )
    return report.withColumnRenamed("file_path", "first_file").withColumn(
        "published", F.lit(is_valid)
    )


def star_full_load(
    spark: SparkSession, data_dir: str, target: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Rebuild the star schema from raw song files and log lines, and return the denormalized facts."""
    songs = read_raw_input(spark, data_dir, "song_files")
    logs = read_raw_input(spark, data_dir, "log_lines")
    result = load_star(songs, logs, Warehouse(spark, target), zone)
    return denormalize_facts(result.star).select(
        *SONGPLAYS.columns,
        *("title", "song_year", "duration"),
        *("artist_name", "artist_location"),
        *("first_name", "last_name", "user_level"),
        *("week", "weekday"),
    )


def dry_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw JSON and return the expected row count of each table, without publishing anything."""
    songs = read_raw_input(spark, data_dir, "song_files")
    logs = read_raw_input(spark, data_dir, "log_lines")
    with staged_batch(spark, songs, logs) as batch:
        return materialize(compute_expected_row_counts(batch))


def star_load_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema in strict mode: any type or key violation rejects the entire load."""
    catalogue = read_input(spark, data_dir, "song_records")
    events = read_input(spark, data_dir, "log_events")
    return load_star_strictly(catalogue, events, Warehouse(spark, target))
