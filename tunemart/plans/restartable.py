"""Restartable loads that can be interrupted at any point and rerun without data loss or duplicates."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize_with_metrics, run_concurrently
from tunemart.model import SONGPLAYS, TABLES, TIME
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import anti_join
from tunemart.operators.numbering import number_rows
from tunemart.plans import records
from tunemart.plans.audit import audit_tables
from tunemart.plans.dimensions import dimensions_from
from tunemart.plans.facts import append_facts, facts_from, match_plays
from tunemart.plans.publishing import read_star, write_tables
from tunemart.plans.records import Batch
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
TRACED_FACTS = f"traced_{SONGPLAYS.name}"


class LoadStopped(Exception):
    """Raised by a `before_commit` hook to stop a load."""


def _start_run(warehouse: Warehouse, load_name: str) -> tuple[Transaction, int]:
    """Increment and commit the run counter, so the number is not reused even if the run commits nothing else."""
    txn = warehouse.draft()
    run_number = txn.notes.get(f"runs.{load_name}", 0) + 1
    txn.commit({f"runs.{load_name}": run_number})
    return txn, run_number


def load_table_by_table(
    batch: Batch,
    warehouse: Warehouse,
    load_name: str,
    before_commit: Callable[[str], None] = lambda name: None,
) -> None:
    """Load the star schema with one commit per table, skipping tables committed by an earlier run.

    Runs with the same `load_name` must be given the same batch. `before_commit` is called with each table's
    name once its files are written, and may raise to stop the load. The fact table is loaded last and committed
    only if all primary and foreign key checks pass. Until then, readers see any existing facts alongside the
    new dimensions.
    """
    txn, run_number = _start_run(warehouse, load_name)
    progress_key = f"committed.{load_name}"
    with batch.staged() as staged:
        dimensions = dimensions_from(staged)
        for table in TABLES:
            committed = txn.notes.get(progress_key, {})
            if table.name in committed:
                log.info("Keeping %s from run %d", table.name, committed[table.name])
                continue
            if table is SONGPLAYS:
                write_tables(
                    txn,
                    {table.name: facts_from(staged.plays, staged.songs)},
                    staged.quarantine,
                )
                audit_tables(read_star(txn))
            else:
                write_tables(txn, {table.name: dimensions[table.name]})
            before_commit(table.name)
            txn.commit({progress_key: {**committed, table.name: run_number}})


def build_commit_report(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return the committing run and row count for each table of a table-by-table load."""
    snapshot = warehouse.snapshot()
    return union_all(
        snapshot.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(run_number).alias("committed_run"),
            F.count("*").alias("row_count"),
        )
        for name, run_number in snapshot.notes[f"committed.{load_name}"].items()
    )


def load_unseen_files(events: DataFrame, songs: DataFrame, warehouse: Warehouse) -> int:
    """Incrementally append facts from unprocessed log files and return the number of files loaded.

    The facts keep their lineage columns. They are committed atomically with the record of loaded files, so an
    interruption cannot leave the two out of sync.
    """
    txn, run_number = _start_run(warehouse, LOADED_FILES)
    files = events.groupBy("file_path").agg(
        F.lit(run_number).alias("loaded_run"), F.count("*").alias("events")
    )
    new_files, metrics = materialize_with_metrics(
        anti_join(files, txn.read_or_empty(LOADED_FILES, files), ["file_path"]),
        files=F.count("*"),
        first=F.min("file_path"),
        last=F.max("file_path"),
    )
    if not metrics["files"]:
        return 0

    # Paths are date-prefixed, so a range filter lets the scan skip history that is already loaded.
    recent_events = events.filter(
        F.col("file_path").between(metrics["first"], metrics["last"])
    )
    plays = records.get_valid_plays(recent_events).join(
        new_files, "file_path", "left_semi"
    )
    play_counts = plays.groupBy("file_path").agg(F.count("*").alias("plays"))
    run_concurrently(
        warehouse.spark,
        lambda: append_facts(
            txn, number_rows(match_plays(plays, songs), SONGPLAYS.key), TRACED_FACTS
        ),
        lambda: txn.append(
            LOADED_FILES,
            new_files.join(play_counts, "file_path", "left").fillna({"plays": 0}),
        ),
    )
    txn.commit()
    log.info("Run %d loaded %d log files", run_number, metrics["files"])
    return metrics["files"]


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the run number and the event, valid play and fact row counts for each loaded log file."""
    snapshot = warehouse.snapshot()
    if LOADED_FILES not in snapshot:
        schema = "file_path string, loaded_run int, events bigint, plays bigint, facts bigint"
        return warehouse.spark.createDataFrame([], schema)
    fact_counts = (
        snapshot.read(TRACED_FACTS)
        .groupBy("file_path")
        .agg(F.count("*").alias("facts"))
    )
    return (
        snapshot.read(LOADED_FILES)
        .join(fact_counts, "file_path", "left")
        .fillna({"facts": 0})
    )


def star_load_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_at: str = TIME.name,
) -> DataFrame:
    """Simulate failure recovery: stop a load just before it commits table `stop_at`, then resume in a second run."""
    batch = records.read_batch(spark, data_dir)
    warehouse = Warehouse(spark, target)
    load_name = f"rehearsal-{uuid.uuid4().hex}"

    def inject_failure(table_name: str) -> None:
        if table_name == stop_at:
            raise LoadStopped(table_name)

    try:
        load_table_by_table(batch, warehouse, load_name, before_commit=inject_failure)
    except LoadStopped:
        log.info("Stopped before committing %s", stop_at)
    load_table_by_table(batch, warehouse, load_name)
    return build_commit_report(warehouse, load_name)


def load_new_log_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    backlog_end: str = "log_data/2024/12",
) -> DataFrame:
    """Backfill log files with paths before `backlog_end`, then load incrementally until no new files remain."""
    songs = records.read_valid_songs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    backlog = read_input(spark, data_dir, "log_events").filter(
        F.col("file_path") < backlog_end
    )
    load_unseen_files(backlog, songs, warehouse)
    while load_unseen_files(
        read_input(spark, data_dir, "log_events"), songs, warehouse
    ):
        log.info("Looking for files that arrived in the meantime")
    return build_file_report(warehouse)
