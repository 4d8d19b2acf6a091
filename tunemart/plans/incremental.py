"""Incremental loads that merge a new batch into an existing star schema.

Artist, song and time rows are inserted if absent, users are upserted, and facts are appended. A reload
first deletes the facts for the dates that the batch covers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, run_concurrently, scratch_block
from tunemart.model import (
    DIMENSIONS,
    PLAY_DATE,
    SONGPLAYS,
    TABLES,
    TIME,
    USERS,
    Star,
    Table,
)
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import anti_join, upsert
from tunemart.plans import records
from tunemart.plans.audit import audit_tables
from tunemart.plans.dimensions import dimensions_from
from tunemart.plans.facts import offset_fact_ids, append_facts, facts_from
from tunemart.plans.layout import get_layout
from tunemart.plans.publishing import (
    MERGED_DELIVERIES,
    get_affected_partitions,
    read_star,
)
from tunemart.plans.records import Batch
from tunemart.sources.inputs import read_facts, read_stored_star
from tunemart.sources.warehouse import COMPACT, Transaction, Tables, Warehouse


def import_tables(tables: Star, warehouse: Warehouse) -> None:
    """Import external star schema tables into the warehouse, skipping any that already exist.

    Only the time dimension is shuffled, to deduplicate it.
    """
    txn = warehouse.draft()
    missing = {name: df for name, df in tables.items() if name not in txn}
    if TIME.name in missing:
        missing[TIME.name] = missing[TIME.name].distinct()
    if missing:
        run_concurrently(
            txn.spark,
            *(
                partial(txn.adopt, name, missing[name], get_layout(name))
                for name in missing
            ),
        )
        txn.commit()


def prepare_tables(dimensions: Star, build_facts: Callable[[], DataFrame]) -> Star:
    """Compute a batch's incoming rows for all five tables concurrently."""
    tasks = [*(partial(materialize, df) for df in dimensions.values()), build_facts]
    return dict(
        zip(
            [*dimensions, SONGPLAYS.name],
            run_concurrently(dimensions[USERS.name].sparkSession, *tasks),
        )
    )


def _prepare_batch_tables(batch: Batch) -> Star:
    return prepare_tables(
        dimensions_from(batch), partial(facts_from, batch.plays, batch.songs)
    )


def merge_tables(draft: Transaction, offered: Star, quarantine: Tables) -> None:
    """Merge incoming rows within a transaction and audit the written data. Facts must have their final ids.

    Only the users table is rewritten; the others are appended to. The audit covers only incoming keys and keys
    referenced by new facts, so its cost is bounded by the batch size and unrelated existing violations do not fail it.
    """
    existing = {
        table.name: draft.read_or_empty(table.name, offered[table.name])
        for table in DIMENSIONS
    }

    def merge_table(table: Table) -> DataFrame:
        name = table.name
        df = offered[table.name]
        key = [table.key]
        if table is USERS:
            return draft.replace(name, upsert(existing[name], df, key).drop("outcome"))
        return draft.append(
            name,
            df if table is SONGPLAYS else anti_join(df, existing[name], key),
            get_layout(name),
        )

    def get_rows_to_audit(table: Table) -> DataFrame:
        batch_keys = (
            offered[table.name]
            .select(table.key)
            .union(written[SONGPLAYS.name].select(table.key))
        )
        if table is USERS:
            return written[table.name].join(batch_keys, table.key, "left_semi")
        return (
            existing[table.name]
            .select(table.key)
            .intersect(batch_keys)
            .union(written[table.name].select(table.key))
        )

    append_quarantine = partial(
        draft.append_all, quarantine, dict.fromkeys(quarantine, COMPACT)
    )
    *results, _ = run_concurrently(
        draft.spark,
        *(partial(merge_table, table) for table in TABLES),
        append_quarantine,
    )
    written = {table.name: df for table, df in zip(TABLES, results)}
    audit_tables(
        {**written, **{table.name: get_rows_to_audit(table) for table in DIMENSIONS}},
        new_rows=written,
    )


def merge_batch(
    batch: Batch,
    warehouse: Warehouse,
    delivery_id: str | None = None,
    seed: Star | None = None,
) -> DataFrame:
    """Merge `batch` into the star schema in a single commit and return a per-table merge report.

    Missing tables are first imported from `seed`. The merge is not idempotent: repeating it duplicates the batch's
    facts, so each `delivery_id` is accepted only once.
    """
    spark = warehouse.spark
    incoming, _ = run_concurrently(
        spark,
        partial(_prepare_batch_tables, batch),
        partial(import_tables, seed or {}, warehouse),
    )
    txn = warehouse.draft()
    merged_ids = txn.notes.get(MERGED_DELIVERIES, [])
    if delivery_id in merged_ids:
        raise ValueError(f"delivery {delivery_id!r} has been merged already")
    before = read_star(txn)
    merge_tables(
        txn,
        {**incoming, SONGPLAYS.name: offset_fact_ids(txn, incoming[SONGPLAYS.name])},
        batch.quarantine,
    )
    txn.commit(
        {MERGED_DELIVERIES: [*merged_ids, delivery_id] if delivery_id else merged_ids}
    )
    return _build_merge_report(before, incoming, read_star(txn))


def reload_days(batch: Batch, warehouse: Warehouse) -> DataFrame:
    """Overwrite the facts for every play date in `batch` in a single commit and return a per-date report.

    Only the affected monthly partitions are rewritten. The reload is idempotent except for the fact ids.
    """
    txn = warehouse.draft()
    layout = get_layout(SONGPLAYS.name)
    existing = txn.read(SONGPLAYS.name)
    play_date = F.col("start_time").cast("date").alias(PLAY_DATE)
    days = materialize(
        batch.plays.groupBy(play_date).agg(F.min("start_time").alias("start_time"))
    )
    partitions = get_affected_partitions(days, layout)
    reload_dates = days.select(PLAY_DATE, F.lit(True).alias("reloaded"))

    retained_facts = (
        txn.read(SONGPLAYS.name, partitions)
        .select("*", play_date)
        .join(reload_dates, PLAY_DATE, "left_anti")
    )
    new_rejects = {
        name: df.exceptAll(txn.read_or_empty(name, df))
        for name, df in batch.quarantine.items()
    }
    with scratch_block():
        incoming = _prepare_batch_tables(batch)
        facts = offset_fact_ids(txn, incoming[SONGPLAYS.name])
        txn.replace_parts(
            SONGPLAYS.name, retained_facts.drop(PLAY_DATE), layout, partitions
        )
        merge_tables(txn, {**incoming, SONGPLAYS.name: facts}, new_rejects)
    txn.commit()

    counts_after = (
        txn.read(SONGPLAYS.name)
        .groupBy(play_date)
        .agg(
            F.count("*").alias("facts_after"),
            F.countDistinct("user_id").alias("listeners_after"),
            F.countDistinct("song_id").alias("songs_after"),
        )
    )
    counts_before = reload_dates.join(
        existing.groupBy(play_date).agg(F.count("*").alias("facts_before")),
        PLAY_DATE,
        "full",
    )
    return counts_before.join(counts_after, PLAY_DATE, "left").fillna(0).fillna(False)


def _build_merge_report(before: Star, offered: Star, after: Star) -> DataFrame:
    states = {"rows_before": before, "offered": offered, "rows_after": after}

    def get_rows_to_count(tables: Star, table: Table) -> DataFrame:
        # Other writers may have left duplicate timestamps in the time dimension.
        needs_dedup = table is TIME and tables is not offered
        return (
            tables[table.name].select(table.key).distinct()
            if needs_dedup
            else tables[table.name]
        )

    tagged_df = union_all(
        get_rows_to_count(tables, table).select(
            F.lit(table.name).alias("table_name"), F.lit(state).alias("state")
        )
        for state, tables in states.items()
        for table in TABLES
    )
    # Add an uncounted placeholder row per table so that empty tables still appear in the report.
    table_names = F.explode(F.lit([table.name for table in TABLES])).alias("table_name")
    tagged_df = tagged_df.unionByName(
        tagged_df.sparkSession.range(1).select(table_names), allowMissingColumns=True
    )
    counts = tagged_df.groupBy("table_name").agg(
        *(F.count_if(F.col("state") == state).alias(state) for state in states)
    )

    inserted = F.col("rows_after") - F.col("rows_before")
    matched = F.col("offered") - inserted
    is_upsert = F.col("table_name") == USERS.name
    return counts.select(
        "table_name",
        "rows_before",
        inserted.alias("inserted"),
        F.when(is_upsert, matched).otherwise(0).alias("updated"),
        F.when(is_upsert, 0).otherwise(matched).alias("skipped"),
        "rows_after",
    )


def star_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the catalogue and the log into a working copy of the stored star schema and return the merge report."""
    batch = records.read_batch(spark, data_dir)
    existing = read_stored_star(spark, data_dir)
    return merge_batch(batch, Warehouse(spark, target), seed=existing)


def star_reload_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill a working copy of the stored star schema, overwriting facts only for the dates in the log."""
    warehouse = Warehouse(spark, target)
    import_tables(read_stored_star(spark, data_dir), warehouse)
    return reload_days(records.read_batch(spark, data_dir), warehouse)


def append_songplays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append facts from the log to a working copy of the stored fact table, continuing its id sequence."""
    warehouse = Warehouse(spark, target)
    _, facts = run_concurrently(
        spark,
        lambda: import_tables({SONGPLAYS.name: read_facts(spark, data_dir)}, warehouse),
        lambda: facts_from(
            records.read_valid_plays(spark, data_dir),
            records.read_valid_songs(spark, data_dir),
        ),
    )
    txn = warehouse.draft()
    existing = txn.read(SONGPLAYS.name)
    appended = append_facts(txn, facts)
    audit_tables({SONGPLAYS.name: appended})
    txn.commit()
    return existing.withColumn("appended", F.lit(False)).unionByName(
        appended.withColumn("appended", F.lit(True))
    )
