"""Write star schema tables to a warehouse and read them back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tunemart.execution import shuffle_partitions
from tunemart.model import TABLES, Star, Table
from tunemart.plans.audit import audit_tables
from tunemart.plans.layout import LAYOUTS
from tunemart.sources.warehouse import (
    COMPACT,
    Transaction,
    TableLayout,
    PartitionValues,
    Snapshot,
    Tables,
    Warehouse,
)

# Commit metadata key for the delivery ids merged since the last full load.
MERGED_DELIVERIES = "merged_deliveries"


def write_tables(
    txn: Transaction, tables: Tables, quarantine: Tables | None = None
) -> Tables:
    """Overwrite star schema and quarantine tables concurrently, each with its configured layout."""
    quarantine = quarantine or {}
    return txn.replace_all(
        {**tables, **quarantine}, {**LAYOUTS, **dict.fromkeys(quarantine, COMPACT)}
    )


def publish_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    quarantine: Tables | None = None,
    audited: bool = False,
) -> DataFrame:
    """Commit a star schema table together with its quarantine tables and return the written rows.

    Extra columns, such as the merge outcome, are returned but excluded from the published table.
    If `audited` is true, nothing is committed unless the written table passes its primary key and not-null checks.
    """
    txn = warehouse.draft()
    written = write_tables(txn, {table.name: df}, quarantine)
    if audited:
        audit_tables(written)
    txn.narrow(table.name, table.columns)
    txn.commit()
    return written[table.name]


def get_affected_partitions(df: DataFrame, layout: TableLayout) -> PartitionValues:
    """Return the distinct partition values (time periods or hash buckets) that `df` would be written to."""
    return {partition for (partition,) in df.select(layout.part).distinct().collect()}


def merge_by_bucket(
    txn: Transaction,
    name: str,
    key: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite only the hash buckets affected by `changes`, applying `merge_fn` to their existing rows.

    A new table gets one bucket per shuffle partition. Returns the rows of the rewritten buckets.
    """
    layout = (
        txn.tables[name].layout
        if name in txn
        else TableLayout(key=key, buckets=shuffle_partitions(txn.spark))
    )
    affected_buckets = get_affected_partitions(changes, layout)
    return txn.replace_parts(
        name,
        merge_fn(txn.read_or_empty(name, changes, affected_buckets)),
        layout,
        affected_buckets,
    )


def read_star(snapshot: Snapshot) -> Star:
    return {table.name: snapshot.read(table.name) for table in TABLES}
