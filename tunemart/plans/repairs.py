"""Repair orphaned foreign keys and duplicate rows left in the star schema by unvalidated loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, run_concurrently
from tunemart.functions.cleaning import format_key
from tunemart.functions.clock import calendar_fields
from tunemart.model import DIMENSIONS, RELATIONSHIPS, SONGPLAYS, TIME, Star, Table
from tunemart.operators.integrity import find_orphan_keys
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import first_per_key
from tunemart.plans.audit import audit_tables
from tunemart.plans.publishing import publish_table, write_tables
from tunemart.sources.inputs import read_facts, read_stored_star
from tunemart.sources.warehouse import Warehouse


def build_placeholder_rows(star: Star, dimension: Table) -> DataFrame:
    """Build a placeholder row, with its ``child_rows`` count, for each referenced key missing from `dimension`.

    Time dimension rows derive their calendar fields from the key; attributes of other dimensions are null.
    """
    child_keys = (
        star[fk.child.name].select(fk.column)
        for fk in RELATIONSHIPS
        if fk.parent is dimension
    )
    orphan_keys = find_orphan_keys(
        union_all(child_keys), star[dimension.name], dimension.key
    )
    null_attributes = dict.fromkeys(dimension.attributes, F.lit(None))
    placeholders = orphan_keys.withColumns(
        calendar_fields(F.col(TIME.key)) if dimension is TIME else null_attributes
    )
    return dimension.conform(placeholders, "child_rows")


def backfill_missing_parents(star: Star, warehouse: Warehouse) -> DataFrame:
    """Publish the dimensions with a placeholder row for every missing parent key, and return the added keys.

    The time dimension is deduplicated. Nothing is published unless the result satisfies all key constraints.
    """
    spark, txn = warehouse.spark, warehouse.draft()
    results = run_concurrently(
        spark,
        *(
            partial(materialize, build_placeholder_rows(star, table))
            for table in DIMENSIONS
        ),
    )
    placeholders = list(zip(DIMENSIONS, results))
    existing = {**star, TIME.name: star[TIME.name].distinct()}
    repaired = {
        table.name: existing[table.name].unionByName(df.drop("child_rows"))
        for table, df in placeholders
    }
    audit_tables({**star, **write_tables(txn, repaired)})
    txn.commit()
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            format_key(df, table.key).alias("added_key"),
            "child_rows",
        )
        for table, df in placeholders
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts on all columns but the id, keeping the lowest id and the group size as ``copies``."""
    return first_per_key(
        facts, SONGPLAYS.attributes, [SONGPLAYS.key], copies=F.count("*")
    )


def repair_orphans(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore referential integrity on all five foreign keys with placeholder dimension rows, keeping every fact."""
    return backfill_missing_parents(
        read_stored_star(spark, data_dir), Warehouse(spark, target)
    )


def remove_doubled_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the deduplicated fact table and return the facts that had duplicates."""
    facts = deduplicate_facts(read_facts(spark, data_dir))
    return publish_table(Warehouse(spark, target), SONGPLAYS, facts).filter(
        "copies > 1"
    )
