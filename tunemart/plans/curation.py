"""Apply curators' requests to delete or rekey dimension rows while preserving referential integrity.

A request has a ``request_id``, an ``entity`` (the dimension's name), an ``op``, and ``old_key`` and
``new_key`` as strings. All requests are validated against the star schema as it was before any were applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.cleaning import ISO_DATE_PATTERN, format_key, matches
from tunemart.functions.clock import format_timestamp
from tunemart.model import (
    DIMENSIONS,
    ID_LENGTH,
    RELATIONSHIPS,
    SONGPLAYS,
    SONGS,
    TABLES,
    TIME,
    USERS,
    Star,
    Table,
)
from tunemart.operators.graphs import resolve_link_chains
from tunemart.operators.integrity import count_references
from tunemart.operators.joins import skew_join, union_all
from tunemart.plans.audit import audit_key_changes
from tunemart.plans.publishing import write_tables
from tunemart.sources.inputs import read_input, read_stored_star
from tunemart.sources.warehouse import Warehouse

_REQUEST_KEY = ["entity", "old_key"]


def _get_dimension_keys(star: Star) -> DataFrame:
    """Return the ``entity`` and ``old_key`` of every dimension row."""
    return union_all(
        star[table.name].select(
            F.lit(table.name).alias("entity"),
            format_key(star[table.name], table.key).alias("old_key"),
        )
        for table in DIMENSIONS
    )


def validate_delete_requests(requests_df: DataFrame, star: Star) -> DataFrame:
    """Return each delete request with its key's reference counts and its ``outcome``.

    The outcome is ``absent`` if the key is not in the dimension, ``refused`` if still referenced, else ``deleted``.
    """
    reference_dfs = []
    for fk in RELATIONSHIPS:
        counts_df = count_references(star[fk.child.name], fk.column)
        reference_dfs.append(
            counts_df.select(
                F.lit(fk.parent.name).alias("entity"),
                format_key(counts_df, fk.column).alias("old_key"),
                F.col("child_rows").alias(
                    "fact_refs" if fk.child is SONGPLAYS else "song_refs"
                ),
            )
        )
    key_usage_df = (
        union_all(
            [
                _get_dimension_keys(star).withColumn("stored", F.lit(True)),
                *reference_dfs,
            ],
            fill_missing=True,
        )
        .groupBy(*_REQUEST_KEY)
        .agg(
            *(F.sum(column).alias(column) for column in ("fact_refs", "song_refs")),
            F.max("stored").alias("stored"),
        )
    )
    deletes_df = requests_df.filter(F.col("op") == "delete")
    joined_df = skew_join(deletes_df, key_usage_df, _REQUEST_KEY, "left").fillna(
        0, ["fact_refs", "song_refs"]
    )
    outcome = (
        F.when(F.col("stored").isNull(), "absent")
        .when(F.col("fact_refs") + F.col("song_refs") > 0, "refused")
        .otherwise("deleted")
    )
    return joined_df.select(
        "request_id", *_REQUEST_KEY, "fact_refs", "song_refs", outcome.alias("outcome")
    )


def apply_deletes(
    requests_df: DataFrame, star: Star, warehouse: Warehouse
) -> DataFrame:
    """Publish the four dimensions with the accepted deletes applied, and return the requests with their outcomes."""
    draft = warehouse.draft()
    validated_df = draft.replace(
        "delete_requests", validate_delete_requests(requests_df, star)
    )

    def drop_deleted_rows(table: Table) -> DataFrame:
        df = star[table.name]
        deletes_df = validated_df.filter(
            (F.col("outcome") == "deleted") & (F.col("entity") == table.name)
        )
        keyed_df = df.withColumn("old_key", format_key(df, table.key))
        return skew_join(
            keyed_df, deletes_df.select("old_key").distinct(), ["old_key"], "left_anti"
        ).drop("old_key")

    write_tables(draft, {table.name: drop_deleted_rows(table) for table in DIMENSIONS})
    draft.commit()
    return validated_df


def _is_well_formed(entity: Column, key: Column) -> Column:
    """Check whether `key` is in the canonical string format for the entity's keys."""
    is_valid_timestamp = matches(key, f"{ISO_DATE_PATTERN} .*") & (
        format_timestamp(key.try_cast("timestamp_ntz")) == key
    )
    return (
        F.when(entity == USERS.name, key.try_cast("bigint").cast("string") == key)
        .when(entity == TIME.name, is_valid_timestamp)
        .otherwise(F.length(key).between(1, ID_LENGTH))
        .eqNullSafe(True)
    )


def validate_rekey_requests(requests_df: DataFrame, star: Star) -> DataFrame:
    """Return each distinct key change with its rejection reason in ``refusal``, which is null for valid changes."""
    changes_df = (
        requests_df.filter(F.col("op") == "rekey")
        .select(*_REQUEST_KEY, "new_key")
        .dropna()
        .distinct()
    )
    key_roles_df = union_all(
        [
            _get_dimension_keys(star).select(
                "entity", F.col("old_key").alias("key"), F.lit("stored").alias("role")
            ),
            changes_df.select(
                "entity", F.col("old_key").alias("key"), F.lit("old").alias("role")
            ),
            changes_df.select(
                "entity", F.col("new_key").alias("key"), F.lit("new").alias("role")
            ),
        ]
    )
    role_counts = F.struct(
        *(
            F.count_if(F.col("role") == role).alias(role)
            for role in ("stored", "old", "new")
        )
    )
    key_usage_df = materialize(
        key_roles_df.groupBy("entity", "key")
        .agg(role_counts.alias("uses"))
        .filter("uses.old + uses.new > 0")
    )

    joined_df = changes_df
    for side in ("old", "new"):
        joined_df = skew_join(
            joined_df,
            key_usage_df.toDF("entity", f"{side}_key", f"{side}_uses"),
            ["entity", f"{side}_key"],
        )
    rejection_reason = (
        F.when(F.col("old_uses.stored") == 0, "absent")
        .when(~_is_well_formed(F.col("entity"), F.col("new_key")), "malformed")
        .when(F.col("new_uses.stored") > 0, "taken")
        .when((F.col("old_uses.old") > 1) | (F.col("new_uses.new") > 1), "conflicting")
    )
    return joined_df.select(*_REQUEST_KEY, "new_key", rejection_reason.alias("refusal"))


def _get_rekeyable_dimensions(table: Table) -> list[Table]:
    """Return the dimensions whose key is a column of `table`: its parents, plus itself if it is a dimension."""
    parents = [fk.parent for fk in RELATIONSHIPS if fk.child is table]
    return parents if table is SONGPLAYS else [*parents, table]


def _with_new_keys(df: DataFrame, table: Table, accepted_df: DataFrame) -> DataFrame:
    """Add a ``new_<key>`` column for each rekeyable column; it is null where the key is unchanged."""
    for dimension in _get_rekeyable_dimensions(table):
        key_mapping_df = accepted_df.filter(F.col("entity") == dimension.name).select(
            "old_key", F.col("new_key").alias(f"new_{dimension.key}")
        )
        keyed_df = df.withColumn("old_key", format_key(df, dimension.key))
        df = keyed_df.join(key_mapping_df, "old_key", "left").drop("old_key")
    return df


def _apply_new_keys(mapped_df: DataFrame, table: Table) -> DataFrame:
    keys = (dimension.key for dimension in _get_rekeyable_dimensions(table))
    updated_keys = {
        key: F.coalesce(F.col(f"new_{key}").cast(table.types[key]), F.col(key))
        for key in keys
    }
    return mapped_df.withColumns(updated_keys).select(*table.columns)


def _list_changed_references(mapped_df: DataFrame, table: Table) -> DataFrame:
    change_structs = (
        F.struct(
            F.lit(fk.column).alias("column_name"),
            format_key(mapped_df, fk.column).alias("old_key"),
            F.col(f"new_{fk.column}").alias("new_key"),
        )
        for fk in RELATIONSHIPS
        if fk.child is table
    )
    changed_df = mapped_df.dropna(
        how="all",
        subset=[column for column in mapped_df.columns if column not in table.columns],
    )
    return changed_df.select(
        F.lit(table.name).alias("child_table"),
        format_key(mapped_df, table.key).alias("child_key"),
        F.inline(F.array(*change_structs)),
    ).filter(F.col("new_key").isNotNull())


def apply_rekeys(requests_df: DataFrame, star: Star, warehouse: Warehouse) -> DataFrame:
    """Publish the star schema with all valid key changes applied at once, and return each updated foreign key.

    Non-key columns are unchanged. Rejection reasons are recorded in the ``rekey_requests`` table.
    """
    draft = warehouse.draft()
    accepted_df = draft.replace(
        "rekey_requests", validate_rekey_requests(requests_df, star)
    ).filter(F.col("refusal").isNull())
    mapped_tables = {
        table.name: _with_new_keys(star[table.name], table, accepted_df)
        for table in TABLES
    }
    written_tables = write_tables(
        draft,
        {
            table.name: _apply_new_keys(mapped_tables[table.name], table)
            for table in TABLES
        },
    )
    audit_key_changes(star, written_tables)
    draft.commit()
    return union_all(
        _list_changed_references(mapped_tables[table.name], table)
        for table in (SONGPLAYS, SONGS)
    )


def delete_restrict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the requested dimension rows, rejecting any that are still referenced (``ON DELETE RESTRICT``)."""
    requests_df = read_input(spark, data_dir, "key_changes")
    return apply_deletes(
        requests_df, read_stored_star(spark, data_dir), Warehouse(spark, target)
    )


def update_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the requested dimension keys and propagate the changes to referencing rows (``ON UPDATE CASCADE``)."""
    requests_df = read_input(spark, data_dir, "key_changes")
    return apply_rekeys(
        requests_df, read_stored_star(spark, data_dir), Warehouse(spark, target)
    )


def resolve_final_keys(requests_df: DataFrame) -> DataFrame:
    """Resolve each changed key to its final value. If a key has several change requests, the latest is used."""
    has_required_fields = (
        (F.col("entity") != "") & (F.col("old_key") != "") & (F.col("new_key") != "")
    )
    changes_df = requests_df.filter(
        (F.col("op") == "rekey")
        & has_required_fields
        & (F.col("old_key") != F.col("new_key"))
    )
    edges_df = changes_df.groupBy(*_REQUEST_KEY).agg(
        F.max_by("new_key", "request_id").alias("final_key")
    )
    return resolve_link_chains(edges_df, ["entity"], "old_key", "final_key")


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow chains of key changes to each key's final value, and detect cycles, before cascading them."""
    return resolve_final_keys(read_input(spark, data_dir, "key_changes"))
