"""Primary key, not-null and foreign key checks that run after tables are written and before they are committed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.model import DIMENSIONS, RELATIONSHIPS, TABLES, Star, Table
from tunemart.operators.joins import union_all


class IntegrityError(Exception):
    """Raised when a load violates a constraint. `violations` maps each constraint to its violating row count."""

    def __init__(self, violations: dict[str, int]) -> None:
        super().__init__(
            ", ".join(
                f"{name}: {row_count} rows"
                for name, row_count in sorted(violations.items())
            )
        )
        self.violations = violations


def audit_tables(tables: Star, new_rows: Star | None = None) -> None:
    """Raise `IntegrityError` if any star schema table in `tables` violates a key or not-null constraint.

    If `new_rows` is given, only its foreign keys are checked, so orphans from earlier loads do not fail the audit.
    """
    child_tables = tables if new_rows is None else new_rows
    violation_dfs = []
    for table in (table for table in TABLES if table.name in tables):
        df = tables[table.name]
        foreign_keys = [
            fk
            for fk in RELATIONSHIPS
            if fk.parent is table and fk.child.name in child_tables
        ]
        violation_dfs.append(
            _count_key_violations(
                table, df, {fk.name: child_tables[fk.child.name] for fk in foreign_keys}
            )
        )
        if table.also_required:
            null_checks = {
                f"not null {table.name}.{name}": F.col(name).isNull().cast("int")
                for name in table.also_required
            }
            violation_dfs.append(_count_constraint_violations(df, null_checks))
    _raise_on_violations(violation_dfs)


def audit_key_changes(before: Star, after: Star) -> None:
    """Raise `IntegrityError` if rekeying caused a key collision in a dimension. Existing duplicates are ignored."""

    def count_key_collisions(table: Table) -> DataFrame:
        signed_df = union_all(
            star[table.name]
            .select(table.key)
            .distinct()
            .select(F.lit(sign).alias("sign"))
            for star, sign in ((before, 1), (after, -1))
        )
        return _count_constraint_violations(
            signed_df.agg(F.sum("sign").alias("lost")),
            {f"primary key {table.name}": F.col("lost")},
        )

    _raise_on_violations(map(count_key_collisions, DIMENSIONS))


def require_empty_quarantine(quarantine: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` if any record was quarantined."""
    _raise_on_violations(
        _count_constraint_violations(df, {name: F.lit(1)})
        for name, df in quarantine.items()
    )


def _count_key_violations(
    table: Table, df: DataFrame, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Check a table's primary key and all foreign keys to it in a single shuffle of one row per key value per task."""
    source_dfs = {table.name: df, **child_dfs}
    keys_df = union_all(
        source_df.select(table.key, F.lit(name).alias("holder"))
        for name, source_df in source_dfs.items()
    )
    counts_df = keys_df.groupBy(table.key).agg(
        *(F.count_if(F.col("holder") == name).alias(name) for name in source_dfs)
    )

    parent_count = F.col(table.name)
    is_null = F.col(table.key).isNull()
    orphan_counts = {
        f"foreign key {name}": F.when(
            (parent_count == 0) & ~is_null, F.col(f"`{name}`")
        )
        for name in child_dfs
    }
    return _count_constraint_violations(
        counts_df,
        {
            f"primary key {table.name}": F.when(
                (parent_count > 1) | is_null, parent_count
            ),
            **orphan_counts,
        },
    )


def _count_constraint_violations(
    df: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    """Return a ``(constraint, row_count)`` row for each input row and expression with a positive violation count."""
    entries = (
        F.struct(
            F.lit(constraint).alias("constraint"),
            count.cast("bigint").alias("row_count"),
        )
        for constraint, count in violation_counts.items()
    )
    invalid_df = df.filter(F.greatest(F.lit(0), *violation_counts.values()) > 0)
    return invalid_df.select(F.inline(F.array(*entries))).filter("row_count > 0")


def _raise_on_violations(violation_dfs: Iterable[DataFrame]) -> None:
    violations = dict(
        union_all(violation_dfs).groupBy("constraint").sum("row_count").collect()
    )
    if violations:
        raise IntegrityError(violations)
