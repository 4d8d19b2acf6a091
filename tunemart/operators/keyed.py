"""Deduplication, top-k selection and batch merges by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.operators.joins import skew_join


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row by `order` for each key, plus any per-key aggregates given in `totals`.

    This is an aggregation, so each task shuffles one row per key regardless of how often the key occurs.
    """
    return _select_row_per_key(F.min, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row by `order` for each key. See `first_per_key`."""
    return _select_row_per_key(F.max, rows, keys, order, totals)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    other_cols = [column for column in rows.columns if column not in (*keys, *order)]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return aggregated_df.select(*keys, "_row.*", *totals).select(*rows.columns, *totals)


def latest_with_ties(
    rows: DataFrame, keys: Sequence[str], time_col: str, tie_count_col: str
) -> DataFrame:
    """Return all rows with the latest `time_col` for each key, with their count in `tie_count_col`.

    Spark applies the rank limit in each task before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(time_col)))
    latest_df = materialize(
        rows.withColumn(tie_count_col, rank)
        .filter(F.col(tie_count_col) == 1)
        .drop(tie_count_col)
    )
    return skew_join(
        latest_df, latest_df.groupBy(*keys).agg(F.count("*").alias(tie_count_col)), keys
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows by `order` for each key, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def anti_join(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `target_df`."""
    return batch_df.join(target_df.select(*keys), list(keys), "left_anti").select(
        *batch_df.columns
    )


def insert_if_absent(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert batch rows with new keys and leave existing rows unchanged. Column ``inserted`` flags the new rows.

    Keys must be unique within the batch; use `first_per_key` to deduplicate it.
    """
    inserted_df = anti_join(batch_df, target_df, keys).withColumn(
        "inserted", F.lit(True)
    )
    return target_df.withColumn("inserted", F.lit(False)).unionByName(inserted_df)


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows with new keys and fully overwrite rows with matching keys, including with nulls.

    Column ``outcome`` is ``inserted``, ``updated`` or ``kept``. Columns that exist only in the batch are null in
    kept rows. The job fails if the batch contains a duplicate key, since the result would be ambiguous.
    """
    value_cols = [column for column in batch_df.columns if column not in keys]
    existing_df = target_df.select(*keys, F.struct(*target_df.columns).alias("_stored"))
    duplicate_key_error = F.raise_error(
        F.concat(
            F.lit("the batch holds a key more than once: "),
            F.struct(*keys).cast("string"),
        )
    )
    unique_row = F.when(
        F.count("*") == 1, F.first(F.struct(*batch_df.columns))
    ).otherwise(duplicate_key_error)
    incoming_df = batch_df.groupBy(*keys).agg(unique_row.alias("_offered"))
    old_row = F.col("_stored")
    new_row = F.col("_offered")

    def merge_column(column: str) -> Column:
        value = F.when(new_row.isNotNull(), new_row[column])
        return (
            value.otherwise(old_row[column]) if column in target_df.columns else value
        ).alias(column)

    outcome = (
        F.when(new_row.isNull(), "kept")
        .when(old_row.isNull(), "inserted")
        .otherwise("updated")
    )
    return existing_df.join(incoming_df, list(keys), "full").select(
        *keys, *map(merge_column, value_cols), outcome.alias("outcome")
    )
