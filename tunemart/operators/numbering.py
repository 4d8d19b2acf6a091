"""Consecutive row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.evaluation import array_literal

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, id_col: str, order: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Prepend a column `id_col` of consecutive row numbers starting at ``after + 1``.

    If `order` has no ties, the numbering follows it and is deterministic. If `order` is omitted, no shuffle
    is needed. Each partition numbers its own rows, which are materialized to shared storage before the
    partitions are counted, so a task retry cannot duplicate or skip a number. Only one count per partition
    is collected to the driver.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return make_ids_consecutive(
        materialize(df.withColumn(id_col, F.monotonically_increasing_id())),
        id_col,
        after,
    )


def extract_partition_id(id_col: str) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id`` value."""
    return F.shiftright(id_col, _POSITION_BITS).cast("int")


def make_ids_consecutive(
    df: DataFrame, id_col: str, after: int = 0, sizes: Mapping[int, int] | None = None
) -> DataFrame:
    """Convert materialized ``monotonically_increasing_id`` values to consecutive ids, and put that column first.

    `sizes` maps each partition id to its row count, if already known.
    """
    if sizes is None:
        sizes = dict(df.groupBy(extract_partition_id(id_col)).count().collect())
    start_ids = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=after + 1,
    )
    start_id = F.get(
        array_literal(list(start_ids), "array<bigint>"), extract_partition_id(id_col)
    )
    row_offset = F.col(id_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return df.select((start_id + row_offset).alias(id_col), *df.drop(id_col).columns)
