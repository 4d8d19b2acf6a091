"""Joins and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import cached, materialize_with_metrics, shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
PARTS_PER_TASK = 2

_KEY_HASH = "_key_hash"


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `rows` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step
    relies on their partitioning. That fails in the most common case, a join to an aggregate on the same keys.
    Adding a hash of the keys as an extra join key forces a dedicated shuffle. A side that turns out to be
    small is still broadcast.
    """
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != other.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key!r} has different types on the two sides")
    left, right = (df.withColumn(_KEY_HASH, F.xxhash64(*keys)) for df in (rows, other))
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized `rows` to a table with one row per `key`, for iterative algorithms.

    Each join shuffles only the other table. If `rows` is small, it is broadcast. Otherwise it is repartitioned once
    and cached until the context exits; hot keys are salted, and the other table's row is replicated for each salt.
    """
    row_count = rows.count()
    if row_count <= MAX_BROADCAST_ROWS:
        yield lambda other: other.join(F.broadcast(rows), key)
        return

    num_partitions = shuffle_partitions(rows.sparkSession)
    rows_per_salt = row_count // (PARTS_PER_TASK * num_partitions) + 1
    # Each hot key has more than `rows_per_salt` rows, so there are at most a few hot keys per partition to broadcast.
    hot_keys, metrics = materialize_with_metrics(
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_parts"))
        .filter("_parts > 1"),
        keys=F.count("*"),
    )
    join_keys = [key, "_salt"] if metrics["keys"] else [key]
    num_salts = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if not metrics["keys"]:
            return df
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    with cached(salted_df.repartition(num_partitions, *join_keys)) as cached_df:
        cached_df.count()
        yield lambda other: cached_df.join(
            add_salt(other, all_salts).hint("shuffle_hash"), join_keys
        ).drop("_salt")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs` by column name. With `fill_missing`, missing columns are filled with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
