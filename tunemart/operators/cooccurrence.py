"""Exact Jaccard similarity between items, based on the groups they co-occur in.

A self-join within each group works for narrow groups, but does not scale to a session or an account that contains
much of the catalogue, so only narrow groups are self-joined. Items in wide groups are hash-partitioned into blocks.
Each pair of blocks forms a cell, which receives their narrow-group counts and their memberships in the wide groups
that span both blocks. A task computes a cell's final counts and returns only the selected pairs, so pairs from wide
groups are always filtered before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import (
    materialize,
    materialize_with_metrics,
    ship_package,
    shuffle_partitions,
)
from tunemart.operators.joins import skew_join, union_all
from tunemart.operators.keyed import top_per_key
from tunemart.operators.wide_groups import (
    ThresholdSelector,
    TopKSelector,
    PairSelector,
    select_pairs,
)

# Groups with more items than this are treated as wide. Affects performance only, not the result.
MAX_NARROW_GROUP_SIZE = 128
MEMBERSHIPS_PER_CELL = 1_000_000
MAX_TASKS = 100_000

_PAIR_COLUMNS = ["item", "partner", "reach", "partner_reach"]


def find_top_similar_items(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    k: int,
    narrow: int = MAX_NARROW_GROUP_SIZE,
) -> DataFrame:
    """Return the top `k` ``partner`` items per ``item``, with ``shared`` group count, ``similarity`` and ``place``.

    Ties in similarity are broken by shared group count descending, then by partner ascending.
    """
    pairs = _count_shared_groups(
        df, group_cols, item_col, 1, narrow, F.expr("item != partner"), TopKSelector(k)
    )
    return top_per_key(
        _with_similarity(pairs),
        ["item"],
        [F.desc("similarity"), F.desc("shared"), "partner"],
        k,
    )


def find_similar_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    threshold: Fraction,
    min_support: int,
    narrow: int = MAX_NARROW_GROUP_SIZE,
) -> DataFrame:
    """Return each unordered pair of items whose similarity is at least `threshold`.

    Both items must occur in at least `min_support` groups.
    The output columns are ``item``, ``partner``, ``shared`` and ``similarity``.
    """
    selector = ThresholdSelector(threshold)
    reach = F.col("reach")
    partner_reach = F.col("partner_reach")
    is_partner_smaller = (partner_reach < reach) | (
        (partner_reach == reach) & (F.col("partner") < F.col("item"))
    )
    is_candidate = is_partner_smaller & selector.reached(
        partner_reach, reach, partner_reach
    )
    pairs = _count_shared_groups(
        df, group_cols, item_col, min_support, narrow, is_candidate, selector
    )
    return _with_similarity(
        pairs.filter(selector.reached(F.col("shared"), reach, partner_reach))
    )


def _count_shared_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_support: int,
    narrow: int,
    pair_filter: Column,
    selector: PairSelector,
) -> DataFrame:
    """Return candidate pairs with each item's group count (``reach``) and their ``shared`` group count.

    The result is a superset of the pairs that `selector` accepts.
    """
    members = df.select(*group_cols, F.col(item_col).alias("item")).dropna().distinct()
    group_sizes = (
        members.groupBy(*group_cols)
        .agg(F.count("*").alias("width"))
        .withColumn("wide", F.col("width") > narrow)
    )
    members = materialize(skew_join(members, group_sizes, group_cols))
    item_stats = members.groupBy("item").agg(
        F.count("*").alias("reach"), F.bool_or("wide").alias("in_block")
    )
    members, wide_metrics = materialize_with_metrics(
        skew_join(
            members.filter("width > 1"),
            item_stats.filter(F.col("reach") >= min_support),
            ["item"],
        ),
        memberships=F.count_if("wide"),
        pairs=F.sum(F.when(F.col("wide"), F.col("width"))),
    )

    def count_narrow_pairs(members_df: DataFrame, condition: Column) -> DataFrame:
        items = members_df.filter("NOT wide").select(
            *group_cols, "item", "reach", "in_block"
        )
        partners = items.toDF(
            *group_cols, "partner", "partner_reach", "partner_in_block"
        )
        return (
            skew_join(items, partners, group_cols)
            .filter(condition)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.count("*").alias("shared"))
        )

    narrow_only_pairs = count_narrow_pairs(
        members, pair_filter & ~(F.col("in_block") & F.col("partner_in_block"))
    )
    num_blocks = _choose_block_count(
        wide_metrics["memberships"],
        wide_metrics["pairs"] or 0,
        shuffle_partitions(df.sparkSession),
    )

    def block_id(column: str) -> Column:
        return F.pmod(F.xxhash64(column), num_blocks).cast("int")

    def cell_id(item_block: Column, partner_block: Column) -> Column:
        return (item_block * num_blocks + partner_block).alias("cell")

    wide_members = members.filter("wide")
    group_blocks = wide_members.groupBy(*group_cols).agg(
        F.collect_set(block_id("item")).alias("other")
    )
    wide_members = skew_join(wide_members, group_blocks, group_cols).withColumn(
        "other", F.explode("other")
    )
    group_key = F.to_json(F.struct(*group_cols)).alias("group")
    own_block = block_id("item")
    other_block = F.col("other")
    cell_inputs = [
        wide_members.select(
            cell_id(own_block, other_block), group_key, "item", "reach"
        ),
        wide_members.select(
            cell_id(other_block, own_block),
            group_key,
            F.col("item").alias("partner"),
            F.col("reach").alias("partner_reach"),
        ),
        count_narrow_pairs(members.filter("in_block"), pair_filter).select(
            "*", cell_id(block_id("item"), block_id("partner"))
        ),
    ]

    def select_cell_pairs(table: pa.Table) -> pa.Table:
        return select_pairs(table, selector)

    ship_package(df.sparkSession)
    cells = (
        union_all(cell_inputs, fill_missing=True)
        .repartitionById(min(num_blocks**2, MAX_TASKS), "cell")
        .groupBy("cell")
    )
    return narrow_only_pairs.unionByName(
        cells.applyInArrow(select_cell_pairs, narrow_only_pairs.schema.toNullable())
    )


def _choose_block_count(
    num_memberships: int, num_pairs: int, num_partitions: int
) -> int:
    """Choose enough blocks to give each partition a cell and to bound the memberships on each side of a cell.

    The size of a side is limited by both its block's membership count and the cell's pair count.
    """
    blocks_by_size = min(
        num_memberships // MEMBERSHIPS_PER_CELL,
        isqrt(num_pairs // MEMBERSHIPS_PER_CELL),
    )
    return 1 + max(isqrt(num_partitions - 1), blocks_by_size)


def _with_similarity(pairs: DataFrame) -> DataFrame:
    union_size = F.col("reach") + F.col("partner_reach") - F.col("shared")
    return pairs.select(
        "item", "partner", "shared", (F.col("shared") / union_size).alias("similarity")
    )
