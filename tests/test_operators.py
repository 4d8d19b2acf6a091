import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import LARGE_DATA_CONF, configured, executed_plan, rows
from tunemart.execution import materialize
from tunemart.operators import ordered
from tunemart.operators.integrity import find_key_violations, find_orphan_keys
from tunemart.operators.joins import MAX_BROADCAST_ROWS, repeated_join, skew_join
from tunemart.operators.keyed import (
    first_per_key,
    insert_if_absent,
    last_per_key,
    top_per_key,
    upsert,
)
from tunemart.operators.numbering import number_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    values = [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(200)}"]),
            rng.choice([5, rng.randrange(99)]),
            row_id,
            value,
        )
        for row_id, value in enumerate(rng.choices([None, -1, 2, 7], k=6000))
    ]
    return spark.createDataFrame(
        values, "key string, time bigint, row bigint, value bigint"
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_ordered_functions_match_native_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time", "row")
    result_df = ordered.apply_ordered_functions(
        skewed,
        ["key"],
        ["time", "row"],
        rank=ordered.rank(),
        total=ordered.running_total(value),
        size=ordered.group_size(),
        before=ordered.previous(value),
        after=ordered.lead_value(value),
    )
    expected_df = skewed.select(
        "*",
        F.rank().over(window),
        F.sum(value).over(window),
        F.count("*").over(Window.partitionBy("key")),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert rows(result_df) == rows(expected_df)


def test_ordered_functions_handle_long_runs_of_ties(skewed):
    time = F.col("time")
    window = Window.partitionBy("key").orderBy("time")
    result_df = ordered.apply_ordered_functions(
        skewed,
        ["key"],
        ["time"],
        rank=ordered.rank(),
        smaller=ordered.next_smaller(time),
    )
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    assert rows(result_df) == rows(
        skewed.select("*", F.rank().over(window), F.max(time).over(preceding_window))
    )


@pytest.mark.parametrize("time", ["id", "0"])
def test_single_group_is_distributed_across_partitions(spark, time):
    single_group_df = materialize(
        spark.range(20_000).selectExpr("id", "'hot' AS key", f"{time} AS time")
    )
    with configured(spark, NO_COALESCING):
        assert (
            largest_partition_share(
                ordered.apply_ordered_functions(
                    single_group_df, ["key"], ["time"], rank=ordered.rank()
                )
            )
            < 0.35
        )


def test_ordered_functions_handle_high_shuffle_partition_count(spark):
    single_group_df = spark.range(0, 3000, 1, 1).selectExpr("id", "id % 1 AS key")
    with configured(spark, {"spark.sql.shuffle.partitions": "20000"}):
        ranked = rows(
            ordered.apply_ordered_functions(
                single_group_df, ["key"], ["id"], rank=ordered.rank()
            ),
            "id",
            "rank",
        )
    assert ranked == [(i, i + 1) for i in range(3000)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, skewed, partitions
):
    with configured(spark, NO_COALESCING):
        numbered_df = number_rows(
            skewed.repartition(partitions), "id", ["time", "row"], after=2**40
        )
    sorted_rows = rows(skewed, "time", "row")
    assert rows(numbered_df, "id", "time", "row") == [
        (2**40 + 1 + i, *row) for i, row in enumerate(sorted_rows)
    ]


def test_unordered_row_numbers_are_contiguous_across_empty_partitions(spark):
    sparse_df = spark.range(0, 1000, 1, 20).filter("id BETWEEN 120 AND 170 OR id > 900")
    assert rows(number_rows(sparse_df, "number"), "number") == [
        (number,) for number in range(1, 151)
    ]


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    with configured(spark, LARGE_DATA_CONF):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df.agg(F.sum("id"), F.sum("count")))


@pytest.mark.parametrize(
    "key", ["id % 5000", "IF(id % 2 = 0, 0, id)"], ids=["even", "hot"]
)
def test_repeated_join_above_broadcast_limit_is_complete_and_balanced(spark, key):
    row_count = 2 * MAX_BROADCAST_ROWS
    large_df = materialize(spark.range(row_count).selectExpr("id", f"{key} AS key"))
    with configured(spark, NO_COALESCING), repeated_join(large_df, "key") as join:
        joined_df = join(
            large_df.select("key").distinct().withColumn("rank", -F.col("key"))
        )
        assert rows(joined_df.filter("rank = -key").agg(F.count("*"), F.sum("id"))) == [
            (row_count, sum(range(row_count)))
        ]
        assert largest_partition_share(joined_df) < 0.3


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(
            spark.range(1), spark.range(1).selectExpr("CAST(id AS int) AS id"), ["id"]
        )


def test_top_per_key_limits_before_shuffle(skewed):
    assert "Partial" in executed_plan(top_per_key(skewed, ["key"], ["row"], 3))


def test_first_and_last_per_key_do_not_mix_values_across_rows(spark):
    df = spark.createDataFrame(
        [("a", 2, "x", None), ("a", 1, None, "y")],
        "key string, at int, p string, q string",
    )
    assert rows(first_per_key(df, ["key"], ["at"])) == [("a", 1, None, "y")]
    assert rows(last_per_key(df, ["key"], ["at"], copies=F.count("*"))) == [
        ("a", 2, "x", None, 2)
    ]


def test_insert_if_absent_and_upsert_are_idempotent(spark):
    target_df = spark.createDataFrame([(1, "old"), (2, "old")], "key int, value string")
    batch_df = spark.createDataFrame([(2, None), (3, "new")], "key int, value string")

    appended_df = insert_if_absent(target_df, batch_df, ["key"])
    assert rows(appended_df) == [(1, "old", False), (2, "old", False), (3, "new", True)]
    assert rows(
        insert_if_absent(appended_df.drop("inserted"), batch_df, ["key"]),
        "key",
        "value",
    ) == rows(appended_df, "key", "value")

    upserted_df = upsert(target_df, batch_df, ["key"])
    assert rows(upserted_df) == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "new", "inserted"),
    ]
    assert rows(
        upsert(upserted_df.drop("outcome"), batch_df, ["key"]), "key", "value"
    ) == rows(upserted_df, "key", "value")


def test_upsert_rejects_duplicate_keys_in_batch(spark):
    batch_df = spark.createDataFrame([(2, "a"), (2, "b")], "key int, value string")
    with pytest.raises(Exception, match="more than once"):
        upsert(batch_df.limit(0), batch_df, ["key"]).collect()


def test_key_checks_detect_null_duplicate_and_orphan_keys(spark):
    child_df = spark.createDataFrame(
        [("a",), ("a",), ("A",), ("b",), (None,)], "key string"
    )
    parent_df = spark.createDataFrame([("b",), ("b",), ("c",)], "key string")
    assert rows(find_key_violations(child_df, "key")) == [
        (None, "null", 1),
        ("a", "repeated", 2),
    ]
    assert rows(find_orphan_keys(child_df, parent_df, "key")) == [("A", 1), ("a", 2)]
