import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_nulls_first
from tests.support.compare import LARGE_DATA_CONF, configured, executed_plan, rows
from tunemart.llm import jobs, sharding, spreading
from tunemart.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_each_document_is_stored_once_in_balanced_shards(spark, corpus_dir, documents):
    actual = rows(
        jobs.shard_documents(spark, corpus_dir),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    expected = sort_nulls_first(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    )
    assert [row[:3] for row in actual] == expected
    assert_balanced_and_contiguous([row[3:] for row in actual], 24)


def test_bucket_permutations_match_reference_fisher_yates(spark):
    sizes_df = spark.createDataFrame(
        [(0, 1, 0), (1, 2, 1), (2, 700, 3)], "bucket int, size bigint, first bigint"
    )
    steps_df = sizes_df.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("step"),
    )
    permutations = {
        bucket: list(range(size)) for bucket, size in rows(sizes_df, "bucket", "size")
    }
    for bucket, step, hash_value in rows(
        steps_df, "bucket", "step", F.xxhash64(F.lit(5), "bucket", "step")
    ):
        array, swap_idx = permutations[bucket], hash_value % (step + 1)
        array[step], array[swap_idx] = array[swap_idx], array[step]
    expected = [
        (bucket, [array.index(record) for record in sorted(array)])
        for bucket, array in permutations.items()
    ]
    assert rows(sharding._fisher_yates(sizes_df, 5, 3), "bucket", "places") == expected


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        return [
            row[2]
            for row in rows(
                shuffle_into_shards(df, 7, F.lit(8), seed, 2000), "shard", "slot", "id"
            )
        ]

    ids = get_shuffled_ids(spark.range(3000), 1)
    assert (
        ids
        == get_shuffled_ids(spark.range(3000).repartition(5), 1)
        != get_shuffled_ids(spark.range(3000), 2)
    )
    assert 1420 < sum(left < right for left, right in zip(ids, ids[1:])) < 1580
    assert 1350 < sum(ids[:500]) / 500 < 1650


@pytest.mark.parametrize("tasks", [4, sharding.MAX_TASKS])
def test_heavily_duplicated_row_is_distributed_across_all_files(
    spark, tmp_path, monkeypatch, tasks
):
    monkeypatch.setattr(sharding, "MAX_TASKS", tasks)
    skewed_df = spark.range(15_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("id")
    )
    records_df = skewed_df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    written_df = write_shards(
        records_df, str(tmp_path / "shards"), 4, F.lit(8), bucket_bytes=20_000
    )
    assert rows(written_df, "id") == rows(skewed_df)
    assert_balanced_and_contiguous(rows(written_df, "shard", "slot"), 4)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        tables = [pq.read_table(path) for path in sorted(shard_dir.glob("*.parquet"))]
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(3750)
        )
        assert all(
            0.25 < table["id"].null_count / len(table) < 0.42
            for table in tables
            if len(table) > 500
        )


def test_records_are_shuffled_once_without_python_udfs(spark, sample_dir):
    shuffled_df = shuffle_into_shards(
        jobs.read_table(spark, sample_dir, "documents"), 3, F.length("text"), 0, 500_000
    )
    with configured(spark, LARGE_DATA_CONF):
        plan = executed_plan(shuffled_df).partition("== Initial Plan ==")[0]
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_offsets_are_contiguous_across_pages(spark):
    sizes_df = spark.range(10_000).filter("id % 7 > 0").withColumn("size", F.lit(3))
    actual = rows(spreading.with_offsets(sizes_df, "id", "size", "offset"), "offset")
    assert actual == [(3 * i,) for i in range(sizes_df.count())]
