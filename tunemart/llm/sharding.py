"""Shuffle records into a seeded random order and split them into shards whose row counts differ by at most one.

This is a two-pass external shuffle: records are partitioned by a seeded hash into buckets that fit in memory, then
each bucket is permuted with Fisher-Yates and written. Concatenating the buckets gives a uniform permutation of the
table. Only built-in functions are used, and the records are shuffled over the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics
from tunemart.llm.spreading import repeat_rows, struct_hash, with_offsets
from tunemart.operators.joins import skew_join

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 100_000
# With more buckets than this, each task processes multiple buckets.
MAX_TASKS = 100_000
# Records with more identical copies than this are salted across buckets to avoid skew.
SALTING_THRESHOLD = 16
# Fisher-Yates moves a record about twice. Exceeding 64 moves has a probability of about 1e-18 and fails the job.
MAX_MOVES = 64


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous ``slot`` index within it, replacing any columns with those names.

    `size` is the record size in bytes, and `bucket_bytes` is the target bucket size. The order depends on the record
    values and the seed, not on partitioning. Nulls are treated like any other value, and each duplicate record gets
    its own slot. If there are fewer records than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_struct = F.struct("*").dropFields("shard", "slot")
    nested_df = records.select(row_struct.alias("row"), size.alias("bytes"))
    hashed_df = nested_df.select(
        struct_hash(nested_df, "row", seed).alias("hash"), "row", "bytes"
    )
    hash_counts_df, metrics = materialize_with_metrics(
        hashed_df.groupBy("hash").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        ),
        records=F.sum("copies"),
        bytes=F.sum("bytes"),
        most_copies=F.max("copies"),
    )
    row_count = metrics["records"] or 1
    num_buckets = max(
        -(-(metrics["bytes"] or 0) // bucket_bytes), -(-row_count // BUCKET_ROWS)
    )
    hashed_df = hashed_df.drop("bytes")
    hash_counts_df = hash_counts_df.drop("bytes")
    if (metrics["most_copies"] or 0) > SALTING_THRESHOLD:
        hashed_df, hash_counts_df = _salt_duplicates(hashed_df, hash_counts_df)

    # Assign buckets to tasks round-robin and order them by task, so each task writes a contiguous range of positions.
    bucket = F.pmod("hash", num_buckets).cast("int").alias("bucket")
    num_tasks = min(num_buckets, MAX_TASKS)
    sort_key = F.expr(
        f"bucket % {num_tasks} * {-(-num_buckets // num_tasks)} + bucket div {num_tasks}"
    )
    sizes = materialize(
        hash_counts_df.groupBy(bucket)
        .agg(F.sum("copies").alias("size"))
        .withColumn("turn", sort_key)
    )
    permutations_df = _fisher_yates(
        with_offsets(sizes, "turn", "size", "first"), seed, num_tasks
    )

    index = F.row_number().over(Window.partitionBy("bucket").orderBy("hash")) - 1
    bucketed_df = (
        hashed_df.select(bucket, "hash", "row")
        .repartitionById(num_tasks, "bucket")
        .withColumn("index", index)
    )
    position = F.col("first") + F.col("places")[F.col("index")]
    permuted_df = bucketed_df.join(
        permutations_df.hint("shuffle_hash"), "bucket"
    ).select("row", position.alias("position"))
    return (
        permuted_df.withColumn("shard", F.expr(f"position * {shards} div {row_count}"))
        .withColumn(
            "slot",
            F.expr(f"position - (shard * {row_count} + {shards - 1}) div {shards}"),
        )
        .select("row.*", F.col("shard").cast("int"), "slot")
    )


def write_shards(
    records: DataFrame,
    folder: str,
    shards: int,
    size: Column,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shards as Parquet to `folder`, which must not already exist, and return the written table.

    The output is partitioned by shard. Reading a shard's files in filename order yields its records in slot order.
    """
    shuffled_df = shuffle_into_shards(records, shards, size, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return records.sparkSession.read.schema(shuffled_df.schema).parquet(folder)


def _salt_duplicates(
    hashed_df: DataFrame, hash_counts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt heavily duplicated records so each copy has its own hash, and return the updated records and hash counts.

    Identical copies are indistinguishable, so they are counted before any shuffle and regenerated with a copy index.
    """
    skewed_counts_df = hash_counts_df.filter(F.col("copies") > SALTING_THRESHOLD)
    hot_keys_df = materialize(skewed_counts_df.select("hash"))
    salted_hash = F.xxhash64("hash", "copy").alias("hash")
    row_counts_df = (
        skew_join(hashed_df, hot_keys_df, ["hash"], "left_semi")
        .groupBy("hash", "row")
        .count()
    )
    # Offset the copy indices so that distinct records with colliding hashes get different salts.
    copy_offset = F.sum("count").over(
        Window.partitionBy("hash").orderBy(F.to_json("row"))
    ) - F.col("count")
    salted_df = repeat_rows(
        row_counts_df.withColumn("earlier", copy_offset), "count", "copy"
    )
    salted_df = salted_df.withColumn("copy", F.col("copy") + F.col("earlier")).select(
        salted_hash, "row"
    )
    salted_counts_df = repeat_rows(skewed_counts_df, "copies", "copy").select(
        salted_hash, F.lit(1)
    )
    unsalted_df = skew_join(hashed_df, hot_keys_df, ["hash"], "left_anti")
    return unsalted_df.unionByName(salted_df), hash_counts_df.filter(
        F.col("copies") <= SALTING_THRESHOLD
    ).union(salted_counts_df)


def _fisher_yates(sizes: DataFrame, seed: int, num_tasks: int) -> DataFrame:
    """Compute each bucket's Fisher-Yates permutation as ``places``, an array mapping original to shuffled indices.

    Step t swaps index t with a seeded random index from 0 to t. Swapping in an immutable array would copy it at every
    step, so each record's moves are traced instead. Step t moves record t to the sampled index. The next step that
    samples that index moves the record to that step's own index, and so on until no later step moves it.
    """
    steps_df = sizes.repartitionById(num_tasks, "bucket").select(
        "bucket",
        "first",
        F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1)).alias("step"),
    )
    step = F.col("step")
    sampled_index = F.pmod(
        F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1
    ).cast("int")
    # Each step accesses the sampled index and its own index. For both, find the next step that accesses that index.
    accesses_df = steps_df.withColumn("drawn", sampled_index).withColumn(
        "cell", F.explode(F.array_distinct(F.array("drawn", step)))
    )
    accesses_df = accesses_df.withColumn(
        "next", F.lead(step).over(Window.partitionBy("bucket", "cell").orderBy(step))
    )
    swaps_df = accesses_df.groupBy("bucket", "first", "step", "drawn").agg(
        F.max(F.when(F.col("cell") == F.col("drawn"), F.col("next"))).alias(
            "after_drawn"
        ),
        F.max(F.when(F.col("cell") == step, F.col("next"))).alias("after_own"),
    )
    sorted_swaps = F.sort_array(
        F.collect_list(F.struct("step", "drawn", "after_drawn", "after_own"))
    ).alias("swaps")

    def get_next_index(index: Column) -> Column:
        return F.col("swaps")[index]["after_own"]

    def validate_final_index(index: Column) -> Column:
        return F.when(F.isnull(get_next_index(index)), index).otherwise(
            F.raise_error(F.lit("shuffle again with another seed"))
        )

    def resolve_final_index(swap: Column) -> Column:
        iterations = F.array_repeat(F.lit(0), MAX_MOVES)
        final_index = F.aggregate(
            iterations,
            swap["after_drawn"],
            lambda index, _: F.coalesce(get_next_index(index), index),
            validate_final_index,
        )
        return F.coalesce(final_index, swap["drawn"])

    bucket_swaps_df = swaps_df.groupBy("bucket", "first").agg(sorted_swaps)
    return bucket_swaps_df.select(
        "bucket", "first", F.transform("swaps", resolve_final_index).alias("places")
    )
