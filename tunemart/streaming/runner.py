"""Helpers for exactly-once streaming writes to a warehouse and for replaying stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import (
    run_concurrently,
    scratch_block,
    scratch_path,
    write_scratch,
)
from tunemart.model import SOURCE_COLUMNS
from tunemart.sources.folders import SharedPath
from tunemart.sources.inputs import SCHEMAS
from tunemart.sources.warehouse import Transaction, Warehouse

SAMPLES_PER_DELIVERY = 100

BatchHandler = Callable[[DataFrame, Transaction], None]


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    mode: str = "append",
) -> None:
    """Process all data that has arrived on `stream` since the last run with this `name`, then stop.

    `batch_handler` writes one micro-batch within a transaction. The batch ID is committed atomically with the
    data, so a batch that Spark retries after a crash is skipped if it was already committed.
    """
    last_batch_key = f"last_batch.{name}"
    checkpoint = SharedPath(warehouse.spark, f"{warehouse.root}/_streams/{name}")
    if last_batch_key in warehouse.snapshot().notes and not checkpoint.exists():
        raise FileNotFoundError(
            f"stream {name!r} has run before, but its checkpoint {checkpoint} is gone"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Warehouse(batch.sparkSession, warehouse.root).draft()
        if batch_id <= draft.notes.get(last_batch_key, -1):
            # Stateful operators save their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_block():
            batch_handler(batch, draft)
        draft.commit({last_batch_key: batch_id})

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    draft = warehouse.draft()
    if last_batch_key not in draft.notes:
        # No data has arrived yet. Create the tables from an empty batch so readers need not handle missing tables.
        batch_handler(warehouse.spark.createDataFrame([], stream.schema), draft)
        draft.commit({last_batch_key: -1})


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files under `input_dir` as a stream, using the declared schema of the input `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(input_dir))


def replay(
    tables: Sequence[DataFrame], run_job: Callable[..., None], num_batches: int = 3
) -> None:
    """Backfill a streaming job from stored `tables` in their original arrival order.

    Each table is split into `num_batches` batches that are moved into its input directory one at a time. After each
    batch, `run_job` is called with one stream per table and resumes from its checkpoint, as a scheduled run would.
    """
    spark = tables[0].sparkSession
    replay_dirs = [SharedPath(spark, scratch_path(spark, "replay")) for _ in tables]
    write_tasks, streams = [], []
    for df, replay_dir in zip(tables, replay_dirs):
        batches = enumerate(_split_by_arrival_order(df, num_batches))
        write_tasks += [
            partial(write_scratch, batch, f"{replay_dir}/delivery-{index}")
            for index, batch in batches
        ]
        (replay_dir / "inbox").make_folder()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        streams.append(reader.parquet(f"{replay_dir}/inbox"))
    run_concurrently(spark, *write_tasks)

    for batch_name in (f"delivery-{index}" for index in range(num_batches)):
        pending_dirs = [
            replay_dir
            for replay_dir in replay_dirs
            if (replay_dir / batch_name).exists()
        ]
        for replay_dir in pending_dirs:
            (replay_dir / batch_name).move_to(replay_dir / "inbox" / batch_name)
        if pending_dirs:
            run_job(*streams)


def _split_by_arrival_order(df: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    """Split `df` into consecutive ranges of similar size, filtering on sampled boundaries to avoid a shuffle."""
    sort_columns = [column for column in SOURCE_COLUMNS if column in df.columns]
    fraction = min(1.0, SAMPLES_PER_DELIVERY * num_splits / max(df.count(), 1))
    sample = sorted(df.select(*sort_columns).sample(fraction, seed=0).collect())
    for index in range(1, num_splits if sample else 1):
        boundary = sample[len(sample) * index // num_splits]
        boundary_key = F.struct(
            *(
                F.lit(boundary[column]).cast(df.schema[column].dataType).alias(column)
                for column in sort_columns
            )
        )
        is_before_boundary = F.struct(*sort_columns) < boundary_key
        # The file_path predicates are redundant, but unlike the struct comparison they are pushed down to Parquet.
        yield df.filter((F.col("file_path") <= boundary.file_path) & is_before_boundary)
        df = df.filter((F.col("file_path") >= boundary.file_path) & ~is_before_boundary)
    yield df
