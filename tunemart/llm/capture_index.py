"""A two-level index from URL keys to record locations in WARC files.

    blocks/*.cdx.gz   one part per key range: sorted "key date file offset length" lines, in gzip blocks
    blocks/*.idx      the sparse index of a part: "first-key last-key offset length" for each block
    parts             Parquet manifest of each part's files and its first and last key, written last

A lookup binary-searches the parts and then their blocks, and fetches only the matching blocks with range reads. The
captures of one URL or host may span many parts, each of which is searched by a separate task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunemart.execution import ship_package
from tunemart.llm.files import TaskFolder, create_output_folder
from tunemart.llm.warc_records import gunzip_member, gzip_member

LINES_PER_BLOCK = 1000
LINES_PER_BATCH = 10_000

_PARTS_SCHEMA = (
    "task int, first_key string, last_key string, blocks string, directory string"
)
_FIELDS = {
    "key": "string",
    "date": "string",
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
}


def write_index(
    entries: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index stored rows of ``key``, ``date``, ``file``, ``offset`` and ``length``, one part per shuffle partition."""
    spark = entries.sparkSession
    ship_package(spark)
    create_output_folder(spark, index_dir, "blocks")
    blocks_dir = TaskFolder(spark, f"{index_dir}/blocks")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _chunks(
            (line for batch in batches for line in batch["line"].to_pylist()),
            lines_per_block,
        )
        if not (first_block := next(blocks, None)):
            return
        partition_id = TaskContext.get().partitionId()
        with blocks_dir.create(
            f"part-{partition_id:06}", ".cdx.gz"
        ) as blocks_file, blocks_dir.create(
            f"part-{partition_id:06}", ".idx"
        ) as index_file:
            for lines in chain([first_block], blocks):
                offset, length = blocks_file.append(
                    gzip_member("".join(f"{line}\n" for line in lines).encode())
                )
                index_file.append(
                    f"{_key(lines[0])} {_key(lines[-1])} {offset} {length}\n".encode()
                )
        values = [
            pa.array([partition_id], pa.int32()),
            [_key(first_block[0])],
            [_key(lines[-1])],
            [blocks_file.name],
            [index_file.name],
        ]
        yield pa.record_batch(
            values, ["task", "first_key", "last_key", "blocks", "directory"]
        )

    sorted_entries = entries.repartitionByRange(*_FIELDS).sortWithinPartitions(*_FIELDS)
    lines = sorted_entries.select(F.concat_ws(" ", *_FIELDS).alias("line"))
    lines.mapInArrow(write_partition, _PARTS_SCHEMA).write.parquet(f"{index_dir}/parts")


def search_index(ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the entries with ``low <= key < high``, once for each matching row of `ranges`.

    The parts manifest, which has one row for each task that wrote the index, is collected and broadcast.
    """
    spark = ranges.sparkSession
    ship_package(spark)
    blocks_dir = TaskFolder(spark, f"{index_dir}/blocks")
    parts = spark.sparkContext.broadcast(
        sorted(spark.read.schema(_PARTS_SCHEMA).parquet(f"{index_dir}/parts").collect())
    )

    @F.arrow_udf("array<int>")
    def find_overlapping_parts(lows: pa.Array, highs: pa.Array) -> pa.Array:
        spans = [(part.first_key, part.last_key) for part in parts.value]
        part_indices = (
            list(_find_overlapping_spans(spans, low, high))
            for low, high in zip(lows.to_pylist(), highs.to_pylist())
        )
        return pa.array(part_indices, pa.list_(pa.int32()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for part_idx, rows in groupby(lookups, itemgetter(0)):
            matches = _search_part(
                blocks_dir, parts.value[part_idx], (row[1:] for row in rows)
            )
            yield from (
                pa.record_batch({"line": lines})
                for lines in _chunks(matches, LINES_PER_BATCH)
            )

    part_ranges = ranges.select(
        F.explode(find_overlapping_parts("low", "high")).alias("part"), "low", "high"
    )
    partitioned_ranges = part_ranges.repartitionById(
        max(len(parts.value), 1), "part"
    ).sortWithinPartitions("part", "low")
    fields = partitioned_ranges.mapInArrow(search_partition, "line string").select(
        F.split("line", " ").alias("fields")
    )
    typed_columns = (
        F.col("fields")[i].cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(_FIELDS.items())
    )
    return fields.select(*typed_columns)


def _search_part(
    blocks_dir: TaskFolder, part: Row, ranges: Iterable[tuple[str, str]]
) -> Iterator[str]:
    with blocks_dir.open(part.directory) as index_file:
        sparse_index = [
            line.split(" ") for line in index_file.read().decode().split("\n")[:-1]
        ]

    @lru_cache(maxsize=2)
    def read_block(block_idx: int) -> list[str]:
        offset, length = map(int, sparse_index[block_idx][2:])
        return (
            gunzip_member(blocks_file.read_at(length, offset)).decode().split("\n")[:-1]
        )

    with blocks_dir.open(part.blocks) as blocks_file:
        for low, high in ranges:
            for lines in map(
                read_block, _find_overlapping_spans(sparse_index, low, high)
            ):
                yield from lines[
                    bisect_left(lines, low, key=_key) : bisect_left(
                        lines, high, key=_key
                    )
                ]


def _find_overlapping_spans(spans: list, low: str, high: str) -> range:
    """Return the indices of the sorted `spans` overlapping ``[low, high)``. Each is ``(first_key, last_key, ...)``."""
    return range(
        bisect_left(spans, low, key=itemgetter(1)),
        bisect_left(spans, high, key=itemgetter(0)),
    )


def _key(line: str) -> str:
    return line.partition(" ")[0]


def _chunks(lines: Iterator[str], size: int) -> Iterator[list[str]]:
    return iter(lambda: list(islice(lines, size)), [])
