"""Read and write web pages as WARC archives, with a capture index for lookups by URL or domain.

    <folder>/warc/*.warc.gz   WARC records, written by the same tasks that read the pages
    <folder>/index            see `capture_index`; unindexed records are not part of the archive

Large payloads are deduplicated: each is stored once, and other pages that share it become revisit records.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunemart.execution import (
    materialize,
    ship_package,
    shuffle_partitions,
    staging_table,
)
from tunemart.llm.capture_index import LINES_PER_BLOCK, search_index, write_index
from tunemart.llm.files import TaskFolder, create_output_folder
from tunemart.llm.urls import to_surt_key
from tunemart.llm.warc_records import (
    build_capture_record,
    build_warcinfo_record,
    parse_capture,
)
from tunemart.operators.joins import skew_join

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
RECORDS_PER_FILE = 200_000
READ_REGION_BITS = 20
ROWS_PER_BATCH = 256
BYTES_PER_BATCH = 8 << 20

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "date": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "refers_to_key": pa.string(),
        "refers_to_date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new `folder` and build the index.

    Among pages with identical payloads of at least `min_revisit_bytes`, the highest id is written as the response and
    the rest as revisits. Rows that duplicate that id are also responses, as are all rows of a payload whose ids are all
    null. Null ``html`` becomes an empty payload; null ids and URLs round-trip as null. Timestamps come from the
    `fetched_at` column and default to the Unix epoch when missing. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    create_output_folder(spark, folder, "warc")
    warc_folder = TaskFolder(spark, f"{folder}/warc")

    epoch_seconds = (
        F.coalesce(F.unix_seconds(F.col(fetched_at).cast("timestamp")), F.lit(0))
        if fetched_at
        else F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    date = F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    key = to_surt_key(F.col("url")).alias("key")
    hashed_pages = pages.select(
        F.struct(
            F.col("page_id").cast("bigint").alias("page_id"), "url", date, key
        ).alias("page"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        F.when(
            F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
        ).alias("content"),
    )
    payload_groups = hashed_pages.groupBy("content").agg(
        F.max("page").alias("original"), F.count("content").alias("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write_records(warc_folder, _iter_rows(batches), file_bytes)

    with staging_table(payload_groups.where("pages > 1").drop("pages")) as originals:
        original = F.when(
            ~F.col("page.page_id").eqNullSafe(F.col("original.page_id")),
            F.col("original"),
        )
        records = (
            skew_join(hashed_pages, originals, ["content"], "left")
            .withColumn("original", original)
            .drop("content")
        )
        with staging_table(
            records.mapInArrow(write_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))
        ) as entries:
            write_index(entries, f"{folder}/index", lines_per_block)


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return index entries matching the SURT key of any ``url``. A null URL matches captures with no URL."""
    return _lookup_index_entries(
        urls.select(to_surt_key(F.col("url")).alias("key")), folder
    )


def _lookup_index_entries(keys: DataFrame, folder: str) -> DataFrame:
    lower_bounds = keys.select(F.col("key").alias("low")).distinct()
    return search_index(
        lower_bounds.withColumn("high", F.concat("low", F.lit(" "))), f"{folder}/index"
    )


def find_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Return index entries for all captures from each ``domain`` and its subdomains, on any port."""
    surt_hosts = domains.dropna(subset="domain").select(
        F.substring_index(to_surt_key(F.col("domain")), ")", 1).alias("name")
    )
    # In a SURT key, the domain is followed by one of these three delimiters.
    bounds = [
        [F.concat("name", F.lit(chr(ord(delimiter) + step))) for step in (0, 1)]
        for delimiter in "),:"
    ]
    ranges = F.array(
        *(F.struct(low.alias("low"), high.alias("high")) for low, high in bounds)
    )
    return search_index(
        surt_hosts.distinct().select(F.inline(ranges)), f"{folder}/index"
    ).distinct()


def read_captures(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the WARC record for each index entry with a range read.

    The columns are ``page_id``, ``url``, ``date``, ``record_type``, ``payload_bytes``, ``payload_digest`` (SHA-1) and
    ``payload``. A revisit has a null payload and references the original response's id, URL, index key and timestamp
    in ``refers_to``, ``refers_to_url``, ``refers_to_key`` and ``refers_to_date``.
    """
    ship_package(entries.sparkSession)
    warc_folder = TaskFolder(entries.sparkSession, f"{folder}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, batch_bytes = [], 0
        for file_name, locations in groupby(_iter_rows(batches), itemgetter("file")):
            with warc_folder.open(file_name) as archive:
                for location in locations:
                    captures.append(
                        parse_capture(
                            archive.read_at(location["length"], location["offset"])
                        )
                    )
                    batch_bytes += captures[-1]["payload_bytes"] + location["length"]
                    if batch_bytes >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                        captures, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    # Index entries are much smaller than their records, so fix the partition count to stop AQE from coalescing.
    num_partitions = shuffle_partitions(entries.sparkSession)
    region = F.shiftright("offset", READ_REGION_BITS)
    locations = entries.select("file", "offset", "length").repartition(
        num_partitions, "file", region
    )
    return locations.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame, folder: str) -> DataFrame:
    """Fill in the ``payload`` of each revisit in `read_captures` output from its original response.

    Each response is looked up in the index and fetched once, regardless of how many revisits reference it.
    """
    materialized = materialize(captures)
    revisits = materialized.where(F.col("record_type") == "revisit")
    lookup_keys = revisits.select(
        F.col("refers_to_key").alias("key"), F.col("refers_to_date").alias("date")
    ).distinct()
    entries = skew_join(
        _lookup_index_entries(lookup_keys, folder),
        lookup_keys,
        ["key", "date"],
        "left_semi",
    )
    join_keys = ["refers_to", "payload_digest"]
    responses = (
        read_captures(entries, folder)
        .where(F.col("record_type") == "response")
        .select(
            F.col("page_id").alias("refers_to"),
            "payload_digest",
            F.col("payload").alias("shared"),
        )
        .dropDuplicates(join_keys)
    )
    resolved = (
        skew_join(revisits, responses, join_keys, "left")
        .withColumn("payload", F.col("shared"))
        .drop("shared")
    )
    return materialized.where(F.col("record_type") != "revisit").unionByName(resolved)


def _write_records(
    warc_folder: TaskFolder, records: Iterator[dict], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write WARC files, rolling over at the size or record limit, and yield each file's index entries."""
    for file_number, first_record in enumerate(records):
        stem = f"pages-{TaskContext.get().partitionId():06}-{file_number:04}"
        entries = []
        with warc_folder.create(stem, ".warc.gz") as archive:
            archive.append(build_warcinfo_record(stem, first_record["page"]["date"]))
            for record in chain([first_record], records):
                location = archive.append(
                    build_capture_record(
                        record["page"], record["original"], record["payload"]
                    )
                )
                entries.append(
                    (record["page"]["key"], record["page"]["date"], *location)
                )
                if archive.size >= file_bytes or len(entries) == RECORDS_PER_FILE:
                    break
        yield pa.record_batch(
            [*zip(*entries), [archive.name] * len(entries)], _INDEX_ENTRY_SCHEMA
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()
