"""Near-duplicate detection by 64-bit SimHash fingerprints (Charikar, 2002), matched within pigeonring buckets.

Exact duplicates share a fingerprint, and only distinct fingerprints are searched, so they cost no more than one
document. Oversized buckets are split by longer keys with no loss of recall. Tasks emit spanning edges, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.evaluation import array_literal
from tunemart.llm.batches import map_texts
from tunemart.llm.pigeonring import Ring
from tunemart.operators.graphs import connected_components
from tunemart.operators.joins import skew_join

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
MAX_BUCKET_SIZE = 256
HASH_SEED = 42
MAX_SHINGLES_PER_CHUNK = 65_535

_BUCKETED_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "start": pa.int32(), "fingerprint": pa.int64()}
)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash of a UTF-8 text: the bits set in the XXH64 hashes of more than half its shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle is
    one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + MAX_SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Null text is treated as empty. Every row is
    returned, even with a null or duplicate id; rows are never matched by id. ``component_id`` is null only if all
    ids in the group are null. Other columns are ignored.
    """
    fingerprinted = materialize(_compute_fingerprints(documents, shingle_words))
    groups = _group_fingerprints(fingerprinted, max_distance, max_bucket_size).drop(
        "doc_id"
    )
    return skew_join(fingerprinted, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary tied row is kept.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unknown"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprinted = _compute_fingerprints(
        documents.select(key.alias("doc_id"), "text"), shingle_words
    )
    groups = _group_fingerprints(fingerprinted, max_distance, MAX_BUCKET_SIZE)
    canonical_keys = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias("key")
    )
    # Match the other side's key type exactly, including nullability, so the join can reuse the window's shuffle.
    keyed = documents.select(
        key.cast(canonical_keys.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    # Spark also applies this limit before the shuffle, so a heavily duplicated row does not create a hot key.
    deduped = keyed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduped.join(canonical_keys, "key", "left_semi").select("row.*")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return documents.select(
        "doc_id",
        map_texts(documents.sparkSession, hash_texts, "bigint").alias("fingerprint"),
    )


def _group_fingerprints(
    fingerprinted: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``doc_id``, and its group's minimum as ``component_id``."""
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, max_bucket_size)
    )
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = skew_join(members, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return fingerprints.join(labels, "fingerprint", "left").select(
        "fingerprint", "doc_id", component_id
    )


def build_fingerprint_edges(
    df: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, with the same connected components as all matching pairs."""
    ring = Ring(max_distance)
    starts = range(ring.segments)
    simhash = F.col("fingerprint")
    chains = F.posexplode(
        array_literal([ring.chain(start) for start in starts], "array<bigint>")
    ).alias("start", "mask")
    refinements = array_literal(
        [ring.refinements(start) for start in starts], "array<array<bigint>>"
    )
    bucket = F.xxhash64("start", "mask", simhash.bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )

    bucketed = df.select(simhash, chains).select(bucket, "start", simhash)
    candidates = skew_join(
        bucketed, bucketed.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    masks = F.explode_outer(
        F.when(F.col("count") > max_bucket_size, refinements[F.col("start")])
    ).alias("mask")
    refined_bucket = (
        F.when(F.isnull("mask"), F.col("bucket")).otherwise(bucket).alias("bucket")
    )
    refined = candidates.select("bucket", "start", simhash, masks).select(
        refined_bucket, "start", simhash
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_buckets(batches):
            yield pa.record_batch(
                list(ring.link(*(column.to_numpy() for column in table.columns))),
                ["left", "right"],
            )

    return (
        refined.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(emit_edges, "left bigint, right bigint")
    )


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    pending = _BUCKETED_SCHEMA.empty_table()
    for batch in batches:
        table = pa.concat_tables([pending, pa.table(batch).cast(_BUCKETED_SCHEMA)])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        yield table[:last_bucket_start]
        pending = table[last_bucket_start:]
    yield pending
