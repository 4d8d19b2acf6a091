"""Pack documents into fixed-length training sequences, with little padding and no unnecessary splits.

Pieces are distributed round-robin in length order, so every partition gets the same length distribution, and packed
with best-fit decreasing. A partition that reaches its lower bound is certified and final. Underfilled sequences from
the other partitions are reshuffled in an exchange round, where each new partition repacks its pieces and keeps the
better packing. These rounds only shuffle each piece's length and a few numeric fields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics, ship_package
from tunemart.llm.batches import (
    sizes_to_bounds,
    unflatten_bytes,
    enumerate_runs,
    to_list_array,
    map_texts,
    records,
)
from tunemart.llm.bins import best_fit_decreasing, lower_bound
from tunemart.llm.spreading import struct_hash
from tunemart.llm.vocabulary import load_vocabulary
from tunemart.operators.joins import skew_join, union_all
from tunemart.operators.numbering import number_rows

PIECES_PER_PARTITION = 50_000
REPACK_ROUNDS = 3

_PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = "_piece bigint, rank bigint, length bigint, sequence_id bigint, offset bigint, certified boolean"


def tokenize_and_split(
    documents: DataFrame, vocab_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit
    integers. Only a document's first piece can be shorter than `capacity`. A null or empty text produces just the
    EOS token. Rows with a null or duplicate ``doc_id`` are split independently, and other columns are ignored.
    """

    def split_batch(texts: pa.Array) -> pa.Array:
        ids, bounds = load_vocabulary(vocab_path).encode(texts, eos_id)
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // capacity)
        text_idx, piece_idx = enumerate_runs(piece_counts)
        end = (
            token_counts[text_idx] - (piece_counts[text_idx] - 1 - piece_idx) * capacity
        )
        length = np.minimum(end, capacity)
        id_bytes = unflatten_bytes(
            ids.astype("<u4", copy=False), 4 * sizes_to_bounds(length)
        ).cast(pa.binary())
        pieces = records(
            piece=piece_idx.astype(np.int32),
            start=end - length,
            length=length,
            ids=id_bytes,
        )
        return to_list_array(pieces, sizes_to_bounds(piece_counts))

    tokenized = documents.select(
        "doc_id",
        map_texts(documents.sparkSession, split_batch, _PIECES_TYPE).alias("pieces"),
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = PIECES_PER_PARTITION,
    exchanges: int = REPACK_ROUNDS,
) -> DataFrame:
    """Add each piece's ``sequence_id``, ``offset`` in that sequence and ``certified``, replacing any such columns.

    Every ``length`` must be between 1 and `capacity`, or the job fails. Duplicate rows are placed independently.
    Runs at most `exchanges` repacking rounds, stopping early once a round does not reduce the sequence count. A
    sequence is certified if it is full or its partition met the lower bound. A row hash breaks ties in length, so
    the sequences and their ids are deterministic regardless of input order or partitioning.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset", "certified")
    row = F.struct("*").alias("row")
    length_error = F.raise_error(F.lit(f"a piece must have 1 to {capacity} tokens"))
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(length_error)
        .cast("bigint")
    )
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("_piece"), length.alias("length"), row
    )
    hashed = materialize(indexed.withColumn("hash", struct_hash(indexed, "row")))
    ranked = number_rows(hashed.drop("row"), "rank", ["length", "hash", "_piece"]).drop(
        "hash"
    )

    # A sequence's id is the rank of its first piece. Each piece starts in its own sequence.
    is_full = F.col("length") == capacity
    initial = ranked.withColumns(
        {"sequence_id": F.col("rank"), "offset": F.lit(0), "certified": is_full}
    )
    finalized = [initial.filter("certified")]
    pending = initial.filter("NOT certified")
    partition_key = F.col("rank")
    piece_count = sequence_count = pending.count()
    for round_idx in range(exchanges + 1):
        packed, metrics = materialize_with_metrics(
            _repack(
                pending, partition_key, -(-piece_count // partition_size) or 1, capacity
            ),
            sequences=F.count_if(F.col("offset") == 0),
            open_pieces=F.count_if(~F.col("certified")),
            open_sequences=F.count_if(~F.col("certified") & (F.col("offset") == 0)),
        )
        if (
            round_idx == exchanges
            or not metrics["open_pieces"]
            or round_idx
            and metrics["sequences"] == sequence_count
        ):
            break
        finalized.append(packed.filter("certified"))
        pending = packed.filter("NOT certified")
        partition_key = F.xxhash64("sequence_id", F.lit(round_idx))
        piece_count = metrics["open_pieces"]
        sequence_count = metrics["open_sequences"]

    return hashed.join(union_all([*finalized, packed]), "_piece").select(
        "row.*", "sequence_id", "offset", "certified"
    )


def _repack(
    pieces: DataFrame, partition_key: Column, num_partitions: int, capacity: int
) -> DataFrame:
    """Repartition whole sequences by `partition_key`, and repack each partition unless that needs more sequences."""

    def repack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("rank", "ascending")])
        rank, length, previous_ids = (
            table[name].to_numpy() for name in ("rank", "length", "sequence_id")
        )
        bins = min(
            best_fit_decreasing(length, capacity),
            np.unique(previous_ids, return_inverse=True)[1],
            key=np.max,
        )
        meets_bound = bins.max() + 1 == lower_bound(np.bincount(length), capacity)

        order = np.argsort(bins, kind="stable")
        rank = rank[order]
        length = length[order]
        bins = bins[order]
        bin_bounds = sizes_to_bounds(np.bincount(bins))
        token_offsets = sizes_to_bounds(length)
        placements = {
            "_piece": table["_piece"].take(order),
            "rank": rank,
            "length": length,
            "sequence_id": rank[bin_bounds[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_bounds[bins]],
            "certified": meets_bound
            | (np.diff(token_offsets[bin_bounds]) == capacity)[bins],
        }
        return pa.table(placements)

    partition_id = F.pmod(partition_key, num_partitions).cast("int").alias("partition")
    df = pieces.select("_piece", "rank", "length", "sequence_id", partition_id)
    return (
        df.repartitionById(num_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(repack, _PLACEMENT_SCHEMA)
    )


def attach_token_ids(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join the token ``ids`` from `tokenize_and_split` onto a packing plan that only stores ``ids_crc32``.

    The join is null-safe on ``doc_id``, duplicate pieces cause no fan-out, and an existing ``ids`` column is replaced.
    The job fails if a planned piece is missing or has changed, since that would leave a gap in its sequence.
    """

    def build_join_key(checksum: Column) -> Column:
        return F.struct("doc_id", "piece", "length", checksum.alias("ids_crc32")).alias(
            "key"
        )

    unique_pieces = pieces.select(build_join_key(F.crc32("ids")), "ids").dropDuplicates(
        ["key"]
    )
    keyed_plan = plan.drop("ids").select(
        build_join_key(F.col("ids_crc32")), F.struct("*").alias("row")
    )
    ids = F.coalesce(
        "ids", F.raise_error(F.lit("the documents are not those that were packed"))
    )
    return skew_join(keyed_plan, unique_pieces, ["key"], "left").select(
        "row.*", ids.alias("ids")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def sequence_count_lower_bound(pieces: DataFrame, capacity: int) -> int:
    """Return a lower bound on the sequences needed to pack `pieces`. Collects one count per length to the driver."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    return lower_bound(counts, capacity)
