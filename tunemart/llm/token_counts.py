"""Per-document token counts, computed without materializing the documents' token ids.

The tokenizer runs once for each distinct pre-token of the corpus. A document's count is the sum, over its pre-tokens,
of frequency times piece count. The most frequent pre-tokens are joined map-side against a fixed-size broadcast,
which keeps nearly all rows and the hot keys out of the shuffle. The rest go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize, scratch_block
from tunemart.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_texts,
    bounds_to_run_ids,
    prepare_workers,
    records,
    iter_text_slices,
    sanitized_text,
)
from tunemart.llm.vocabulary import load_vocabulary
from tunemart.operators.joins import skew_join

COMMON_PRE_TOKENS = 1 << 18
MAX_COMMON_PRE_TOKEN_BYTES = 48
SLICE_BYTES = 4 << 20

_TOKEN_COUNTS_SCHEMA = "struct<common_tokens: bigint, rare: array<struct<pre_token: string, frequency: bigint>>>"


def count_tokens(
    documents: DataFrame, vocab_path: str, common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, using the tokenizer at `vocab_path`.

    Null text is treated as empty and has no tokens. Rows with a null or duplicate id are counted separately.
    Columns other than ``doc_id`` and ``text`` are ignored. At most `common` pre-tokens are broadcast.
    """
    prepare_workers(documents.sparkSession)
    with scratch_block():
        common_pieces = _with_piece_counts(
            _get_most_frequent_pre_tokens(documents, vocab_path, common), vocab_path
        ).toArrow()
    doc_counts = materialize(_count_pre_tokens(documents, vocab_path, common_pieces))

    rare_pre_tokens = doc_counts.select("row", F.inline("rare"))
    rare_pieces = _with_piece_counts(
        rare_pre_tokens.select("pre_token").distinct(), vocab_path
    )
    rare_tokens = F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    rare_totals = (
        skew_join(rare_pre_tokens, rare_pieces, ["pre_token"])
        .groupBy("row")
        .agg(rare_tokens)
    )

    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _get_most_frequent_pre_tokens(
    documents: DataFrame, vocab_path: str, limit: int
) -> DataFrame:
    """Return up to `limit` of the most repeated short pre-tokens. The selection affects only the cost of the joins."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                pre_tokens, _ = load_vocabulary(vocab_path).pre_tokens(texts)
                repeats = (
                    np.bincount(
                        pre_tokens.indices.to_numpy(),
                        minlength=len(pre_tokens.dictionary),
                    )
                    - 1
                )
                is_short = (
                    pc.binary_length(pre_tokens.dictionary).to_numpy()
                    <= MAX_COMMON_PRE_TOKEN_BYTES
                )
                counts = pa.record_batch(
                    {
                        "pre_token": pre_tokens.dictionary.cast(pa.string()),
                        "repeats": repeats,
                    }
                )
                yield counts.filter(pa.array(is_short & (repeats > 0)))

    repeats = documents.select(sanitized_text()).mapInArrow(
        count_repeats, "pre_token string, repeats bigint"
    )
    totals = materialize(
        repeats.groupBy("pre_token").agg(F.sum("repeats").alias("repeats"))
    )

    # Find the frequency cutoff from a histogram, so that only about `limit` rows reach a single task.
    bin_id = F.floor(4 * F.log2("repeats"))
    quota = limit
    for cutoff, size in sorted(totals.groupBy(bin_id).count().collect(), reverse=True):
        if size >= quota:
            totals = totals.filter(
                (bin_id > cutoff)
                | (bin_id == cutoff) & (F.pmod(F.xxhash64("pre_token"), size) < quota)
            )
            break
        quota -= size
    return (
        totals.orderBy(F.desc("repeats"), "pre_token").limit(limit).select("pre_token")
    )


def _with_piece_counts(pre_tokens: DataFrame, vocab_path: str) -> DataFrame:
    @F.arrow_udf("int")
    def count_pieces(values: pa.Array) -> pa.Array:
        _, bounds = flatten_bytes(
            load_vocabulary(vocab_path).encode_each(values.cast(pa.large_string()))
        )
        return pa.array(np.diff(bounds) // 4, pa.int32())

    return pre_tokens.withColumn("pieces", count_pieces("pre_token"))


def _count_pre_tokens(
    documents: DataFrame, vocab_path: str, common_pieces: pa.Table
) -> DataFrame:
    """Return each document's ``row`` id, token count from common pre-tokens, and ``rare`` pre-token frequencies."""
    spark = documents.sparkSession
    broadcast = spark.sparkContext.broadcast(common_pieces.combine_chunks())

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens, bounds = load_vocabulary(vocab_path).pre_tokens(texts)
        dictionary = pre_tokens.dictionary.cast(pa.string())
        piece_lookup = broadcast.value["pieces"].take(
            pc.index_in(dictionary, broadcast.value["pre_token"])
        )

        pairs, counts = np.unique(
            bounds_to_run_ids(bounds) << 32 | pre_tokens.indices.to_numpy(),
            return_counts=True,
        )
        text_ids = pairs >> 32
        pre_token_ids = pairs & 0xFFFFFFFF
        n_pieces = piece_lookup.fill_null(-1).to_numpy()[pre_token_ids]
        rare_indices = np.flatnonzero(n_pieces < 0)
        rare_counts = records(
            pre_token=dictionary.take(pre_token_ids[rare_indices]),
            frequency=counts[rare_indices],
        )
        return records(
            common_tokens=np.bincount(
                text_ids, counts * n_pieces.clip(0), len(texts)
            ).astype(np.int64),
            rare=to_list_array(
                rare_counts,
                np.searchsorted(text_ids[rare_indices], np.arange(len(bounds))),
            ),
        )

    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        map_texts(spark, count_batch, _TOKEN_COUNTS_SCHEMA, SLICE_BYTES).alias("tally"),
    ).select("row", "doc_id", "n_bytes", "tally.*")
