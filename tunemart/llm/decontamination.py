"""Detect documents that contain benchmark passages, including partial, reformatted or lightly edited copies.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and costs one pass over the documents,
which are never shuffled. `MatchTolerance` defines what counts as a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics
from tunemart.llm.batches import (
    sizes_to_bounds,
    enumerate_runs,
    to_list_array,
    map_texts,
    records,
)
from tunemart.llm.qgram_filter import (
    MAX_PASSAGE_CHARS,
    PassageIndex,
    MatchTolerance,
    fold,
)
from tunemart.operators.joins import union_all

BLOCK_CHARS = 1_000_000

_MATCHES_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_MATCH_AGGREGATIONS = [("start", "min"), ("end", "max"), ("edits", "min")]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``matches`` against the rows (``item_id``, ``text``) of `benchmark`.

    There is one match per item found, sorted by ``item_id``: the span from ``start`` to ``end``, in code points,
    that covers all its matching windows, and their minimum ``edits``. Case, punctuation and whitespace are
    ignored. Null or empty text on either side never matches. Items with the same id, including null, are treated as
    one item. Documents with a null or duplicate id are searched independently, and other columns are ignored.
    """
    return _search_benchmark(
        documents, F.struct("doc_id"), benchmark, tolerance, block_chars
    ).select("row.doc_id", "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the documents, unchanged, for which `find_contamination` finds no matches."""
    with_matches = _search_benchmark(
        documents, F.struct("*"), benchmark, tolerance, block_chars
    )
    return with_matches.filter(F.size("matches") == 0).select("row.*")


def _search_benchmark(
    documents: DataFrame,
    row: Column,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_chars: int,
) -> DataFrame:
    spark = documents.sparkSession
    passages, metrics = materialize_with_metrics(
        _split_into_passages(benchmark, tolerance), chars=F.sum(F.length("passage"))
    )
    blocks = list(
        _split_into_blocks(
            passages, metrics["chars"] or 0, max(block_chars, MAX_PASSAGE_CHARS)
        )
    )
    if len(blocks) == 1:
        return documents.select(
            row.alias("row"), _match_block(spark, blocks[0], tolerance)
        )

    # Each pass finishes before the next block is collected, and materializes only its matches.
    row_with_text = row.withField("text", F.col("text")).alias("row")
    with_row_id = materialize(
        documents.select(F.monotonically_increasing_id().alias("number"), row_with_text)
    )
    texts = with_row_id.select("number", "row.text")
    block_matches = (
        texts.select("number", _match_block(spark, block, tolerance))
        for block in blocks
    )
    all_matches = union_all(
        materialize(matches.select("number", F.inline("matches")))
        for matches in block_matches
    )
    merged = all_matches.groupBy("number", "item_id").agg(
        *(
            getattr(F, agg_name)(name).alias(name)
            for name, agg_name in _MATCH_AGGREGATIONS
        )
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct(*merged.drop("number")))
    ).alias("matches")
    joined = with_row_id.join(
        merged.groupBy("number").agg(sorted_matches), "number", "left"
    )
    return joined.select("row", F.coalesce("matches", F.array()).alias("matches"))


def _split_into_passages(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Normalize the benchmark items and split long ones into passages that overlap by one window."""
    step = (MAX_PASSAGE_CHARS - tolerance.window) // tolerance.stride * tolerance.stride

    def split_texts(texts: pa.Array) -> pa.Array:
        chars, bounds, _ = fold(texts)
        items = [
            item.tobytes().decode("utf-32-le").rstrip()
            for item in np.split(chars, bounds[1:-1])
        ]
        sizes = np.array([len(item) for item in items])
        last_window_start = np.maximum(sizes - tolerance.window, 0)
        passage_counts = np.maximum(-(-last_window_start // step), 1) * (
            sizes >= tolerance.min_chars
        )
        item_idx, passage_idx = enumerate_runs(passage_counts)
        passages = [
            items[i][start : start + step + tolerance.window]
            for i, start in zip(item_idx, passage_idx * step)
        ]
        return to_list_array(
            pa.array(passages, pa.string()), sizes_to_bounds(passage_counts)
        )

    passages = map_texts(benchmark.sparkSession, split_texts, "array<string>").alias(
        "passage"
    )
    item_passages = benchmark.select(F.col("item_id").cast("bigint"), passages)
    return item_passages.withColumn("passage", F.explode("passage")).distinct()


def _split_into_blocks(
    passages: DataFrame, total_chars: int, max_chars: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition `passages` until every block's measured size is at most `max_chars` characters."""
    if total_chars <= max_chars:
        yield passages
        return
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(depth), "item_id", "passage"),
        int(1.05 * total_chars / max_chars) + 1,
    )
    for bucket_id, size in sorted(
        passages.groupBy(hash_bucket).agg(F.sum(F.length("passage"))).collect()
    ):
        yield from _split_into_blocks(
            passages.filter(hash_bucket == bucket_id), size, max_chars, depth + 1
        )


def _match_block(
    spark: SparkSession, block: DataFrame, tolerance: MatchTolerance
) -> Column:
    passages = block.toArrow().sort_by("item_id", null_placement="at_start")
    if not len(passages):
        return F.array().cast(_MATCHES_TYPE).alias("matches")
    index = PassageIndex(
        passages["passage"].cast(pa.large_string()).combine_chunks(), tolerance
    )
    broadcast_index = spark.sparkContext.broadcast(
        (index, passages["item_id"].combine_chunks().dictionary_encode("encode"))
    )

    def find_matches(texts: pa.Array) -> pa.Array:
        index, item_ids = broadcast_index.value
        columns = ["text", "item", *(name for name, _ in _MATCH_AGGREGATIONS)]
        merged = pa.schema(dict.fromkeys(columns, pa.int64())).empty_table()
        for matches in filter(len, index.search(texts)):
            matches[:, 1] = item_ids.indices.to_numpy()[matches[:, 1]]
            combined = pa.concat_tables([merged, pa.table(list(matches.T), columns)])
            merged = (
                combined.group_by(columns[:2], use_threads=False)
                .aggregate(_MATCH_AGGREGATIONS)
                .rename_columns(columns)
            )
        text_idx, item_idx, start, end, edits = map(
            np.asarray, merged.sort_by([(name, "ascending") for name in columns[:2]])
        )
        matches = records(
            item_id=item_ids.dictionary.take(item_idx),
            start=start,
            end=end,
            edits=edits,
        )
        return to_list_array(
            matches, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    return map_texts(spark, find_matches, _MATCHES_TYPE, 1 << 19).alias("matches")
