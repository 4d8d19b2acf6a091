"""Job entry points that run the operators on a data directory with production settings.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Vocabulary files are loaded
from ``$TOKENIZER_DIR``. Jobs that write files accept a `target` directory; if it is omitted, the output is temporary
and only lasts until the application ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, scratch_block, scratch_path
from tunemart.llm import (
    decontamination,
    fertility,
    language_id,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    warc,
)
from tunemart.llm.token_counts import count_tokens
from tunemart.llm.url_filters import flag_blocked_captures
from tunemart.llm.vocabulary import get_vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", BYTE_VOCABULARY)
END_ID = 2
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 2,048-token context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_vocabulary_path(WORD_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive, and verify it by reading every URL back through the index."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = target or scratch_path(spark, "archive")
    warc.write_archive(pages, output_dir)
    captures = warc.read_captures(warc.find_urls(pages, output_dir), output_dir)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each page by the entries of url_lists.parquet that were in force at the time in its column fetched_at."""
    captures = read_table(spark, data_dir, "pages").select(
        "page_id", "url", "fetched_at"
    )
    return flag_blocked_captures(captures, read_table(spark, data_dir, "url_lists"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training. It is false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(documents: DataFrame) -> language_id.LanguageModel:
    return language_id.fit_language_model(documents.filter(~is_held_out()))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents.select("doc_id", "text"), train_language_model(documents)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _pieces(documents: DataFrame) -> DataFrame:
    return packing.tokenize_and_split(
        documents, get_vocabulary_path(BYTE_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 1,024-token sequence, replacing its token ids with a checksum."""
    return packing.pack_pieces(
        _pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def write_sequences(
    documents: DataFrame, plan: DataFrame, output_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Attach token ids to the `build_packing_plan` result for `documents`, and write sequences as shuffled shards."""
    with scratch_block():
        sequences = materialize(
            packing.assemble_sequences(
                packing.attach_token_ids(plan, _pieces(documents))
            )
        )
        return sharding.write_shards(sequences, output_dir, num_shards, F.length("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def store_token_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token files, then decode them and return one row per document."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = target or scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, output_dir, get_vocabulary_path(WORD_VOCABULARY), END_ID
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents in random order to 24 shards with equal row counts, and return a per-document manifest."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + 8
    output_dir = target or scratch_path(spark, "shards")
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_dir, SHARDS, size
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest matching span."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(documents, benchmark)
    best_match = F.get(
        "matches",
        (F.array_position("matches.edits", F.array_min("matches.edits")) - 1).cast(
            "int"
        ),
    )
    return contamination.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
        best_match["edits"].alias("edits"),
    )


def fertility_vocabularies() -> list[str]:
    return [get_vocabulary_path(name) for name in FERTILITY_VOCABULARIES]


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word metrics, fertility metrics for the first vocabulary and quality filter result."""
    rated = quality.rate_documents(
        read_table(spark, data_dir, "documents"), fertility_vocabularies()
    )
    metrics = {
        name: F.col("fertility")[index] for index, name in enumerate(fertility.METRICS)
    }
    return rated.withColumns(
        {**metrics, "outliers": F.array_join("outliers", ",")}
    ).drop("fertility")
