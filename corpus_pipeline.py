"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the full output of the previous one. Its result is checkpointed to Parquet and read back, so a
downstream failure does not recompute it.

    spark-submit corpus_pipeline.py DATA_DIR TARGET [--resume] [--shards N]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tunemart.execution import scratch_block, scratch_path
from tunemart.llm import jobs
from tunemart.llm.decontamination import drop_contaminated
from tunemart.llm.language_id import filter_by_language
from tunemart.llm.quality import filter_by_quality
from tunemart.llm.simhash import drop_near_duplicates
from tunemart.session import build_session
from tunemart.sources.folders import SharedPath


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or tokenization outliers for their language."""
    return filter_by_quality(docs, jobs.fertility_vocabularies())


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages labelled in `docs`."""
    return filter_by_language(docs, jobs.train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing plan that assigns each document piece to a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last stage.

    Each stage writes to a subdirectory of `target`. If `target` is omitted, output goes to a scratch directory that
    lasts until the application ends. With `resume`, the leading stages that a previous run on the same input completed
    in `target` are skipped. Output is never overwritten, so the run fails if a directory already exists for an
    incomplete stage or for any stage after it.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    output_dir = target or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resume = resume and SharedPath(spark, f"{path}/_SUCCESS").exists()
        if not resume:
            with scratch_block():
                stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def export_sequences(spark: SparkSession, target: str, shards: int) -> DataFrame:
    """Export a completed run as shuffled shards of token ids to a new ``sequences`` directory under `target`."""
    docs, plan = (spark.read.parquet(f"{target}/{name}") for name, _ in STAGES[-2:])
    return jobs.write_sequences(docs, plan, f"{target}/sequences", shards)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished in target",
    )
    parser.add_argument(
        "--shards",
        type=int,
        help="also write the token sequences, shuffled into so many shards",
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.data_dir, arguments.target, arguments.resume)
    if arguments.shards:
        export_sequences(session, arguments.target, arguments.shards)
