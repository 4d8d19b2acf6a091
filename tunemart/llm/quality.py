"""Quality filtering based on word metrics and on tokenizer fertility outliers per language and script.

Vocabulary coverage varies by language, so no fixed characters-per-token threshold suits them all. Instead, each
tolerance band is centered on the median of documents with the same language and script, and scaled to their spread.
Exact duplicates and most near duplicates count once, so repeated spam cannot set the baseline for a low-resource
language. Medians and quartiles are computed from histograms over the whole corpus, and are exact to three decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.llm import fertility, repetition
from tunemart.llm.batches import to_list_array, map_texts, records
from tunemart.llm.scripts import detect_dominant_scripts
from tunemart.llm.vocabulary import load_vocabulary
from tunemart.operators.joins import skew_join

_IQR_PER_STDDEV = 1.349
_COUNT_FIELDS = ", ".join(f"{name}: bigint" for name in repetition.MEASURES)
_METRICS_TYPE = (
    f"struct<{_COUNT_FIELDS}, script: string, family: bigint, fertility: array<double>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    min_words, max_repeat_percent: base rules on the word count and the percentage of words in repeated trigrams.
    deviations: half-width of the band around the median, in robust standard deviations.
    least_reach: minimum half-width for each of `fertility.METRICS`. The entropy minimum is below the half-width
        computed for normal prose, since symbols attached to words lower the entropy by only a few tenths of a bit.
    limits: absolute minimum and maximum of each metric in any language. Out-of-vocabulary scripts get one token
        per byte, so only text that is implausible in every script falls outside these limits.
    min_documents: minimum sample size per language and script. Smaller groups fall back to the script-level bands.
        If the script also has too few documents, only `limits` apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 6.0
    least_reach: tuple[float, ...] = (0.6, 0.15, 0.2)
    limits: tuple[tuple[float, float], ...] = ((0.2, 10.0), (0.0, 1.0), (2.0, 6.0))
    min_documents: int = 10


def rate_documents(
    documents: DataFrame,
    vocab_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return ``doc_id``, word metrics, ``script``, ``fertility``, ``base_failed``, ``kept`` and ``outliers`` per row.

    ``fertility`` holds the three metrics for each of `vocab_paths` in order, and ``outliers`` lists the metrics outside
    their bands. Bands are computed from rows that pass the base rules. Script-level bands are used if `lang_col` is
    None, or if a row's language is null or too rare. A null text is treated as empty and fails the base rules.
    Duplicate rows are rated independently, and other columns are ignored.
    """
    rated = _rate_rows(documents, F.struct("doc_id"), vocab_paths, rules, lang_col)
    return rated.select(
        "row.doc_id",
        *repetition.MEASURES,
        "base_failed",
        "kept",
        "script",
        "fertility",
        "outliers",
    )


def filter_by_quality(
    documents: DataFrame,
    vocab_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return the rows that `rate_documents` marks as ``kept``, with all their original columns."""
    return (
        _rate_rows(documents, F.struct("*"), vocab_paths, rules, lang_col)
        .filter("kept")
        .select("row.*")
    )


def _rate_rows(
    documents: DataFrame,
    row: Column,
    vocab_paths: Sequence[str],
    rules: QualityRules,
    lang_col: str | None,
) -> DataFrame:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        vocab_metrics, dedup_keys = zip(
            *(fertility.fertility(texts, load_vocabulary(path)) for path in vocab_paths)
        )
        values = np.hstack(vocab_metrics).round(3)
        return records(
            **repetition.word_measures(texts),
            script=detect_dominant_scripts(texts),
            family=dedup_keys[0],
            fertility=to_list_array(
                values.ravel(), np.arange(len(texts) + 1) * values.shape[1]
            ),
        )

    language = (
        (F.col(lang_col) if lang_col else F.lit("")).cast("string").alias("language")
    )
    metrics = map_texts(documents.sparkSession, compute_metrics, _METRICS_TYPE).alias(
        "found"
    )
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    doc_metrics = materialize(
        documents.select(row.alias("row"), language, metrics)
        .select("row", "language", "found.*")
        .withColumn(
            "base_failed",
            (words < rules.min_words)
            | (100 * repeats > rules.max_repeat_percent * words),
        )
    )

    def get_outlier_name(value: Column, index: Column) -> Column:
        band = F.get(F.coalesce("bands", "script_bands"), index)
        low = F.greatest(
            band["low"], _value_for_metric([low for low, _ in rules.limits], index)
        )
        high = F.least(
            band["high"], _value_for_metric([high for _, high in rules.limits], index)
        )
        return F.when(
            ~value.between(low, high), _value_for_metric(fertility.METRICS, index)
        )

    outliers = F.array_distinct(
        F.array_compact(F.transform("fertility", get_outlier_name))
    )
    # Once materialized, the bands have a known size, so Spark broadcasts them unless there are too many languages.
    bands = materialize(_bands(doc_metrics, rules))
    script_bands = bands.filter("language IS NULL").select(
        "script", F.col("bands").alias("script_bands")
    )
    joined = skew_join(
        skew_join(doc_metrics, bands, ["language", "script"], "left"),
        script_bands,
        ["script"],
        "left",
    )
    return joined.withColumn("outliers", outliers).withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _value_for_metric(values: Sequence, index: Column) -> Column:
    return F.get(F.lit(list(values)), index % len(fertility.METRICS))


def _bands(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each metric's ``low`` and ``high`` thresholds per language and script, as a ``bands`` array.

    Rows with a null language hold the script-level bands, which cover both labelled and unlabelled documents.
    """
    keys = ["language", "script"]
    rollup_languages = F.array_distinct(F.array("language", F.lit(None)))
    eligible = doc_metrics.filter("NOT base_failed").withColumn(
        "language", F.explode(rollup_languages)
    )
    deduped = eligible.groupBy(*keys, "family").agg(
        F.min_by("fertility", F.xxhash64("fertility")).alias("fertility")
    )
    histogram = (
        deduped.select(*keys, F.posexplode("fertility"))
        .groupBy(*keys, "pos", "col")
        .count()
    )
    stats = histogram.groupBy(*keys, "pos").agg(
        F.percentile("col", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("documents"),
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    robust_stddev = (q3 - q1) / _IQR_PER_STDDEV
    half_width = F.greatest(
        rules.deviations * robust_stddev,
        _value_for_metric(rules.least_reach, F.col("pos")),
    )
    band = F.struct(
        "pos", (median - half_width).alias("low"), (median + half_width).alias("high")
    )
    reliable_stats = stats.filter(F.col("documents") >= rules.min_documents)
    return reliable_stats.groupBy(*keys).agg(
        F.sort_array(F.collect_list(band)).alias("bands")
    )
