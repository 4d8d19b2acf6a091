import base64
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, sort_nulls_first, library, generate_text
from tests.support.compare import rows
from tunemart.llm import jobs, repetition
from tunemart.llm.fertility import fertility
from tunemart.llm.quality import filter_by_quality, rate_documents
from tunemart.llm.scripts import detect_dominant_scripts
from tunemart.llm.vocabulary import load_vocabulary, get_vocabulary_path

PIECE_VOCABULARY = "piece_bpe_32k.model"


def reference_word_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_word_metrics_match_reference(spark, corpus_dir, documents):
    actual = rows(
        jobs.rate_quality(spark, corpus_dir),
        "doc_id",
        *repetition.MEASURES,
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == sort_nulls_first(
        (doc_id, *reference_word_metrics(text)) for doc_id, text in documents
    )
    assert all(kept is False for *_, failed, kept in actual if failed)


def test_fertility_matches_reference():
    def entropy(ids):
        return -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )

    texts = [generate_text(1, 300), "a a a a b", "ok\n\U00010348\U00010348", "x" * 999]
    actual, _ = fertility(
        pa.array([*texts, ""], pa.large_string()),
        load_vocabulary(get_vocabulary_path(PIECE_VOCABULARY)),
    )
    for text, metrics in zip(texts, actual):
        ids = library(PIECE_VOCABULARY)(text)
        entropies = [
            entropy(ids[: start + 64][-64:]) for start in range(0, len(ids), 64)
        ]
        expected = [
            len(text) / len(ids),
            4 * text.count("\U00010348") / len(ids),
            sum(entropies) / len(entropies),
        ]
        assert metrics.tolist() == pytest.approx(expected)
    assert actual[-1].tolist() == [0, 0, 0]


def test_detects_dominant_script_by_letter_count():
    texts = pa.array(
        ["é 12345 !!!", "ab где", "漢字 x", "\U00010348", "123", ""], pa.large_string()
    )
    assert detect_dominant_scripts(texts).to_pylist() == [
        "LATIN",
        "CYRILLIC",
        "CJK",
        "OTHER",
        "NONE",
        "NONE",
    ]


def test_outlier_thresholds_are_computed_per_language(spark):
    # Deliberately corrupted text, plus clean prose in a script that the vocabularies do not cover.
    rng = random.Random(0)
    latin_to_gothic = {97 + letter: 0x10330 + letter % 17 for letter in range(26)}
    bad_docs = {
        1001: (
            " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(80)),
            "chars_per_token",
        ),
        1002: (" | ".join(generate_text("table", 200).split()), "token_entropy"),
        1003: (generate_text("lost bytes").replace("e", ""), "fallback_share"),
    }
    clean_texts = [
        (generate_text(seed, language=lang), lang)
        for lang in ("en", "es", "ru")
        for seed in range(15)
    ]
    clean_texts += [
        (generate_text(seed).translate(latin_to_gothic), "got") for seed in range(15)
    ]
    clean_texts += [
        (generate_text("rare", language="de"), "de"),
        (generate_text("unlabelled", language="es"), None),
    ]
    clean_docs = [(doc_id, *row) for doc_id, row in enumerate(clean_texts)]
    df = spark.createDataFrame(
        clean_docs + [(doc_id, text, "en") for doc_id, (text, _) in bad_docs.items()],
        SCHEMA,
    )

    rejected = dict(
        rows(
            rate_documents(df, jobs.fertility_vocabularies()).filter("NOT kept"),
            "doc_id",
            "outliers",
        )
    )
    assert rejected.keys() == bad_docs.keys() and all(
        reason in rejected[doc_id] for doc_id, (_, reason) in bad_docs.items()
    )
    assert rows(filter_by_quality(df, jobs.fertility_vocabularies())) == clean_docs


@pytest.mark.parametrize("common", ["en", None])
def test_unknown_or_rare_language_falls_back_to_script_thresholds(spark, common):
    # The pipe-delimited word tables are synthetic low-quality documents.
    clean_docs = [
        (doc_id, generate_text(doc_id), lang)
        for doc_id, lang in enumerate([common] * 30 + [None, "sco"])
    ]
    bad_docs = [
        (100 + i, " | ".join(generate_text(lang, 200).split()), lang)
        for i, lang in enumerate([None, "sco"])
    ]
    filtered_df = filter_by_quality(
        spark.createDataFrame(clean_docs + bad_docs, SCHEMA),
        jobs.fertility_vocabularies(),
    )
    assert rows(filtered_df) == clean_docs


def test_low_quality_duplicates_do_not_skew_thresholds(spark):
    bad_text = " | ".join(generate_text("table", 200).split())
    clean_docs = [(doc_id, generate_text(doc_id), "en") for doc_id in range(30)]
    duplicates = [(100 + i, f"{bad_text} {i % 150}", "en") for i in range(300)]
    filtered_df = filter_by_quality(
        spark.createDataFrame(clean_docs + duplicates, SCHEMA),
        jobs.fertility_vocabularies(),
    )
    assert rows(filtered_df) == clean_docs


def test_rejects_symbol_heavy_documents_in_each_sample_language(spark, sample_dir):
    is_junk = F.regexp_count("text", F.lit("[#*$%&|<>]")) > 0.04 * F.length("text")
    labels_df = jobs.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang", is_junk.alias("junk")
    )
    passed_df = jobs.rate_quality(spark, sample_dir).filter("NOT base_failed")
    ratings = rows(passed_df.join(labels_df, "doc_id"), *labels_df.columns, "kept")
    false_negatives = Counter(lang for _, lang, junk, kept in ratings if junk and kept)
    # Clean Spanish has the lowest entropy and the widest spread, so some junk falls within its outlier thresholds.
    assert false_negatives <= Counter(es=1) and {
        lang for _, lang, junk, _ in ratings if junk
    } == {"de", "en", "es", "fr"}
    assert all(kept for *_, junk, kept in ratings if not junk)


def test_outlier_thresholds_agree_with_sample_quality_labels(spark, sample_dir):
    rated_df = jobs.rate_quality(spark, sample_dir).filter("NOT base_failed")
    labelled_df = rated_df.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    retention_rate = dict(
        rows(labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rate[1] > 0.995 and retention_rate[0] < 0.5
