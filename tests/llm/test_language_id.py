from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, LANGUAGE_SYLLABLES, sort_nulls_first, generate_text
from tests.support.compare import rows
from tunemart.llm import jobs
from tunemart.llm.byte_network import WIDTHS, WINDOW_BYTES, ByteNetwork, train
from tunemart.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    load_language_model,
    save_language_model,
)


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"en": 600, "de": 40, "es": 40, "ru": 15}
    docs = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for lang, count in doc_counts.items()
        for doc_id in range(count)
    ]
    return spark.createDataFrame(docs, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=120)


def predict(model, *texts):
    return [
        tuple(prediction.values())
        for prediction in model.predict(pa.array(texts, pa.large_string())).to_pylist()
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = jobs.predict_languages(spark, sample_dir).filter("held_out")
    eval_df = predictions_df.join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    count, accuracy = eval_df.agg(
        F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert count > 200 and accuracy > 0.98


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, documents):
    predictions = rows(
        jobs.predict_languages(spark, corpus_dir), "doc_id", "lang_pred", "score"
    )
    expected = sort_nulls_first(
        (doc_id, not any(map(str.isalpha, text))) for doc_id, text in documents
    )
    assert (
        sort_nulls_first((doc_id, lang == "und") for doc_id, lang, _ in predictions)
        == expected
    )
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_classifies_rare_languages_and_short_texts(model):
    for lang in LANGUAGE_SYLLABLES:
        predictions = predict(
            model, *(generate_text(f"unseen {i}", 8, lang) for i in range(50))
        )
        assert sum(lang_pred == lang for lang_pred, _ in predictions) >= 49


def test_predicts_majority_language_with_score_close_to_its_share(model):
    prefix = generate_text(1, 1000, "de")[:3000]
    body = generate_text(2, 3000, "en")[:9000]
    ((lang, score),) = predict(model, f"{prefix} {body}")
    assert lang == "en" and score == pytest.approx(
        len(body) / (len(body) + len(prefix.encode())), abs=0.05
    )


def test_model_is_independent_of_partitioning_and_held_out_labels(labelled):
    relabelled_df = labelled.withColumn(
        "lang", F.when(jobs.is_held_out(), "xx").otherwise(F.col("lang"))
    ).repartition(3)
    baseline = jobs.train_language_model(labelled)
    retrained = jobs.train_language_model(relabelled_df)
    assert baseline.languages == retrained.languages and np.array_equal(
        baseline.network.kernel, retrained.network.kernel
    )


def test_training_deduplicates_heavily_repeated_text(spark, labelled, model):
    duplicates_df = spark.range(100).select(
        "id",
        F.lit(generate_text(3, 80, "de")),
        F.lit("de"),
        F.explode(F.lit([1, 2, 3, 4])),
    )
    retrained = fit_language_model(
        labelled.union(duplicates_df.drop("col")), sample_size=120
    )
    assert np.array_equal(retrained.network.kernel, model.network.kernel)


def test_filter_drops_unseen_scripts_but_allows_short_quotes(spark, model):
    # The sentences are synthetic test data.
    unseen_script_texts = [
        "这是一个用于测试的句子。",
        "これは試験の文です。",
        "Αυτή είναι μια δοκιμή. ",
        "هذه جملة للاختبار ",
        "이것은 시험입니다. ",
    ]
    text_with_quotes = (
        generate_text(5).replace(". ", ". 東京 ").replace(", ", " — Αθήνα 🎵 ")
    )
    df = spark.createDataFrame(
        [
            (text,)
            for text in [text_with_quotes, *(text * 20 for text in unseen_script_texts)]
        ],
        "text string",
    )
    assert rows(filter_by_language(df, model)) == [(text_with_quotes,)]
    assert all(
        lang in model.languages and score > 0
        for lang, score in predict(model, *unseen_script_texts)
    )


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    texts = [generate_text(7, 5, lang) for lang in LANGUAGE_SYLLABLES]
    for name, original in {
        "learned": model,
        "blank": replace(model, languages=(), network=None),
    }.items():
        save_language_model(spark, original, str(tmp_path / name))
        assert predict(
            load_language_model(spark, str(tmp_path / name)), *texts
        ) == predict(original, *texts)


def test_filters_by_language_and_min_score_without_modifying_rows(spark, model):
    mixed_text = " ".join(
        generate_text(0, 200, lang)[:500] for lang in LANGUAGE_SYLLABLES
    )
    docs = list(
        enumerate(
            [
                generate_text(0),
                generate_text(0, language="ru"),
                mixed_text,
                "1234",
                None,
            ]
        )
    )
    df = spark.createDataFrame(docs, "score int, text string")
    assert rows(filter_by_language(df, model, min_score=0.6)) == docs[:2]
    assert rows(filter_by_language(df, model, ["ru"], min_score=0.6)) == docs[1:2]
    assert identify_languages(df, model).columns == ["text", "lang_pred", "score"]


def test_no_text_is_dropped_for_its_language_without_labels(spark):
    df = spark.createDataFrame(
        [(1, generate_text(1), None), (2, "123", "en"), (3, None, None)], SCHEMA
    )
    assert rows(filter_by_language(df, fit_language_model(df)), "doc_id") == [(1,)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0, 1, 2])
    data = rng.integers(97, 123, 3 * WINDOW_BYTES).astype(np.uint8)
    bounds = np.arange(4) * WINDOW_BYTES
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in vars(train(data, bounds, labels, 1, 0)).values()
        )
    )
    windows = np.pad(
        data.reshape(3, -1).astype(int),
        [(0, 0), (0, max(WIDTHS) - 1)],
        constant_values=256,
    )

    def compute_loss(**overrides):
        return -np.log(
            replace(network, **overrides).classify(data, bounds)[np.arange(3), labels]
        ).mean()

    for name, gradient in vars(network.gradients(windows, labels)).items():
        weights = getattr(network, name)
        step = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        loss_delta = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4)
