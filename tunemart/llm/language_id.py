"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

Training uses a bounded, deduplicated sample that is balanced across languages. An extra "unknown" class covers scripts
missing from the sample, since the softmax would otherwise confidently assign a language to any text.
The model has a few thousand weights. Inference runs map-side over the full text of each document, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm.batches import sizes_to_bounds, flatten_bytes, map_texts, records
from tunemart.llm.byte_network import ByteNetwork, train
from tunemart.llm.scripts import SCRIPTS, generate_gibberish, detect_dominant_scripts
from tunemart.sources.folders import SharedPath

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8000
EXCERPT_BYTES = 2048
STEPS_PER_CLASS = 75
MAX_LANGUAGES = 1000
MIN_SCORE = 0.4

_LETTER_PATTERN = r"\p{L}"
_SCORE_FLOOR = 1e-5
_EXCERPTS_PER_FOREIGN_TEXT = 8
_FOREIGN_CHARS = 128
_QUOTED_SHARE, _QUOTATION_BYTES = 0.08, 12


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `network` is None if there was no usable training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            probabilities = self.network.classify(*flatten_bytes(texts))[
                :, : len(self.languages)
            ]
            scores[:, 1:] = probabilities.clip(_SCORE_FLOOR) * has_letter[:, None]
        labels = pa.array([UNDETERMINED, *self.languages])
        return records(
            lang_pred=labels.take(scores.argmax(1)),
            score=scores.max(1).round(5).clip(0, 1),
        )


def fit_language_model(
    documents: DataFrame, sample_size: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on one excerpt from each of up to `sample_size` distinct texts.

    Rows with a null label or no letters are ignored, as are other columns. Texts and excerpts are sampled by hash,
    so the model is independent of input partitioning and of duplicate texts.
    """
    valid_docs = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed = valid_docs.select(
        F.xxhash64(F.lit(seed), "text").alias("hash"),
        F.col("lang").cast("string"),
        "text",
    )
    counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel((), None)

    # Approximate each text's rank in a random ordering of the texts in its language.
    class_size = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    rank = (F.shiftrightunsigned("hash", 11) / 2**53 * class_size).alias("rank")
    offset = F.pmod(
        "hash", F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    excerpt = F.substring(
        F.col("text").cast("binary"), offset + 1, EXCERPT_BYTES
    ).alias("excerpt")
    candidates = hashed.select(rank, "lang", excerpt).filter(
        F.col("rank") < sample_size / len(counts)
    )
    sample = candidates.distinct().orderBy("rank", "lang").limit(sample_size).toArrow()
    if not len(sample):
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = _with_unknown_class(
        sample["excerpt"].cast(pa.large_binary()).combine_chunks(), labels, seed
    )
    return LanguageModel(
        tuple(languages), train(*examples, STEPS_PER_CLASS * (len(languages) + 1), seed)
    )


def _with_unknown_class(
    excerpts: pa.Array, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, bounds and labels of `excerpts`, plus a final class of synthetic text in unseen scripts.

    Fragments of the synthetic text are also injected into the excerpts as noise. Otherwise, max pooling would let a
    single quoted foreign name cause a whole window to be classified as unknown.
    """
    data, bounds = flatten_bytes(excerpts)
    texts = pa.array(
        [excerpt.decode(errors="ignore") for excerpt in excerpts.to_pylist()],
        pa.large_string(),
    )
    unseen_scripts = sorted(
        set(SCRIPTS) - {"NONE", *detect_dominant_scripts(texts).to_pylist()}
    )
    if not unseen_scripts:
        return data, bounds, labels

    rng = np.random.default_rng(seed)
    synthetic_scripts = np.resize(
        unseen_scripts, len(labels) // _EXCERPTS_PER_FOREIGN_TEXT + 1
    )
    synthetic_texts = [
        generate_gibberish(script, _FOREIGN_CHARS, rng).encode()
        for script in synthetic_scripts
    ]
    noise = np.frombuffer(b"".join(synthetic_texts), np.uint8)
    noise_mask = np.repeat(
        rng.random(len(data) // _QUOTATION_BYTES + 1) < _QUOTED_SHARE, _QUOTATION_BYTES
    )
    return (
        np.append(
            np.where(noise_mask[: len(data)], np.resize(noise, len(data)), data), noise
        ),
        sizes_to_bounds([*np.diff(bounds), *map(len, synthetic_texts)]),
        np.append(labels, np.full(len(synthetic_texts), labels.max() + 1)),
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save `model` as JSON to a new file at `path`, for later inference on unlabelled texts."""
    weights = model.network and {
        name: values.tolist() for name, values in vars(model.network).items()
    }
    SharedPath(spark, path).create(
        json.dumps({"languages": model.languages, "weights": weights}).encode()
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by `save_language_model`. Its predictions are identical to the original's."""
    payload = json.loads(SharedPath(spark, path).read_text())
    weights = {
        name: np.array(values, np.float32)
        for name, values in (payload["weights"] or {}).items()
    }
    return LanguageModel(
        tuple(payload["languages"]), ByteNetwork(**weights) if weights else None
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    return map_texts(
        spark, model.predict, "struct<lang_pred: string, score: double>", 1 << 20
    ).alias("found")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing existing columns with those names.

    The score is the language's mean probability over the text's windows, so for mixed-language text it approximates
    that language's proportion. Text in an unseen script gets one of the model's languages with a low score. Ties go
    to the language that sorts first. Text that is null or has no letters gets ``und`` and 0, as does every text if
    the model is untrained.
    """
    inputs = documents.drop("lang_pred", "score")
    prediction = _prediction_column(documents.sparkSession, model)
    return inputs.select(F.struct("*").alias("row"), prediction).select(
        "row.*", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. If the model is untrained and `languages` is None, every
    text that contains a letter is kept.
    """
    if not model.network and languages is None:
        return documents.filter(F.col("text").rlike(_LETTER_PATTERN))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    scored = documents.select(
        F.struct("*").alias("row"), _prediction_column(documents.sparkSession, model)
    )
    return scored.filter(
        F.col("found.lang_pred").isin(allowed) & (F.col("found.score") >= min_score)
    ).select("row.*")
