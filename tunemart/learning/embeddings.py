"""Song embeddings in which songs played close together in sessions have high cosine similarity.

Like skip-gram, this factorizes a co-occurrence matrix, but it does so block by block. Spark's Word2Vec
would keep a copy of the whole catalogue's vectors in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.analytics.sessions import (
    FACT_ORDER,
    SESSION_KEYS,
    filter_facts_with_session,
)
from tunemart.execution import materialize, short_lived_shuffles
from tunemart.operators import ordered
from tunemart.operators.spectral import compute_spectral_vectors, normalize_vectors
from tunemart.sources.inputs import read_facts

PASSES = 4
# A small self-loop weight ensures that songs with no co-occurrences still get an embedding.
SELF_WEIGHT = 0.25


def neighbour_weights(facts: DataFrame, window_size: int) -> DataFrame:
    """Sum 1/distance for each (``song_id``, ``neighbour``) pair at most `window_size` plays apart in a session."""
    plays = filter_facts_with_session(facts).select(
        *SESSION_KEYS, *FACT_ORDER, "song_id"
    )
    ranked_plays = materialize(
        ordered.apply_ordered_functions(
            plays, SESSION_KEYS, FACT_ORDER, position=ordered.rank()
        ).drop(*FACT_ORDER)
    )
    shifted_plays = ranked_plays.withColumn(
        "distance", F.explode(F.sequence(F.lit(1), F.lit(window_size)))
    ).withColumn("position", F.col("position") + F.col("distance"))
    pair_cols = ["song_id", "neighbour"]
    symmetric_pairs = F.array(
        F.struct("song_id", "neighbour"),
        F.struct(
            F.col("neighbour").alias("song_id"), F.col("song_id").alias("neighbour")
        ),
    )
    return (
        shifted_plays.join(
            ranked_plays.withColumnRenamed("song_id", "neighbour"),
            [*SESSION_KEYS, "position"],
        )
        .filter("song_id != neighbour")
        .groupBy(
            F.least(*pair_cols).alias("song_id"),
            F.greatest(*pair_cols).alias("neighbour"),
        )
        .agg(F.sum(1 / F.col("distance")).alias("weight"))
        .select(F.inline(symmetric_pairs), "weight")
    )


def embed_songs(
    facts: DataFrame, dimensions: int = 32, window_size: int = 3
) -> DataFrame:
    """Return a unit-length ``embedding`` for each played ``song_id``, so dot products equal cosine similarity."""
    self_loops = (
        facts.select("song_id")
        .distinct()
        .select("song_id", "song_id", F.lit(SELF_WEIGHT))
    )
    with short_lived_shuffles(facts.sparkSession):
        vectors, component_weights = compute_spectral_vectors(
            neighbour_weights(facts, window_size).union(self_loops), dimensions, PASSES
        )
    weighted = F.zip_with(
        "vector",
        F.lit(component_weights.tolist()),
        lambda value, weight: value * weight,
    )
    return normalize_vectors(vectors.withColumn("vector", weighted), "vector").select(
        F.col("row").alias("song_id"),
        F.col("vector").cast("array<float>").alias("embedding"),
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn song embeddings from play sequences, for similar-song search and radio."""
    return embed_songs(read_facts(spark, data_dir))
