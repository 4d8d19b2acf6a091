"""Song and artist affinity metrics based on listening behaviour."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.analytics.sessions import (
    FACT_ORDER,
    SESSION_KEYS,
    filter_facts_with_session,
)
from tunemart.execution import materialize
from tunemart.operators import ordered
from tunemart.operators.cooccurrence import find_similar_pairs, find_top_similar_items
from tunemart.operators.graphs import pagerank
from tunemart.operators.joins import skew_join
from tunemart.sources.inputs import read_facts

TRANSITION_KEYS = ["from_song_id", "to_song_id"]


def extract_song_transitions(facts: DataFrame) -> DataFrame:
    """Return one row, with ``user_id``, per pair of consecutive plays of different songs in a session."""
    plays = filter_facts_with_session(facts).select(
        *SESSION_KEYS, *FACT_ORDER, F.col("song_id").alias("to_song_id")
    )
    song_pairs = ordered.apply_ordered_functions(
        plays,
        SESSION_KEYS,
        FACT_ORDER,
        from_song_id=ordered.previous(F.col("to_song_id")),
    )
    return song_pairs.filter("from_song_id != to_song_id").select(
        *TRANSITION_KEYS, "user_id"
    )


def transition_probabilities(facts: DataFrame) -> DataFrame:
    """Compute the count, distinct listeners and probability of each song-to-song transition."""
    counts = materialize(
        extract_song_transitions(facts)
        .groupBy(*TRANSITION_KEYS)
        .agg(
            F.count("*").alias("transitions"),
            F.countDistinct("user_id").alias("listeners"),
        )
    )
    outgoing_totals = counts.groupBy("from_song_id").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = F.col("transitions") / F.col("leaving")
    return skew_join(counts, outgoing_totals, ["from_song_id"]).select(
        *counts.columns, probability.alias("probability")
    )


def song_centrality(facts: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of every played song in the song transition graph."""
    edges = materialize(
        extract_song_transitions(facts).groupBy(*TRANSITION_KEYS).count()
    )
    return pagerank(facts.select("song_id").distinct(), edges).toDF("song_id", "score")


def top_cooccurring_artists(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each artist's `top_n` related artists, ranked by Jaccard similarity of their sessions."""
    return find_top_similar_items(
        filter_facts_with_session(facts), SESSION_KEYS, "artist_id", top_n
    ).select(
        F.col("item").alias("artist_id"),
        "place",
        F.col("partner").alias("related_artist_id"),
        F.col("shared").alias("shared_sessions"),
        "similarity",
    )


def find_overlapping_audiences(
    facts: DataFrame, threshold: Fraction = Fraction(15, 100), min_listeners: int = 10
) -> DataFrame:
    """Find artist pairs with at least `min_listeners` each and an audience Jaccard similarity >= `threshold`."""
    return find_similar_pairs(
        facts, ["user_id"], "artist_id", threshold, min_listeners
    ).select(
        F.least("item", "partner").alias("artist_a"),
        F.greatest("item", "partner").alias("artist_b"),
        F.col("shared").alias("shared_listeners"),
        "similarity",
    )


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song-to-song transitions within sessions, for next-song recommendations."""
    return transition_probabilities(read_facts(spark, data_dir))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each song's centrality in the song transition graph using PageRank."""
    return song_centrality(read_facts(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artist's ten most similar artists by session co-occurrence."""
    return top_cooccurring_artists(read_facts(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of artists whose audiences overlap strongly."""
    return find_overlapping_audiences(read_facts(spark, data_dir))
