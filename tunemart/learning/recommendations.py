"""Recommend songs that a user has not played yet but is likely to play.

The model multiplies the user's smoothed artist affinity by the song's popularity within that artist::

    P(song | user) = (songs played by its artist + prior * P(artist)) / (songs played + prior) * P(song | artist)

The prior is a pseudo-count: the number of songs a user must have played before their own history outweighs
global popularity. It is fitted by maximizing the leave-one-out likelihood of the played songs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_block,
)
from tunemart.learning.results import ModelResult
from tunemart.operators import ordered
from tunemart.operators.joins import skew_join
from tunemart.operators.keyed import top_per_key
from tunemart.sources.inputs import read_facts
from tunemart.sources.warehouse import Warehouse

PRIORS = tuple(2.0**power for power in range(17))
USER_SONG_KEYS = ["user_id", "song_id"]

# The "shelf" column identifies a popularity ranking: one per artist, plus a global one for the whole catalogue.
# Rankings are paginated and the page is part of the join key, which spreads heavy users across many tasks.
WHOLE_CATALOGUE = "*"
PAGE_SIZE = 16


def recommend(
    train_df: DataFrame, holdout_df: DataFrame, top_k: int = 10
) -> ModelResult:
    """Return the `top_k` highest-scoring unplayed songs for each user in `train_df`.

    The metrics count how many recommendations were played in `holdout_df`, along with the same count for
    a baseline that recommends the most popular songs.
    """
    pairs = train_df.groupBy(*USER_SONG_KEYS).agg(F.min("artist_id").alias("artist_id"))
    user_songs, totals = materialize_with_metrics(pairs, pairs=F.count("*"))
    songs = materialize(_song_popularity(user_songs, totals["pairs"]))
    user_artist_counts = materialize(_user_artist_counts(user_songs, songs))
    prior, candidates = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_prior(user_artist_counts),
        lambda: _candidates(user_songs, songs, user_artist_counts, top_k),
    )

    # A candidate that comes from both the artist and the global ranking is scored with the artist row's count.
    affinity = (F.max("of_artist") + prior * F.max("artist_share")) / (
        F.max("of_all") + prior
    )
    popularity = -F.min(F.when(F.col("shelf") == WHOLE_CATALOGUE, F.col("position")))
    scored = candidates.groupBy(*USER_SONG_KEYS).agg(
        (affinity * F.max("share_of_artist")).alias("taste"),
        popularity.cast("double").alias("popularity"),
    )
    rankings = scored.unpivot(
        USER_SONG_KEYS, ["taste", "popularity"], "ranking", "score"
    ).dropna(subset="score")
    top_songs = materialize(
        top_per_key(
            rankings, ["user_id", "ranking"], [F.desc("score"), "song_id"], top_k
        )
    )
    hits = dict(
        top_songs.join(
            holdout_df.select(*USER_SONG_KEYS).distinct(), USER_SONG_KEYS, "left_semi"
        )
        .groupBy("ranking")
        .count()
        .collect()
    )
    metrics = {
        "hits": hits.get("taste", 0),
        "popularity_hits": hits.get("popularity", 0),
        "prior": prior,
    }
    return ModelResult(
        top_songs.filter("ranking = 'taste'").select(
            "user_id", "place", "song_id", "score"
        ),
        metrics,
    )


def _song_popularity(user_songs: DataFrame, pair_count: int) -> DataFrame:
    songs = user_songs.groupBy("song_id").agg(
        F.concat(F.lit("artist "), F.min("artist_id")).alias("shelf"),
        F.count("*").alias("listeners"),
    )
    artists = songs.groupBy("shelf").agg(F.sum("listeners").alias("artist_listeners"))
    return skew_join(songs, artists, ["shelf"]).select(
        *songs.columns,
        (F.col("listeners") / F.col("artist_listeners")).alias("share_of_artist"),
        (F.col("artist_listeners") / max(pair_count, 1)).alias("artist_share"),
    )


def _user_artist_counts(user_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the distinct songs each user has played, per artist (``of_artist``) and in total (``of_all``)."""
    by_artist = (
        user_songs.join(songs, "song_id")
        .groupBy("user_id", "shelf", "artist_share")
        .agg(F.count("*").alias("of_artist"))
    )
    return skew_join(
        by_artist,
        user_songs.groupBy("user_id").agg(F.count("*").alias("of_all")),
        ["user_id"],
    )


def _fit_prior(user_artist_counts: DataFrame) -> float:
    def log_likelihood(prior: float) -> Column:
        return F.expr(
            f"sum(of_artist * ln((of_artist - 1 + {prior}D * artist_share) / (of_all - 1 + {prior}D)))"
        )

    scores = user_artist_counts.agg(*map(log_likelihood, PRIORS)).first()
    return max(zip((score or 0.0 for score in scores), PRIORS))[1]


def _candidates(
    user_songs: DataFrame, songs: DataFrame, user_artist_counts: DataFrame, top_k: int
) -> DataFrame:
    """Generate a candidate set of unplayed songs that is guaranteed to contain each user's top `top_k`.

    The score increases with popularity within an artist, and across all artists the user has never played.
    Each ranking therefore only needs to be read deep enough to guarantee `top_k` unplayed songs.
    """
    ranking_entries = songs.unionByName(
        songs.withColumn("shelf", F.lit(WHOLE_CATALOGUE))
    )
    ranked_songs = ordered.apply_ordered_functions(
        ranking_entries,
        ["shelf"],
        [-F.col("listeners"), "song_id"],
        position=ordered.rank(),
    )
    user_totals = user_artist_counts.select(
        "user_id",
        "of_all",
        F.lit(WHOLE_CATALOGUE).alias("shelf"),
        F.lit(0).alias("of_artist"),
    )
    max_rank = (
        F.when(F.col("shelf") == WHOLE_CATALOGUE, F.col("of_all")).otherwise(
            F.col("of_artist")
        )
        + top_k
    )

    def get_page(position: Column) -> Column:
        return F.floor((position - 1) / PAGE_SIZE)

    user_pages = (
        user_artist_counts.drop("artist_share")
        .unionByName(user_totals.distinct())
        .withColumn("page", F.explode(F.sequence(F.lit(0), get_page(max_rank))))
    )
    candidates = skew_join(
        user_pages,
        ranked_songs.withColumn("page", get_page(F.col("position"))),
        ["shelf", "page"],
    )
    return (
        candidates.filter(F.col("position") <= max_rank)
        .join(user_songs, USER_SONG_KEYS, "left_anti")
        .drop("page", "listeners")
    )


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2024-10-01",
) -> DataFrame:
    """Recommend ten unplayed songs to each user, training only on plays before `cutoff`."""
    facts = read_facts(spark, data_dir)
    is_before_cutoff = F.col("start_time") < F.lit(cutoff).cast("timestamp_ntz")
    with scratch_block():
        result = recommend(
            facts.filter(is_before_cutoff), facts.filter(~is_before_cutoff)
        )
        return result.publish(Warehouse(spark, target), "recommendations")
