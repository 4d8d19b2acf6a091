"""Estimate a song's release year from other songs by the same artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize_with_metrics
from tunemart.learning.results import ModelResult
from tunemart.operators.joins import skew_join
from tunemart.operators.keyed import first_per_key
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Warehouse

FOLDS = 5
# Candidate weights for the global mean year, as a pseudo-count of songs by the artist.
SHRINKAGES = (0.001, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)


def estimate_years(songs: DataFrame) -> ModelResult:
    """Compute each song's ``estimated_year``: the artist's leave-one-out mean, shrunk towards the global mean.

    A song's own year never leaks into its estimate. It is excluded from the artist's statistics, and the global
    mean and shrinkage are fitted on the folds that do not contain the song, so the reported mean absolute error
    is out-of-sample. The baseline is the artist's unshrunk leave-one-out mean, falling back to the global
    leave-one-out mean if the artist has no other known years.
    """
    year = F.col("known_year")
    songs_with_fold = songs.select(
        "song_id",
        "artist_id",
        F.when(F.col("year") > 0, F.col("year")).alias("known_year"),
        F.pmod(F.xxhash64("song_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    train_df = (
        songs_with_fold.filter(year.isNotNull())
        .withColumn("model", F.explode(F.lit(list(range(FOLDS)))))
        .filter("model != fold")
    )
    means = F.broadcast(train_df.groupBy("model").agg(F.avg(year).alias("mean_year")))
    errors = (
        _with_leave_one_out_stats(train_df, ["artist_id", "model"])
        .join(means, "model")
        .withColumn("shrinkage", F.explode(F.lit(list(SHRINKAGES))))
        .groupBy("model", "mean_year", "shrinkage")
        .agg(F.round(F.avg(F.abs(_shrinkage_estimate() - year)), 9).alias("error"))
    )
    models = F.broadcast(
        first_per_key(errors, ["model"], ["error", "shrinkage"]).withColumnRenamed(
            "model", "fold"
        )
    )

    year_count, year_sum = songs_with_fold.agg(F.count(year), F.sum(year)).first()
    baseline = F.coalesce(
        F.try_divide("other_total", "other_songs"),
        F.try_divide(year_sum - year, F.lit(year_count - 1)),
    )
    estimates, metrics = materialize_with_metrics(
        _with_leave_one_out_stats(songs_with_fold, ["artist_id"])
        .join(models, "fold", "left")
        .withColumn("estimated_year", _shrinkage_estimate()),
        error=F.avg(F.abs(F.col("estimated_year") - year)),
        baseline_error=F.avg(F.abs(baseline - year)),
    )
    return ModelResult(
        estimates.select("song_id", "known_year", "estimated_year"), metrics
    )


def _with_leave_one_out_stats(songs: DataFrame, keys: list[str]) -> DataFrame:
    """Add the count and sum of known years per `keys`, excluding the current row."""
    totals = songs.groupBy(*keys).agg(
        F.count("known_year").alias("songs"), F.sum("known_year").alias("total")
    )
    return skew_join(songs, totals, keys, "left").select(
        *songs.columns,
        F.coalesce(
            F.col("songs") - F.col("known_year").isNotNull().cast("int"), F.lit(0)
        ).alias("other_songs"),
        F.coalesce(F.col("total") - F.coalesce("known_year", F.lit(0)), F.lit(0)).alias(
            "other_total"
        ),
    )


def _shrinkage_estimate() -> Column:
    shrinkage = F.col("shrinkage")
    return (F.col("other_total") + shrinkage * F.col("mean_year")) / (
        F.col("other_songs") + shrinkage
    )


def estimate_release_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the release year of every stored song, to impute the years missing from the catalogue."""
    result = estimate_years(read_input(spark, data_dir, "stored_songs"))
    return result.publish(Warehouse(spark, target), "release_years")
