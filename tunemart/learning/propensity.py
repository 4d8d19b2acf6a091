"""Propensity models that predict churn (lapse) and subscription upgrades in the four weeks after a cutoff.

Both models are logistic regressions on user activity in the four weeks before the cutoff. Training uses
the same windows shifted back four weeks, so all training labels are known by the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize_with_metrics, run_concurrently
from tunemart.functions.clock import MILLIS_PER_DAY
from tunemart.learning.results import ModelResult
from tunemart.model import SOURCE_COLUMNS, PLAY_PAGE
from tunemart.plans.records import filter_play_events, user_events
from tunemart.sources.inputs import read_input
from tunemart.sources.warehouse import Warehouse

WINDOW_MILLIS = 28 * MILLIS_PER_DAY
# L2 regularization strength as an equivalent number of training users, so its effect shrinks as the data grows.
PENALTY_USERS = 5.0


@dataclass(frozen=True)
class PredictionTask:
    """A binary classification task over a user's next four weeks.

    name: the name of the output label column.
    describe: a feature builder that takes a window's events and end time and returns one row per eligible user,
        with a ``features`` array and a heuristic ``baseline`` score.
    page: the page whose visit determines the label.
    answer_if_visited: the label for users who visit that page.
    """

    name: str
    describe: Callable[[DataFrame, int], DataFrame]
    page: str
    answer_if_visited: bool


def _active_days() -> Column:
    """Count distinct active days using a single bigint bitmask, which is wide enough for a four-week window."""
    return F.bit_count(
        F.bit_or(F.expr(f"shiftleft(1L, CAST((ts DIV {MILLIS_PER_DAY}) % 63 AS int))"))
    )


def describe_listeners(events: DataFrame, end: int) -> DataFrame:
    """Build recency, play count, frequency and subscription level features for users with at least one play."""
    idle_days = (end - F.max("ts")) / MILLIS_PER_DAY
    features = F.array(
        F.log1p(idle_days),
        idle_days,
        F.log1p(F.count("*")),
        F.log1p(_active_days()),
        F.log1p(idle_days) * F.log1p(_active_days()),
        F.log1p(F.count_if(F.col("ts") >= end - 7 * MILLIS_PER_DAY)),
        F.count_if(F.col("level") == "paid") / F.count("*"),
    )
    return (
        filter_play_events(events)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("recent_plays"),
            features.alias("features"),
            idle_days.alias("baseline"),
        )
    )


def describe_free_users(events: DataFrame, end: int) -> DataFrame:
    """Build Plans page visit and activity features for users whose latest event was on the free tier."""

    def count_visits(page: str) -> Column:
        return F.count_if(F.col("page") == page).cast("double")

    features = F.array(
        F.log1p(count_visits("Plans")),
        F.sign(count_visits("Plans")),
        F.log1p(count_visits(PLAY_PAGE)),
        F.log1p(count_visits("Advert")),
        F.log1p(_active_days()),
        F.log1p((end - F.max("ts")) / MILLIS_PER_DAY),
    )
    latest_level = F.max_by("level", F.struct("ts", *SOURCE_COLUMNS))
    return (
        events.groupBy("user_id")
        .agg(
            latest_level.alias("level"),
            features.alias("features"),
            count_visits("Plans").alias("baseline"),
        )
        .filter(F.col("level") == "free")
        .drop("level")
    )


LAPSE_TASK = PredictionTask(
    "lapsed", describe_listeners, PLAY_PAGE, answer_if_visited=False
)
UPGRADE_TASK = PredictionTask(
    "upgraded", describe_free_users, "Subscribe", answer_if_visited=True
)


def predict(events: DataFrame, task: PredictionTask, cutoff: str) -> ModelResult:
    """Return each user's positive-class ``probability`` as of `cutoff` (UTC), along with the observed label.

    The metrics report ROC AUC for both the model and the task's baseline heuristic.
    """
    spark = events.sparkSession
    cutoff_millis = int(
        datetime.fromisoformat(cutoff).replace(tzinfo=UTC).timestamp() * 1000
    )
    count_exprs = {"users": F.count("*"), "yes": F.count_if(F.col("label") == 1)}
    (train_df, train_counts), (test_df, test_counts) = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            _build_labelled_examples(events, task, cutoff_millis - WINDOW_MILLIS),
            **count_exprs,
        ),
        lambda: materialize_with_metrics(
            _build_labelled_examples(events, task, cutoff_millis), **count_exprs
        ),
    )
    scored = _fit_and_score(train_df, test_df, **train_counts)

    def compute_auc(score_col: str) -> float | None:
        if test_counts["yes"] in (0, test_counts["users"]):
            return None
        return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            scored
        )

    auc_scores = run_concurrently(
        spark, lambda: compute_auc("probability"), lambda: compute_auc("baseline")
    )
    predictions = scored.withColumn(task.name, F.col("label") == 1).drop(
        "features", "baseline", "label"
    )
    return ModelResult(
        predictions,
        {
            **dict(zip(("auc", "baseline_auc"), auc_scores)),
            "training_users": train_counts["users"],
        },
    )


def _build_labelled_examples(
    events: DataFrame, task: PredictionTask, end: int
) -> DataFrame:
    """Build per-user features from the window before `end` and the ``label`` from the window after it."""

    def filter_to_window(start: int) -> DataFrame:
        return events.filter(
            (F.col("ts") >= start) & (F.col("ts") < start + WINDOW_MILLIS)
        )

    visitors = (
        filter_to_window(end)
        .filter(F.col("page") == task.page)
        .groupBy("user_id")
        .agg(F.count("*").alias("visits"))
    )
    label = (F.col("visits").isNotNull() == task.answer_if_visited).cast("double")
    user_features = task.describe(filter_to_window(end - WINDOW_MILLIS), end)
    return (
        user_features.join(visitors, "user_id", "left")
        .withColumn("label", label)
        .drop("visits")
    )


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, users: int, yes: int
) -> DataFrame:
    if yes in (0, users):
        # A classifier cannot learn from a single class, so fall back to the smoothed base rate.
        return test_df.withColumn("probability", F.lit((yes + 1) / (users + 2)))
    vectorized_df = train_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=PENALTY_USERS / users).fit(vectorized_df)
    terms = (
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return test_df.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def predict_lapse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2024-12-16",
) -> DataFrame:
    """Predict which recent listeners will have no plays in the four weeks from `cutoff`."""
    events = user_events(read_input(spark, data_dir, "log_events"))
    return predict(events, LAPSE_TASK, cutoff).publish(
        Warehouse(spark, target), "lapse_predictions"
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: str = "2024-12-16",
) -> DataFrame:
    """Predict which free users will subscribe in the four weeks from `cutoff`."""
    events = user_events(read_input(spark, data_dir, "log_events"))
    return predict(events, UPGRADE_TASK, cutoff).publish(
        Warehouse(spark, target), "upgrade_predictions"
    )
