"""Rank each user's plays by recency, the ordering that determines their row in the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize
from tunemart.functions.clock import epoch_seconds
from tunemart.model import SOURCE_COLUMNS, USERS
from tunemart.operators import ordered
from tunemart.operators.keyed import latest_with_ties
from tunemart.plans.records import clean_plays, read_plays


def with_recency_rank(plays: DataFrame) -> DataFrame:
    """Add ``recency_rank``: 1 for a user's latest play. Plays in the same second share a rank."""
    newest_first = -epoch_seconds(F.col("start_time"))
    return ordered.apply_ordered_functions(
        plays, ["user_id"], [newest_first], recency_rank=ordered.rank()
    )


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's plays from newest to oldest."""
    return with_recency_rank(
        materialize(
            read_plays(spark, data_dir).select(*SOURCE_COLUMNS, "user_id", "start_time")
        )
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest plays, including ties that the user dimension breaks by arrival order."""
    columns = [*SOURCE_COLUMNS, *USERS.columns, "start_time"]
    plays = clean_plays(read_plays(spark, data_dir)).select(*columns)
    return latest_with_ties(plays, ["user_id"], "start_time", "tied_rows").select(
        *columns, "tied_rows"
    )
