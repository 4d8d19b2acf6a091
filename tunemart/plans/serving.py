"""SQL serving layer: star schema catalog tables optimized for lookups, and a daily report that queries them."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import run_concurrently, scratch_path, shuffle_partitions
from tunemart.functions.clock import is_between
from tunemart.model import (
    DIMENSIONS,
    PLAY_DATE,
    SONGPLAYS,
    SONGS,
    TABLES,
    TIME,
    Star,
    Table,
)
from tunemart.plans.layout import get_layout
from tunemart.sources.catalog import recreate_namespace
from tunemart.sources.inputs import read_stored_star
from tunemart.sources.warehouse import DAY_COLUMN


def publish_star(
    spark: SparkSession, star: Star, namespace: str, location: str | None = None
) -> None:
    """Replace the contents of `namespace` with the five tables of `star`, deduplicating the time dimension.

    The tables use the same sort order and Bloom filters as in the warehouse. The fact table is partitioned by
    the derived column ``play_date``.
    """

    def publish_table(table: Table) -> None:
        df = table.conform(star[table.name])
        layout = get_layout(table.name)
        if table is TIME:
            df = df.distinct()
        if layout.time:
            df = df.withColumn(PLAY_DATE, F.col(layout.time).cast("date"))
        if sort_columns := [
            PLAY_DATE if column == DAY_COLUMN else column
            for column in layout.cluster_by
        ]:
            df = df.repartitionByRange(
                shuffle_partitions(spark), *sort_columns
            ).sortWithinPartitions(*sort_columns)
        writer = df.write.format("parquet").options(**layout.parquet_options)
        writer.saveAsTable(
            f"`{namespace}`.`{table.name}`",
            partitionBy=PLAY_DATE if layout.time else None,
        )

    recreate_namespace(spark, namespace, location)
    run_concurrently(spark, *(partial(publish_table, table) for table in TABLES))


def build_daily_report(
    spark: SparkSession,
    namespace: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Aggregate plays, listeners, artists, total duration and resolved plays per date from `first` to `last`.

    A play is resolved if it has a matching row in every dimension.
    """
    facts = spark.table(f"`{namespace}`.{SONGPLAYS.name}").filter(
        is_between(F.col(PLAY_DATE), first, last)
    )
    for table in DIMENSIONS:
        columns = [
            F.lit(1).alias(f"in_{table.name}"),
            *(["duration"] if table is SONGS else []),
        ]
        facts = facts.join(
            spark.table(f"`{namespace}`.`{table.name}`").select(table.key, *columns),
            table.key,
            "left",
        )
    return facts.groupBy(PLAY_DATE).agg(
        F.count("*").alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("artist_id").alias("artists"),
        F.sum(F.coalesce("duration", F.lit(0)).cast("decimal(18,5)")).alias("seconds"),
        F.count(sum(F.col(f"in_{table.name}") for table in DIMENSIONS)).alias(
            "resolved_plays"
        ),
    )


def serve_star_sql(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Publish the stored star schema to the catalog and return the daily report for ISO dates `first` to `last`."""
    namespace = namespace or f"star_{uuid.uuid4().hex}"
    publish_star(
        spark,
        read_stored_star(spark, data_dir),
        namespace,
        target or scratch_path(spark, "catalog"),
    )
    return build_daily_report(
        spark, namespace, *(day and date.fromisoformat(day) for day in (first, last))
    )
