"""Expose the star schema as a Spark catalog namespace for SQL queries."""

from __future__ import annotations

import logging
import re
import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import run_concurrently, scratch_path, shared_folder
from tunemart.model import TABLES, Star
from tunemart.operators.joins import union_all
from tunemart.sources.folders import SharedPath

log = logging.getLogger(__name__)

# Names of the namespace directories created by this application.
_owned_locations: set[str] = set()


def reset_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Recreate `namespace` with the five empty star schema tables."""
    recreate_namespace(spark, namespace, location)
    for table in TABLES:
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{table.name}` ({table.ddl}) USING parquet"
        )


def recreate_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Drop `namespace` and its tables, if it exists, and recreate it empty.

    The namespace gets a new directory under `location`, which defaults to the cluster's shared directory.
    Managed table files are deleted only if this application created the dropped namespace. Otherwise, the old
    location is logged and left for its owner to clean up. External table files are never deleted.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII) or namespace.lower() == "default":
        raise ValueError(f"cannot reset a namespace named {namespace!r}")
    if spark.catalog.databaseExists(namespace):
        old_location = spark.catalog.getDatabase(namespace).locationUri
        if old_location.rpartition("/")[2] not in _owned_locations:
            _relocate_to_scratch(spark, namespace)
            log.warning(
                "The files of the dropped namespace %s remain in %s",
                namespace,
                old_location,
            )
        spark.sql(f"DROP NAMESPACE `{namespace}` CASCADE")

    dir_name = f"{namespace}-{uuid.uuid4().hex}"
    new_location = SharedPath(spark, location or shared_folder(spark)) / dir_name
    spark.sql(
        f"CREATE NAMESPACE `{namespace}` LOCATION {_sql_string_literal(str(new_location))}"
    )
    _owned_locations.add(dir_name)


def _relocate_to_scratch(spark: SparkSession, namespace: str) -> None:
    """Point the namespace and its managed tables at new scratch directories so DROP preserves their data."""

    def new_location_clause() -> str:
        scratch_dir = SharedPath(spark, scratch_path(spark, "dropped"))
        scratch_dir.make_folder()
        return f"SET LOCATION {_sql_string_literal(str(scratch_dir))}"

    for name in (
        f"`{namespace}`.`{table}`" for table in _list_table_names(spark, namespace)
    ):
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if details["Type"] != "MANAGED":
            continue
        if (
            details.get("Partition Provider") == "Catalog"
            and "# Partition Information" in details
        ):
            for partition in spark.sql(f"SHOW PARTITIONS {name}").toLocalIterator():
                spark.sql(
                    f"ALTER TABLE {name} PARTITION ({_partition_spec(partition[0])}) {new_location_clause()}"
                )
        spark.sql(f"ALTER TABLE {name} {new_location_clause()}")
    spark.sql(f"ALTER NAMESPACE `{namespace}` {new_location_clause()}")


def _list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    return [
        table.tableName
        for table in spark.sql(f"SHOW TABLES IN `{namespace}`")
        .filter("NOT isTemporary")
        .collect()
    ]


def _partition_spec(partition_path: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    return ", ".join(
        f"`{unquote(column)}` = {_sql_string_literal(unquote(value))}"
        for column, value in pairs
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def append_to_table(rows: DataFrame, name: str) -> None:
    """Append `rows` to a catalog table by column name, filling missing columns with null."""
    schema = rows.sparkSession.table(name).schema
    unknown_columns = sorted(set(rows.columns) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"table {name} has no columns {unknown_columns}")
    aligned_columns = (
        F.col(column) if column in rows.columns else F.lit(None).alias(column)
        for column in schema.names
    )
    rows.select(*aligned_columns).write.insertInto(name)


def export_star(
    spark: SparkSession, star: Star, namespace: str, location: str | None = None
) -> None:
    """Replace the contents of `namespace` with a copy of the tables in `star`."""
    reset_namespace(spark, namespace, location)
    run_concurrently(
        spark,
        *(
            partial(
                append_to_table,
                table.conform(star[table.name]),
                f"`{namespace}`.`{table.name}`",
            )
            for table in TABLES
        ),
    )


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of each catalog table in `namespace`, with the table's row count."""
    key_columns = {(table.name, table.key) for table in TABLES}
    required_columns = {
        (table.name, column) for table in TABLES for column in table.required
    }

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"`{namespace}`.`{name}`")
        column_metadata = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit((name, column) in key_columns).alias("is_key"),
                F.lit((name, column) in required_columns).alias("required"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.count("*").alias("row_count")).select(
            F.inline(F.array(*column_metadata)), "row_count"
        )

    return union_all(map(describe_table, _list_table_names(spark, namespace)))
