"""Apply user erasure requests to every table that contains user data.

The updated tables are published as a new commit. Older files are not deleted. To complete the erasure, purge the
warehouse folders listed by `Warehouse.unused_folders` as well as the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import materialize, scratch_block
from tunemart.functions.cleaning import parse_identifier
from tunemart.functions.json_values import parse_objects
from tunemart.model import SOURCE_COLUMNS, SONGPLAYS, USERS
from tunemart.operators.joins import union_all
from tunemart.operators.keyed import anti_join
from tunemart.plans.audit import require_empty_quarantine
from tunemart.plans.layout import LAYOUTS
from tunemart.sources.inputs import read_facts, read_input, read_raw_input
from tunemart.sources.warehouse import COMPACT, Tables, Warehouse

ERASURES = "erasures"
UNUSABLE_REQUESTS = "unusable_erasure_requests"
UNREADABLE_LINES = "unreadable_log_lines"

# Maps each table containing user data to the report column that counts its erased rows.
_COUNT_COLUMN_BY_TABLE = {
    USERS.name: "user_rows",
    SONGPLAYS.name: "fact_rows",
    "log_events": "event_rows",
    "log_lines": "line_rows",
}


def _with_owner(df: DataFrame) -> DataFrame:
    """Add each row's numeric user ID as ``owner``. For raw log lines, also add the parse failure ``reason``."""
    if "line" in df.columns:
        parsed_lines = parse_objects(df, "line", ["userId"])
        owner = parse_identifier(parsed_lines["userId"].text).alias("owner")
        return parsed_lines.rows.select(
            *df.columns, owner, parsed_lines.reason.alias("reason")
        )
    user_id = F.col(USERS.key)
    return df.withColumn(
        "owner",
        parse_identifier(user_id) if (USERS.key, "string") in df.dtypes else user_id,
    )


def apply_erasure_requests(
    requests_df: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataFrame:
    """Publish users, facts and both logs without the requested users, and return erased row counts per user.

    Commits only after verifying that none of those users remain in the written tables. Requests without a valid
    user ID, and the source locations of retained lines that cannot be parsed, are published for manual review.
    """
    draft = warehouse.draft()
    deletes_df = requests_df.filter(
        (F.col("entity") == USERS.name) & (F.col("op") == "delete")
    )
    user_id = parse_identifier(F.col("old_key"))
    with scratch_block():
        request_counts_df = deletes_df.groupBy(user_id.alias("owner")).agg(
            F.count("*").alias("requests")
        )
        users_to_erase_df = materialize(request_counts_df.filter("owner IS NOT NULL"))
        tables_with_owner = {
            name: _with_owner(tables[name]) for name in _COUNT_COLUMN_BY_TABLE
        }
        tables_with_owner["log_lines"] = materialize(tables_with_owner["log_lines"])

        filtered_tables = {
            name: anti_join(
                tables_with_owner[name], users_to_erase_df, ["owner"]
            ).select(*tables[name].columns)
            for name in _COUNT_COLUMN_BY_TABLE
        }
        review_tables = {
            UNUSABLE_REQUESTS: deletes_df.filter(user_id.isNull()),
            UNREADABLE_LINES: tables_with_owner["log_lines"]
            .filter("reason IS NOT NULL")
            .select(*SOURCE_COLUMNS, "reason"),
        }
        reports = {
            **review_tables,
            ERASURES: _count_erased_rows(users_to_erase_df, tables_with_owner),
        }
        written_tables = draft.replace_all(
            {**filtered_tables, **reports},
            {**LAYOUTS, **dict.fromkeys(reports, COMPACT)},
        )
        residual_dfs = {
            name: _with_owner(written_tables[name]).join(
                users_to_erase_df, "owner", "left_semi"
            )
            for name in _COUNT_COLUMN_BY_TABLE
        }
        require_empty_quarantine(
            {f"not erased from {name}": df for name, df in residual_dfs.items()}
        )
    draft.commit()
    return written_tables[ERASURES]


def _count_erased_rows(
    users_to_erase_df: DataFrame, tables_with_owner: Tables
) -> DataFrame:
    user_references_df = union_all(
        df.select("owner", F.lit(name).alias("table_name"))
        for name, df in tables_with_owner.items()
    )
    count_columns = (
        F.count_if(F.col("table_name") == name).alias(column)
        for name, column in _COUNT_COLUMN_BY_TABLE.items()
    )
    report_df = users_to_erase_df.join(
        user_references_df.groupBy("owner").agg(*count_columns), "owner", "left"
    )
    return report_df.fillna(0).withColumnRenamed("owner", USERS.key)


def erase_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase the requested users from the user dimension, fact table and both logs, and report erased row counts."""
    tables = {
        USERS.name: read_input(spark, data_dir, "stored_users"),
        SONGPLAYS.name: read_facts(spark, data_dir),
        "log_events": read_input(spark, data_dir, "log_events"),
        "log_lines": read_raw_input(spark, data_dir, "log_lines"),
    }
    return apply_erasure_requests(
        read_input(spark, data_dir, "key_changes"), tables, Warehouse(spark, target)
    )
