"""Helpers for collecting and comparing Spark and DuckDB query results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from tunemart.equivalent_sql import equivalent_sql
from tunemart.execution import scratch_path
from tunemart.sources.folders import SharedPath
from tunemart.sources.inputs import SCHEMAS

# Disable auto-broadcast and lower the AQE skew thresholds so Spark plans small joins as it would at scale.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def rows(df, *columns):
    """Collect the rows as plain tuples, sorted with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _row_multiset(table):
    def normalize_value(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_equals_sql(job, spark, data_dir, open_columns=()):
    assert_same_rows(
        job(spark, data_dir).toArrow(),
        run_sql(data_dir, equivalent_sql(job)),
        open_columns,
    )


def assert_same_rows(actual, expected, open_columns=()):
    """Assert that two Arrow tables contain the same rows, ignoring order.

    Each column in `open_columns` is compared separately: its values must match but may be assigned to any row.
    """
    assert actual.column_names == expected.column_names
    for column in open_columns:
        assert _row_multiset(actual.select([column])) == _row_multiset(
            expected.select([column])
        )
    actual, expected = (
        _row_multiset(table.drop_columns(list(open_columns)))
        for table in (actual, expected)
    )
    assert (
        not actual - expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"
    assert not expected - actual, f"missing: {list(expected - actual)[:3]}"


def executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute a single-table filter query and return the number of rows scanned after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def list_shuffle_files(spark):
    """Return the paths of a local Spark session's on-disk shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def count_scanned_partitions(df):
    """Execute a single-table filter query and return the number of partitions scanned after pruning."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numPartitions")
        .value()
    )


def is_staging_empty(spark):
    scratch_dir = SharedPath(spark, scratch_path(spark, "probe").rpartition("/")[0])
    return not any(name.startswith("staging") for name in scratch_dir.child_names())


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
