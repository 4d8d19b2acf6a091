"""Column-level data profiling for loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.clock import format_timestamp
from tunemart.functions.evaluation import array_literal
from tunemart.operators.joins import union_all
from tunemart.sources.inputs import read_stored_star
from tunemart.sources.warehouse import Tables


def profile_tables(tables: Tables) -> DataFrame:
    """Compute each column's row, null and distinct counts, min, max and mode (the smallest value on ties).

    Each table is scanned once, and all values are counted in one shuffle. Values are unpivoted into one field
    per data type to preserve their native ordering, and are cast to strings only after aggregation.
    """
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    fields = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(sorted({dtype for _, _, dtype in columns}))
    }

    def build_struct_sql(column_index: int, name: str, column_type: str) -> str:
        exprs = (
            f"{f'`{name}`' if dtype == column_type else f'NULL::{dtype}'} AS {field}"
            for dtype, field in fields.items()
        )
        return f"struct({column_index} AS number, {', '.join(exprs)})"

    def unpivot_table(table_name: str) -> DataFrame:
        structs = (
            build_struct_sql(i, *column)
            for i, (table, *column) in enumerate(columns)
            if table == table_name
        )
        return tables[table_name].selectExpr(f"inline(array({', '.join(structs)}))")

    def format_value(value: Column) -> Column:
        exprs = (
            format_timestamp(value[field]) if "timestamp" in dtype else value[field]
            for dtype, field in fields.items()
        )
        return F.coalesce(*(expr.cast("string") for expr in exprs))

    value_counts = (
        union_all(map(unpivot_table, tables))
        .groupBy("number", *fields.values())
        .count()
    )
    is_not_null = F.expr(
        " OR ".join(f"{field} IS NOT NULL" for field in fields.values())
    )
    row_count = F.col("count")
    value = F.when(is_not_null, F.struct(*fields.values()))
    stats = value_counts.groupBy("number").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(~is_not_null, row_count)).alias("null_rows"),
        F.count_if(is_not_null).alias("distinct_values"),
        format_value(F.min(value)).alias("least_value"),
        format_value(F.max(value)).alias("greatest_value"),
        format_value(
            F.min(F.when(is_not_null, F.struct(-row_count, *fields.values())))
        ).alias("top_value"),
        F.max(F.when(is_not_null, row_count)).alias("top_rows"),
    )
    names = F.posexplode(
        array_literal([column[:2] for column in columns], "array<array<string>>")
    ).alias("number", "name")
    indexed_names = stats.sparkSession.range(1).select(names)
    column_lookup = indexed_names.select(
        "number",
        F.col("name")[0].alias("table_name"),
        F.col("name")[1].alias("column_name"),
    )
    return column_lookup.join(stats, "number", "left").drop("number").fillna(0)


def profile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored star schema: null and distinct counts, min, max and mode."""
    return profile_tables(read_stored_star(spark, data_dir))
