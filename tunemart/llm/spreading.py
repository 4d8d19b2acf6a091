"""Row hashing, prefix sums and row replication that avoid single-task bottlenecks and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_BITS = 12


def struct_hash(df: DataFrame, struct_col: str, seed: int = 0) -> Column:
    """Hash all fields of `struct_col`. Unlike Spark's built-in hash, this supports maps and encodes null positions."""
    fields = [
        (F.col(struct_col)[field.name], field.dataType.simpleString())
        for field in df.schema[struct_col].dataType
    ]
    values = [
        F.to_json(value) if "map<" in data_type else value
        for value, data_type in fields
    ]
    return F.xxhash64(F.lit(seed), *values, *map(F.isnull, values))


def with_offsets(
    df: DataFrame, index_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `size_col` ordered by the zero-based row index `index_col`.

    Sums are computed within pages of 4,096 rows. Only one total per page passes through a single task.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    paged = df.withColumn("_page", F.shiftright(index_col, PAGE_BITS))
    window = Window.partitionBy(F.lit(0)).orderBy("_page").rowsBetween(*preceding_rows)
    pages = (
        paged.groupBy("_page")
        .agg(F.sum(size_col).alias(size_col))
        .select("_page", F.sum(size_col).over(window).alias(output_col))
    )
    offset_in_page = F.sum(size_col).over(
        Window.partitionBy("_page").orderBy(index_col).rowsBetween(*preceding_rows)
    )
    offset = F.coalesce(output_col, F.lit(0)) + F.coalesce(offset_in_page, F.lit(0))
    return paged.join(pages, "_page").select(*df.columns, offset.alias(output_col))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based `index_col`. Large counts are split across tasks."""
    page_size = F.lit(1 << PAGE_BITS)
    count = F.col(count_col)
    pages = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), count - 1, page_size))
    ).repartition(count_col, index_col)
    return pages.withColumn(
        index_col,
        F.explode(
            F.sequence(index_col, F.least(F.col(index_col) + page_size, count) - 1)
        ),
    ).drop(count_col)
