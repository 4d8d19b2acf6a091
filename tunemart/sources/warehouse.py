"""Transactional table storage: plain Parquet directories, published through a commit log.

::

    <root>/songs/write=3f9a.../part-*.parquet     one immutable directory per write
    <root>/_commits/0000000007.json               manifest of each table's directories

A job writes in a `Transaction`, optionally audits the result, and then commits. Commits are atomic, a failed
job leaves the tables unchanged, and no job ever overwrites a file that it is reading.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart.execution import run_concurrently, scratch_path
from tunemart.functions.clock import is_between
from tunemart.sources.folders import SharedPath

# Spark cannot skip row groups on a timestamp_ntz column, so time-partitioned tables also store this date column.
DAY_COLUMN = "_day"
_PARTITION_COLUMN = "part"
_WRITE_PREFIX = "write="

Period = Literal["day", "month"]
# A partition is identified by any date in its period, or by its bucket number.
PartitionValues = Collection[date] | Collection[int]
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table, which determines how much data a query can skip.

    time: timestamp column to partition by, with one directory per `period`.
    cluster_by: columns to sort by across files, enabling data skipping on min/max statistics.
    bloom_filters: columns used in equality lookups that do not benefit from the sort order.
    compact: rebalance rows to avoid small files when each task writes only a few rows.
    key: column to hash-partition by into `buckets` directories, as an alternative to `time`.
    """

    time: str | None = None
    period: Period = "day"
    cluster_by: Collection[str] = ()
    bloom_filters: Collection[str] = ()
    compact: bool = False
    key: str | None = None
    buckets: int = 1

    @property
    def filing(self) -> tuple | None:
        """The partitioning scheme, or None if the table is unpartitioned."""
        return (
            (self.time, self.period)
            if self.time
            else (self.key, self.buckets) if self.key else None
        )

    @property
    def part(self) -> Column:
        """A row's partition value: the start date of its period, or its bucket number."""
        if self.key:
            return F.pmod(F.xxhash64(self.key), self.buckets)
        day = F.col(self.time).cast("date")
        return day if self.period == "day" else F.trunc(day, self.period)

    @property
    def parquet_options(self) -> dict[str, str]:
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in self.bloom_filters
        }
        return {**options, "parquet.bloom.filter.adaptive.enabled": "true"}

    def write(self, rows: DataFrame, path: str, shuffle: bool = True) -> None:
        """Write `rows` as Parquet. If `shuffle` is False, keep partitioning but skip clustering and rebalancing."""
        partition_columns = [_PARTITION_COLUMN] if self.filing else []
        if self.time:
            rows = rows.withColumn(DAY_COLUMN, F.col(self.time).cast("date"))
        if partition_columns:
            rows = rows.withColumn(_PARTITION_COLUMN, self.part)
        if shuffle and self.cluster_by:
            sort_columns = [*partition_columns, *self.cluster_by]
            rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        elif shuffle and self.key:
            rows = rows.repartition(self.buckets, _PARTITION_COLUMN)
        elif shuffle and (partition_columns or self.compact):
            rows = rows.hint("rebalance", *partition_columns)
        rows.write.options(**self.parquet_options).partitionBy(
            *partition_columns
        ).parquet(path)

    def start_of(self, day: date) -> date:
        return day if self.period == "day" else day.replace(day=1)

    def folder_of(self, partition_value: date | int) -> str:
        if not (self.time if isinstance(partition_value, date) else self.key):
            raise ValueError(
                f"the table is not filed in parts such as {partition_value}"
            )
        return f"{_PARTITION_COLUMN}={self.start_of(partition_value) if self.time else partition_value}"


UNORDERED = TableLayout()
COMPACT = TableLayout(compact=True)


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata recorded in a commit. Paths in `folders` are relative to the table directory."""

    schema: dict[str, Any]
    layout: TableLayout
    folders: list[str]

    def folders_holding(self, parts: PartitionValues) -> list[str]:
        partition_names = set(map(self.layout.folder_of, parts))
        return [
            directory
            for directory in self.folders
            if directory.rpartition("/")[2] in partition_names
        ]


@dataclass
class Snapshot:
    """The tables of a warehouse as of one commit, along with job metadata in `notes`."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str, parts: PartitionValues | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the partitions in `parts`."""
        table = self._table(name)
        dirs = table.folders if parts is None else table.folders_holding(parts)
        return [f"{self.root}/{name}/{directory}" for directory in dirs]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name).schema)

    def read(self, name: str, parts: PartitionValues | None = None) -> DataFrame:
        """Read a table, or only the partitions in `parts`. Each partition is read in full."""
        return self.spark.read.schema(self.schema(name)).parquet(
            *self.paths(name, parts)
        )

    def read_dated(
        self, name: str, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read a time-partitioned table within an inclusive date range, with each row's date in `DAY_COLUMN`.

        Partitions and row groups outside the range are pruned. A later equality filter on `DAY_COLUMN`
        prunes in the same way.
        """
        layout = self._table(name).layout
        schema = self.schema(name).add(DAY_COLUMN, "date")
        reader = self.spark.read.schema(
            StructType(list(schema))
            .add("write", "string")
            .add(_PARTITION_COLUMN, "date")
        )
        df = reader.option("basePath", f"{self.root}/{name}").parquet(*self.paths(name))
        period_start = (
            F.col(DAY_COLUMN)
            if layout.period == "day"
            else F.trunc(DAY_COLUMN, layout.period)
        )
        in_range = is_between(F.col(DAY_COLUMN), start_date, end_date) & is_between(
            F.col(_PARTITION_COLUMN),
            start_date and layout.start_of(start_date),
            end_date,
        )
        # The equality holds for every row. It lets Spark infer a partition filter from a filter on a single date.
        return df.filter((F.col(_PARTITION_COLUMN) == period_start) & in_range).select(
            *schema.names
        )

    def read_day(self, name: str, day: date) -> DataFrame:
        return self.read_dated(name, day, day).drop(DAY_COLUMN)

    def read_or_empty(
        self, name: str, template_df: DataFrame, parts: PartitionValues | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the schema of `template_df` if the table is missing."""
        return (
            self.read(name, parts)
            if name in self
            else self.spark.read.schema(template_df.schema).parquet()
        )

    def _table(self, name: str) -> TableMetadata:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        return self.tables[name]


class Transaction(Snapshot):
    """Pending changes on top of a snapshot. A transaction reads its own writes; others see them after `commit`.

    Every write returns the written rows, read back from their files. Different tables may be
    written from different threads.
    """

    def replace(
        self, name: str, rows: DataFrame, layout: TableLayout = UNORDERED
    ) -> DataFrame:
        """Overwrite the table with `rows`."""
        return self._write(name, rows, layout, kept=[])

    def adopt(
        self, name: str, rows: DataFrame, layout: TableLayout = UNORDERED
    ) -> DataFrame:
        """Overwrite the table with `rows` without a shuffle, deferring clustering to `Warehouse.compact`."""
        return self._write(name, rows, layout, kept=[], shuffle=False)

    def append(
        self, name: str, rows: DataFrame, layout: TableLayout = UNORDERED
    ) -> DataFrame:
        """Append `rows` without rewriting existing files, creating the table if needed."""
        return self.replace_parts(name, rows, layout, parts=())

    def replace_parts(
        self, name: str, rows: DataFrame, layout: TableLayout, parts: PartitionValues
    ) -> DataFrame:
        """Overwrite the partitions in `parts` with `rows`, keeping the table's other files."""
        if name not in self:
            return self.replace(name, rows, layout)
        metadata = self.tables[name]
        expected_schema = self.schema(name).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"table {name!r} has other columns than the new rows: {expected_schema}"
            )
        if layout.filing != metadata.layout.filing:
            raise ValueError(f"table {name!r} is filed differently: {metadata.layout}")
        return self._write(
            name,
            rows,
            layout,
            kept=sorted(set(metadata.folders) - set(metadata.folders_holding(parts))),
        )

    def replace_all(
        self, tables: Tables, layouts: Mapping[str, TableLayout] | None = None
    ) -> Tables:
        """Overwrite multiple tables concurrently."""
        return self._write_all(self.replace, tables, layouts or {})

    def append_all(
        self, tables: Tables, layouts: Mapping[str, TableLayout] | None = None
    ) -> Tables:
        """Append to multiple tables concurrently."""
        return self._write_all(self.append, tables, layouts or {})

    def narrow(self, name: str, columns: Collection[str]) -> None:
        """Restrict the table's schema to `columns`. Dropped columns remain in the data files."""
        table = self._table(name)
        schema = self.schema(name)
        projected_schema = StructType([schema[column] for column in columns])
        self.tables[name] = TableMetadata(
            projected_schema.jsonValue(), table.layout, table.folders
        )

    def drop(self, *names: str) -> None:
        """Drop the given tables if they exist. Their files remain available to earlier commits."""
        for name in names:
            self.tables.pop(name, None)

    def commit(self, notes: Mapping[str, Any] | None = None) -> None:
        """Atomically publish all changes and `notes`. Fails if another job has committed since this snapshot."""
        self.notes.update(notes or {})
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "notes": self.notes,
        }
        SharedPath(
            self.spark, f"{self.root}/_commits/{self.version + 1:010d}.json"
        ).claim(json.dumps(manifest))
        self.version += 1

    def _write_all(
        self,
        write_fn: Callable[..., DataFrame],
        tables: Tables,
        layouts: Mapping[str, TableLayout],
    ) -> Tables:
        writes = (
            partial(write_fn, name, df, layouts.get(name, UNORDERED))
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        kept: list[str],
        shuffle: bool = True,
    ) -> DataFrame:
        table_dir = f"{self.root}/{name}"
        write_dir = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        layout.write(rows, f"{table_dir}/{write_dir}", shuffle)
        new_dirs = [write_dir]
        if layout.filing:
            children = SharedPath(self.spark, f"{table_dir}/{write_dir}").child_names()
            new_dirs = [
                f"{write_dir}/{child}"
                for child in children
                if child.startswith(f"{_PARTITION_COLUMN}=")
            ]
        self.tables[name] = TableMetadata(
            rows.schema.jsonValue(), layout, kept + new_dirs
        )
        return self.spark.read.schema(rows.schema).parquet(
            *(f"{table_dir}/{path}" for path in new_dirs)
        )


class Warehouse:
    """A directory of published tables. If `root` is omitted, uses a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or scratch_path(spark, "warehouse")).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root, *self._latest())

    def draft(self) -> Transaction:
        return Transaction(self.spark, self.root, *self._latest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(
        self, name: str, rows: DataFrame, layout: TableLayout = UNORDERED
    ) -> DataFrame:
        """Overwrite one table, commit, and return the table as written."""
        txn = self.draft()
        written_df = txn.replace(name, rows, layout)
        txn.commit()
        return written_df

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends, preserving the table's rows and layout."""
        txn = self.draft()
        df = txn.read(name)
        layout = txn.tables[name].layout
        txn.replace(name, df, layout if layout.filing or layout.cluster_by else COMPACT)
        txn.commit()

    def unused_folders(self) -> list[str]:
        """List the write directories that the latest commit does not reference.

        Older snapshots or running jobs may still use them.
        """
        root = SharedPath(self.spark, self.root)
        tables = self.snapshot().tables
        referenced = {
            (name, path.partition("/")[0])
            for name, table in tables.items()
            for path in table.folders
        }
        return [
            f"{self.root}/{name}/{dir_name}"
            for name in root.child_names()
            for dir_name in (root / name).child_names()
            if dir_name.startswith(_WRITE_PREFIX) and (name, dir_name) not in referenced
        ]

    def _latest(self) -> tuple[int, dict[str, TableMetadata], dict[str, Any]]:
        commits_dir = SharedPath(self.spark, f"{self.root}/_commits")
        if not (latest_file := commits_dir.last_child("[0-9]*.json")):
            return 0, {}, {}
        manifest = json.loads((commits_dir / latest_file).read_text())
        tables = {
            name: TableMetadata(
                table["schema"], TableLayout(**table["layout"]), table["folders"]
            )
            for name, table in manifest["tables"].items()
        }
        return int(latest_file.removesuffix(".json")), tables, manifest["notes"]
