"""Generic staging of raw text, configured by a table name, a schema and a transformer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tunemart.execution import run_concurrently, shuffle_partitions, staging_table
from tunemart.functions.cleaning import INTEGER, SCIENTIFIC_PATTERN, parse_number
from tunemart.functions.text import is_json_file
from tunemart.model import SOURCE_COLUMNS
from tunemart.operators.numbering import (
    make_ids_consecutive,
    number_rows,
    extract_partition_id,
)
from tunemart.sources.warehouse import COMPACT, Warehouse

# Database type names that Spark lacks or interprets differently (e.g. a bare DECIMAL has scale 0).
TYPE_ALIASES = {
    **dict.fromkeys(["text", "varchar"], "string"),
    **dict.fromkeys(["decimal", "dec", "numeric"], "decimal(38,18)"),
    **dict.fromkeys(["float", "double precision"], "double"),
    "timestamp": "timestamp_ntz",
}
ARRIVAL_ID = "id"
ROWS_PER_BATCH = 10_000

Columns = Sequence[str] | Mapping[str, str | DataType]
Transformer = Callable[[DataFrame], DataFrame]


def build_schema(columns: Columns) -> StructType:
    """Build a schema from a mapping of column names to types, or an all-string schema from a list of names."""
    if isinstance(columns, (list, tuple)):
        columns = dict.fromkeys(columns, StringType())
    if not isinstance(columns, Mapping) or not all(
        isinstance(name, str) for name in columns
    ):
        raise TypeError(
            "declare columns as a list of names or as a mapping of names to types"
        )
    return StructType(
        [
            StructField(name, _parse_data_type(declared_type))
            for name, declared_type in columns.items()
        ]
    )


def _parse_data_type(declared_type: str | DataType) -> DataType:
    if isinstance(declared_type, DataType):
        return declared_type
    if not isinstance(declared_type, str):
        raise TypeError(f"{declared_type!r} is not a column type")
    return DataType.fromDDL(
        TYPE_ALIASES.get(declared_type.strip().lower(), declared_type)
    )


def lines_to_raw_input(lines: DataFrame) -> DataFrame:
    """Convert rows of ``file_path``, ``line_no`` and ``line`` to the stager input schema."""
    return lines.select(*SOURCE_COLUMNS, F.col("line").alias("raw_text"))


def files_to_raw_input(files: DataFrame) -> DataFrame:
    """Convert rows of ``file_path`` and ``body`` to the stager input schema, with ``line_no`` set to 1."""
    return files.select(
        "file_path",
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("body").alias("raw_text"),
    )


def json_files_to_raw_input(files: DataFrame) -> DataFrame:
    """Apply `files_to_raw_input` to JSON files only."""
    return files_to_raw_input(files.where(is_json_file(F.col("file_path"))))


@dataclass(frozen=True)
class StagingResult:
    """The accepted and rejected rows produced by a stager.

    accepted: ``file_path``, ``line_no`` and the declared columns.
    rejected: ``file_path``, ``line_no``, ``reason`` and ``raw_text`` (unchanged unless it is invalid UTF-8).
    """

    accepted: DataFrame
    rejected: DataFrame
    quarantine_name: str

    @property
    def quarantine(self) -> dict[str, DataFrame]:
        return {self.quarantine_name: self.rejected}


class Stager:
    """Loads raw text into a typed table and quarantines invalid rows.

    The transformer receives rows of ``file_path``, ``line_no`` and ``raw_text`` and returns zero or more rows
    for each. Its output must include the three input columns and the declared columns, and may include a
    ``reason`` column, where a non-null value rejects the row. The stager casts the declared columns to their
    types and rejects rows that fail a cast or contain invalid UTF-8.
    """

    def __init__(
        self, table_name: str, columns: Columns, transformer: Transformer
    ) -> None:
        self.table_name = table_name
        self.schema = build_schema(columns)
        self.transformer = transformer

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def quarantine_name(self) -> str:
        return f"{self.table_name}_quarantine"

    def stage(self, raw: DataFrame) -> StagingResult:
        """Stage the input lazily. Every action on the result parses the input again."""
        return self._split(self._screen(raw))

    @contextmanager
    def scope(
        self, raw: DataFrame, view: str | None = None, numbered: bool = False
    ) -> Iterator[StagingResult]:
        """Materialize the staged rows for the duration of the context, optionally as a temporary `view`.

        If `numbered`, a leading ``id`` column numbers the accepted rows from 1 in arrival order: by file, by
        line, then by transformer output order. The staged rows and the view are dropped on exit, even if
        the block raises.
        """
        with staging_table(
            self._screen_in_order(raw) if numbered else self._screen(raw)
        ) as validated_df:
            staged = self._split(validated_df)
            if numbered:
                accepted_df = validated_df.where(F.col("reason").isNull()).select(
                    ARRIVAL_ID, *staged.accepted.columns
                )
                staged = replace(staged, accepted=_assign_arrival_ids(accepted_df))
            if view:
                staged.accepted.createTempView(view)
            try:
                yield staged
            finally:
                if view:
                    raw.sparkSession.catalog.dropTempView(view)

    def load(
        self, raw: DataFrame, warehouse: Warehouse, numbered: bool = False
    ) -> DataFrame:
        """Overwrite the staging and quarantine tables and return the staging table. See `scope` for `numbered`."""
        draft = warehouse.draft()
        with self.scope(raw, numbered=numbered) as staged:
            table, _ = run_concurrently(
                warehouse.spark,
                lambda: draft.replace(self.table_name, staged.accepted),
                lambda: draft.replace(self.quarantine_name, staged.rejected, COMPACT),
            )
        draft.commit()
        return table

    def _screen_in_order(self, raw: DataFrame) -> DataFrame:
        """Range-partition and validate the input, then assign increasing IDs per partition, rejected rows last."""
        partitioned_df = raw.repartitionByRange(
            shuffle_partitions(raw.sparkSession), *SOURCE_COLUMNS
        )
        validated_df = self._screen(partitioned_df).withColumn(
            ARRIVAL_ID, F.monotonically_increasing_id()
        )
        sorted_df = validated_df.sortWithinPartitions(
            F.col("reason").isNotNull(), *SOURCE_COLUMNS, ARRIVAL_ID
        )
        return sorted_df.withColumn(ARRIVAL_ID, F.monotonically_increasing_id())

    def _screen(self, raw: DataFrame) -> DataFrame:
        parsed_df = self.transformer(raw)
        reasons = [
            F.when(~F.is_valid_utf8("raw_text"), "malformed"),
            *{"reason"}.intersection(parsed_df.columns),
        ]
        values = []
        for field in self.schema:
            value = F.col(field.name)
            source_type = parsed_df.schema[field.name].dataType
            if source_type != field.dataType:
                converted = _cast_value(value, source_type, field.dataType)
                reason = (
                    "bad_number"
                    if isinstance(field.dataType, NumericType)
                    else "bad_value"
                )
                reasons.append(F.when(value.isNotNull() & converted.isNull(), reason))
                value = converted
            values.append(value.alias(field.name))
        typed_df = parsed_df.select(
            *SOURCE_COLUMNS, *values, F.coalesce(*reasons).alias("reason"), "raw_text"
        )
        return typed_df.withColumn(
            "raw_text",
            F.when(F.col("reason").isNotNull(), F.make_valid_utf8("raw_text")),
        )

    def _split(self, validated_df: DataFrame) -> StagingResult:
        return StagingResult(
            validated_df.where(F.col("reason").isNull()).select(
                *SOURCE_COLUMNS, *self.columns
            ),
            validated_df.where(F.col("reason").isNotNull()).select(
                *SOURCE_COLUMNS, "reason", "raw_text"
            ),
            self.quarantine_name,
        )


def _assign_arrival_ids(df: DataFrame) -> DataFrame:
    """Assign consecutive IDs from per-partition row positions, re-sorting only if a transformer shuffled the rows."""
    source_key = F.struct(*SOURCE_COLUMNS)
    partition_stats = sorted(
        df.groupBy(extract_partition_id(ARRIVAL_ID))
        .agg(F.count("*"), F.min(source_key), F.max(source_key))
        .collect()
    )
    if all(
        prev_max < next_min
        for (*_, prev_max), (*_, next_min, _) in pairwise(partition_stats)
    ):
        return make_ids_consecutive(
            df,
            ARRIVAL_ID,
            sizes={partition_id: size for partition_id, size, *_ in partition_stats},
        )
    return number_rows(
        df.withColumnRenamed(ARRIVAL_ID, "_place"),
        ARRIVAL_ID,
        [*SOURCE_COLUMNS, "_place"],
    ).drop("_place")


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return parse_number(
            value,
            INTEGER if isinstance(target_type, IntegralType) else SCIENTIFIC_PATTERN,
            target_type,
        )
    return value.try_cast(target_type)


def build_python_transformer(
    column_names: Sequence[str],
    parse_rows: Callable[[str, str], Iterable[Sequence[object]]],
) -> Transformer:
    """Build a transformer from a Python function that maps a file path and raw text to rows.

    Each row has one value per entry in `column_names`. Values are passed to the stager as strings for casting.
    If the function raises `ValueError` or `LookupError`, the whole input record is rejected with the
    exception's class name as the reason.
    """
    columns = [*SOURCE_COLUMNS, "raw_text", "reason", *column_names]
    types = {"line_no": "bigint", "raw_text": "binary"}
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in columns)

    def transform_text(path: str, line_no: int, raw: bytes | None) -> list[tuple]:
        try:
            rows = parse_rows(path, (raw or b"").decode())
            # Keep the raw text only for rejected rows, since it may be an entire file.
            return [
                (
                    path,
                    line_no,
                    None,
                    None,
                    *(None if value is None else str(value) for value in row),
                )
                for row in rows
            ]
        except (ValueError, LookupError) as error:
            return [
                (path, line_no, raw, type(error).__name__, *[None] * len(column_names))
            ]

    def transform_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        input_records = (
            record for batch in batches for record in batch.itertuples(index=False)
        )
        rows = (row for record in input_records for row in transform_text(*record))
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            yield pd.DataFrame(batch, columns=columns)

    def transform(raw: DataFrame) -> DataFrame:
        parsed_df = raw.select(
            *SOURCE_COLUMNS, F.col("raw_text").cast("binary")
        ).mapInPandas(transform_batches, schema)
        return parsed_df.withColumn("raw_text", F.col("raw_text").cast("string"))

    return transform
