"""Read directory trees of raw files into the schemas that staging expects.

The song catalogue has one small file per song, far too many for Spark's driver-side file index. These trees
are listed and read on the executors using Arrow file systems. Log files are fewer and larger, so they use
Spark's text source, which splits large files across tasks. That source ignores paths with a component
starting with ``_`` or ``.``, so those logs are also read through Arrow.
"""

from __future__ import annotations

import codecs
import io
import os
import re
import sys
from collections.abc import Iterable, Iterator
from fnmatch import translate
from itertools import islice
from urllib.parse import unquote, urlparse

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart.execution import materialize, materialize_with_metrics, ship_package
from tunemart.functions.text import file_name, folder_name, is_json_file
from tunemart.operators.joins import union_all
from tunemart.sources.folders import SharedPath
from tunemart.sources.inputs import read_input

FILES_PER_BATCH = 256
ROWS_PER_BATCH = 10_000
SPLIT_BYTES = 128 * 2**20
READ_BYTES = 2**20
# Large enough to broadcast the line offsets of millions of splits, which avoids shuffling the raw text.
MAX_BROADCAST_BYTES = 200 * 2**20

# Extensions of files that Arrow decompresses automatically.
_COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")
# Matches paths that Spark's file sources ignore.
_IGNORED_PATH_PATTERN = (
    r"(^|/)(\.|_[^/=]*\z|_(?!(common_)?metadata)[^/=]*/|[^/]*\._COPYING_(/|\z))"
)


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``file_path`` and ``size_bytes`` of every file under `root`.

    Runs one job per level of the tree, distributing that level's directories across the executors.
    """
    root_uri = to_arrow_uri(spark, root)
    ship_package(spark)

    def list_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        dirs = (
            f"{base}/{directory}".rstrip("/")
            for batch in batches
            for directory in batch["file_path"]
        )
        entries = (
            (path[len(base) + 1 :], *info)
            for dir_path in dirs
            for path, *info in _entries(filesystem, dir_path)
        )
        return _iter_pandas_batches(entries, ["file_path", "size_bytes", "is_folder"])

    level_dfs = []
    dirs_df = spark.range(1).select(F.lit("").alias("file_path"))
    dir_count = 1
    while dir_count:
        num_partitions = min(dir_count, spark.sparkContext.defaultParallelism)
        entries_df = dirs_df.repartition(num_partitions).mapInPandas(
            list_directories, "file_path string, size_bytes bigint, is_folder boolean"
        )
        level_df, metrics = materialize_with_metrics(
            entries_df, folders=F.count_if("is_folder")
        )
        level_dfs.append(level_df)
        dirs_df = level_df.where("is_folder").select("file_path")
        dir_count = metrics["folders"]
    return union_all(level_dfs).where(~F.col("is_folder")).drop("is_folder")


def _entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, int, bool]]:
    """Yield ``(path, size, is_folder)`` for each entry. Locally mounted directories are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            files_and_dirs = (
                entry for entry in entries if entry.is_file() or entry.is_dir()
            )
            yield from (
                (entry.path, entry.stat().st_size, entry.is_dir())
                for entry in files_and_dirs
            )
        return
    for entry in filesystem.get_file_info(fs.FileSelector(directory)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield entry.path, entry.size or 0, entry.type == fs.FileType.Directory


def _iter_pandas_batches(
    rows: Iterable[tuple], columns: list[str]
) -> Iterator[pd.DataFrame]:
    row_iter = iter(rows)
    while batch := list(islice(row_iter, ROWS_PER_BATCH)):
        yield pd.DataFrame(batch, columns=columns)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read each JSON file under `root` as one row with its ``file_path`` and full ``body``.

    The raw bytes are preserved so that staging can reject files that are not valid UTF-8.
    """
    root_uri = to_arrow_uri(spark, root)

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root_uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(f"{base}/{path}") as stream:
                return stream.read()

        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                paths = batch["file_path"].iloc[start : start + FILES_PER_BATCH]
                yield pd.DataFrame({"file_path": paths, "body": paths.map(read_bytes)})

    paths_df = (
        list_files_recursive(spark, root)
        .where(is_json_file(F.col("file_path")))
        .select("file_path")
    )
    repartitioned_df = paths_df.repartition(spark.sparkContext.defaultParallelism)
    files_df = repartitioned_df.mapInPandas(read_files, "file_path string, body binary")
    return files_df.withColumn("body", F.col("body").cast("string"))


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert `root` to a URI that Arrow can open."""
    return re.sub("^s3[an]:", "s3:", SharedPath(spark, root).uri())


def scan_lines(
    spark: SparkSession, root: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read lines from the files under `root` whose names match `pattern`, as input for `add_line_numbers`.

    If `files_per_batch` is set, return a streaming DataFrame that picks up new files. Files reported by
    `list_ignored_files` are excluded.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.read
    )
    lines_df = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).text(
        str(root)
    )
    base = unquote(urlparse(SharedPath(spark, root).uri()).path)
    encoded_path = F.parse_url("_metadata.file_path", F.lit("PATH"))
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return lines_df.select(
        F.substr(path, F.lit(len(base) + 2)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def list_ignored_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the ``file_path`` of each file that matches `pattern` but `scan_lines` skips, excluding dotfiles."""
    path = F.col("file_path")
    name = file_name(F.col("file_path"))
    name_matches = name.rlike(f"^{translate(pattern)}") & ~name.startswith(".")
    return (
        list_files_recursive(spark, root)
        .where(name_matches & path.rlike(_IGNORED_PATH_PATTERN))
        .select(path)
    )


def scan_listed_lines(
    files_df: DataFrame, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each ``file_path`` under `root` like `scan_lines`, splitting large uncompressed files across tasks."""
    root_uri = to_arrow_uri(files_df.sparkSession, root)
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    ship_package(files_df.sparkSession)

    def split_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        paths = (path for batch in batches for path in batch["file_path"])
        splits = (
            (path, *bounds)
            for path in paths
            for bounds in _get_split_ranges(filesystem, f"{base}/{path}", split_bytes)
        )
        return _iter_pandas_batches(splits, ["file_path", "start", "end"])

    def read_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        lines = (
            (path, start, line)
            for batch in batches
            for path, start, end in batch.itertuples(index=False)
            for line in _read_split_lines(filesystem, f"{base}/{path}", start, end)
        )
        return _iter_pandas_batches(lines, ["file_path", "split_start", "line"])

    splits_df = files_df.repartition(num_partitions).mapInPandas(
        split_files, "file_path string, start bigint, end bigint"
    )
    lines_df = splits_df.repartition(num_partitions).mapInPandas(
        read_splits, "file_path string, split_start bigint, line binary"
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))


def _get_split_ranges(
    filesystem: fs.FileSystem, path: str, split_bytes: int
) -> Iterable[tuple[int, int]]:
    if path.endswith(_COMPRESSED_EXTENSIONS):
        return [(0, sys.maxsize)]
    return (
        (start, start + split_bytes)
        for start in range(0, filesystem.get_file_info(path).size, split_bytes)
    )


def _read_split_lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range ``(start, end]``. The first split also yields the first line."""
    source = (
        filesystem.open_input_file(path)
        if start
        else filesystem.open_input_stream(path)
    )
    if start:
        source.seek(start)
    # Latin-1 preserves every byte. Line terminators match Spark's: LF, CR or CRLF.
    with io.TextIOWrapper(
        io.BufferedReader(source, READ_BYTES), "latin-1", newline=""
    ) as stream:
        position = start + len(stream.readline()) if start else 0
        while position <= end and (line := stream.readline()):
            line_bytes = line.rstrip("\r\n").encode("latin-1")
            yield line_bytes if position else line_bytes.removeprefix(codecs.BOM_UTF8)
            position += len(line)


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the unmodified output of `scan_lines`.

    Lines are numbered within each split, then offset by the line counts of the file's earlier splits. The
    input is first materialized to a scratch table, because a second scan could produce different splits.
    """
    indexed_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    split_keys = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df, metrics = materialize_with_metrics(
        indexed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        ),
        bytes=F.sum(F.octet_length("file_path") + 16),
    )
    if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        offsets_df = F.broadcast(offsets_df)
    line_no = F.col("position") + F.col("shift")
    return indexed_df.join(offsets_df, split_keys).select(
        "file_path", line_no.alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Read the matching files under `root` as one row per line: ``file_path``, ``line_no`` and ``line``."""
    ignored_lines_df = scan_listed_lines(list_ignored_files(spark, root, pattern), root)
    return add_line_numbers(
        scan_lines(spark, root, pattern).unionByName(ignored_lines_df)
    )


def describe_json_files(files_df: DataFrame) -> DataFrame:
    """Filter a `list_files_recursive`-style listing to the JSON files to load, adding their folder and depth."""
    path = F.col("file_path")
    return files_df.where(is_json_file(path)).select(
        path,
        folder_name(path).alias("folder"),
        F.regexp_count(path, F.lit("/")).alias("depth"),
        "size_bytes",
    )


def list_json_files(spark: SparkSession, root: str) -> DataFrame:
    """List the JSON files that a load would read from the file system under `root`."""
    return describe_json_files(list_files_recursive(spark, root))


def scan_json_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the ``song_files`` input table that a load would read, regardless of their content."""
    files_df = read_input(spark, data_dir, "song_files")
    return describe_json_files(
        files_df.select(
            "file_path", F.octet_length("body").cast("bigint").alias("size_bytes")
        )
    )
