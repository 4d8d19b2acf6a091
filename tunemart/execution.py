"""Helpers for materializing intermediate results and running Spark actions concurrently.

Reused data is either written to the shared directory set by ``spark.checkpoint.dir`` or cached with its
lineage intact. Both approaches tolerate executor loss.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tunemart.sources.folders import SharedPath

Result = TypeVar("Result")

# Dictionary encoding and _SUCCESS markers are not worth the overhead for tables read only once or twice.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folders: dict[str, str] = {}
_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunemart-"))
    return sc.getCheckpointDir()


def _work_folder(spark: SparkSession) -> str:
    folder = shared_folder(spark)
    if folder not in _work_folders:
        _work_folders[folder] = str(
            SharedPath(spark, folder).child_until_exit("tunemart-work")
        )
    return _work_folders[folder]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_work_folder(spark)}/{label}-{uuid.uuid4().hex}"


def write_scratch(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back."""
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate `rows` once into a scratch table and read it back.

    This truncates the lineage and freezes nondeterministic values. Unlike a checkpoint, the table has accurate
    size statistics for join planning and supports column pruning. It is deleted when the innermost
    `scratch_block` exits, or at application exit if there is none.
    """
    return _materialize_in_scope(
        _active_scratch_scope.get() or ExitStack(), rows, "rows"
    )


def _materialize_in_scope(end: ExitStack, rows: DataFrame, label: str) -> DataFrame:
    folder = SharedPath(rows.sparkSession, _work_folder(rows.sparkSession)).child_until(
        end, label
    )
    return write_scratch(rows, str(folder))


@contextmanager
def scratch_block() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, even on failure."""
    with ExitStack() as stack:
        stack.callback(_active_scratch_scope.reset, _active_scratch_scope.set(stack))
        yield


@contextmanager
def staging_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` to a staging table that is deleted on exit, even on failure."""
    with ExitStack() as stack:
        yield _materialize_in_scope(stack, rows, "staging")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query in the session.

    Otherwise, shuffle files accumulate until garbage collection triggers their removal.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` repeatedly until it returns None, materializing each state. Return the final state.

    The previous state and any tables its step materialized are deleted as soon as the next state is written.
    """
    with ExitStack() as state_scope:
        state = _materialize_in_scope(state_scope, state, "state")
        while True:
            with scratch_block():
                if (next_state := step(state)) is None:
                    break
                with state_scope.pop_all():
                    state = _materialize_in_scope(state_scope, next_state, "state")
        (_active_scratch_scope.get() or ExitStack()).push(state_scope.pop_all())
    return state


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute metrics from the written table, so task retries cannot double-count."""
    table = materialize(rows)
    return (
        table,
        table.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` inside the block and unpersist on exit, even on failure."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without it being installed there."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit has already distributed.
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = SharedPath(spark, f"{scratch_path(spark, package_dir.name)}.zip")
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
