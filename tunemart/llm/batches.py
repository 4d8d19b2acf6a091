"""Helpers for running NumPy and Arrow code over a text column in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import ship_package

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless it is already configured.

    A task holds several off-heap copies of its batch, and text data fills a batch to whatever limit is set.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the ``text`` column as an Arrow UDF. The other columns never leave the JVM.

    `func` receives whole texts (nulls as empty strings) in slices of about `slice_bytes`, and returns one value per text.
    """

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts, slice_bytes)]
        )

    prepare_workers(spark)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter that reads its result.
    return F.arrow_udf(map_batch, return_type).asNondeterministic()(sanitized_text())


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start index, slice)`` for consecutive slices of whole `texts`. Nulls become empty strings."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = min(int(np.searchsorted(bounds, bounds[start] + slice_bytes)), len(texts))
        yield start, texts[start:end]
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a large string or binary array, and the offsets of its values."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of a large string array."""
    return np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )


def unflatten_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the `sizes` of consecutive runs to their start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the `sizes` of consecutive runs."""
    bounds = sizes_to_bounds(sizes)
    run_ids = bounds_to_run_ids(bounds)
    return run_ids, np.arange(len(run_ids)) - bounds[run_ids]


def count_in_runs(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
