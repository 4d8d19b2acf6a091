"""Read and write custom-format files on shared storage from Spark tasks."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tunemart.sources.files import to_arrow_uri
from tunemart.sources.folders import SharedPath


def create_output_folder(spark: SparkSession, path: str, *subfolders: str) -> None:
    """Create the `subfolders` of a new output folder. Raise `FileExistsError` if `path` is not empty."""
    root = SharedPath(spark, path)
    if root.exists() and root.child_names():
        raise FileExistsError(f"{path} is not empty")
    for name in subfolders:
        (root / name).make_folder()


class TaskFolder:
    """A serializable handle to a folder on shared storage, for use in Spark tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._address = to_arrow_uri(spark, path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        filesystem, base_path = fs.FileSystem.from_uri(self._address)
        return filesystem.open_input_file(f"{base_path}/{name}")

    def create(self, stem: str, suffix: str) -> AtomicFile:
        return AtomicFile(*fs.FileSystem.from_uri(self._address), stem, suffix)


class AtomicFile(AbstractContextManager):
    """A file that is written to a temporary path and renamed to `name` only if the ``with`` block succeeds.

    The name includes a content hash. A task that runs twice therefore leaves one file if it wrote the same bytes,
    and otherwise cannot overwrite the file whose offsets its other attempt has reported.
    """

    def __init__(
        self, filesystem: fs.FileSystem, folder: str, stem: str, suffix: str
    ) -> None:
        self._filesystem = filesystem
        self._folder = folder
        self._stem = stem
        self._suffix = suffix
        self._pending = f"{folder}/.{stem}.{uuid.uuid4().hex}.pending"
        self._stream = filesystem.open_output_stream(
            self._pending, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    @property
    def name(self) -> str:
        return f"{self._stem}-{self._digest.hexdigest()[:16]}{self._suffix}"

    def append(self, data: bytes) -> tuple[int, int]:
        """Write `data`, and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type:
            self._filesystem.delete_file(self._pending)
        else:
            self._filesystem.move(self._pending, f"{self._folder}/{self.name}")
