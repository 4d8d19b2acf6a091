"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
import uuid
from contextlib import ExitStack

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On these file systems, renaming a file is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = (
    "hdfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
)


class SharedPath:
    """A file or directory on shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching the glob `pattern`.

        Returns None if nothing matches or the directory does not exist.
        """
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)
        sorted_matches = self._fs.globStatus(
            SharedPath(self._spark, f"{escaped_path}/{pattern}")._path
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_until_exit(self, prefix: str) -> SharedPath:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        child._fs.deleteOnExit(child._path)
        return child

    def child_until(self, exit_stack: ExitStack, prefix: str) -> SharedPath:
        """Return a unique subdirectory path for the caller to create. It is deleted when `exit_stack` closes."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        exit_stack.callback(child._fs.delete, child._path, True)
        return child

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, failing if it already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, text: str) -> None:
        """Atomically create this file if it does not exist. Exactly one concurrent writer succeeds."""
        temp_file = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.pending")
        temp_file.create(text.encode())
        try:
            if not temp_file._take_name(self):
                raise FileExistsError(f"{self} exists already")
        finally:
            self._fs.delete(temp_file._path, False)

    def _take_name(self, sibling: SharedPath) -> bool:
        source_uri = self._fs.resolvePath(self._path).toUri()
        if source_uri.getScheme() in _EXCLUSIVE_RENAME_SCHEMES:
            return self._fs.rename(self._path, sibling._path)
        if source_uri.getScheme() != "file":
            raise OSError(
                f"cannot claim {sibling}: on this file system, a rival could overwrite it"
            )
        # A POSIX rename overwrites its target, whereas creating a hard link fails if the target exists.
        source = getattr(self._spark._jvm, "java.io.File")(
            source_uri.getPath()
        ).toPath()
        link = source.resolveSibling(sibling._path.getName())
        try:
            getattr(self._spark._jvm, "java.nio.file.Files").createLink(link, source)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            return False
        return True
