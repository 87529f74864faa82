"""Path utilities for lightweight metadata operations on any file system Spark is configured to use."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified Hadoop path. ``str()`` returns the URI to pass to readers and writers."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        if isinstance(path, SharedPath):
            self._fs = path._fs
            self._anchor = path._anchor
            self._below = path._below
            self._uri = path._uri
        else:
            unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
            self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
            self._anchor = self._fs.makeQualified(unqualified)
            self._below = ""
            self._uri = self._anchor.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self.spark, self)
        child._below, child._uri = (
            f"{self._below}/{name}",
            f"{self._uri.rstrip('/')}/{name}",
        )
        return child

    @cached_property
    def _path(self):
        """The Hadoop ``Path``. Built lazily, since it needs a JVM call and most paths are only used as strings."""
        return self._anchor.suffix(self._below) if self._below else self._anchor

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def scheme(self) -> str:
        return self._uri.partition(":")[0]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of a file, or of a mounted directory's entry list; otherwise 0."""
        return self._fs.getFileStatus(self._path).getLen() if self.exists() else 0

    def total_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths in one JVM call; one call per path would take seconds for thousands of entries.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined_paths = (
            getattr(jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def count_data_files(self) -> int:
        """Count the Parquet files in this directory and its first-level ``name=value`` partitions."""
        return len(
            self._fs.globStatus(self._path.suffix("/{*.parquet,*=*/*.parquet}")) or ()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: SharedPath) -> bool:
        """Rename this path like ``mv``: if ``target`` is an existing directory, move the path into it."""
        return self._fs.rename(self._path, target._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a staging path in this directory, hidden from Spark's readers, to write to and then rename.

        Anything left at that path on exit is uncommitted and is deleted.
        """
        staging_path = self / f"_staged-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._fs.delete(staging_path._path, True)

    def create_once(self, name: str, write: Callable[[SharedPath], None]) -> SharedPath:
        """Return the child path ``name``, creating it atomically with ``write`` if it does not exist."""
        target = self / name
        if not target.exists():
            with self.staging() as staging_path:
                write(staging_path)
                if not target.exists() and not staging_path.rename(target):
                    raise OSError(f"could not create {target}")
        return target

    def remember(self, name: str, text: str) -> str:
        """Write ``text`` to the child file ``name`` if it does not exist, and return the file's contents."""
        return self.create_once(
            name, lambda staging_path: staging_path.write_text(text)
        ).read_text()

    def temporary_folder(self, prefix: str) -> SharedPath:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


Location = str | os.PathLike | SharedPath
