"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location` (HDFS, object store or local disk)."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        return self.read(path).decode("utf-8")

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        self.create(folder, name, text.encode("utf-8"))

    def create(self, folder: str, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path(f"{folder}/.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        path = f"{folder}/{name}"
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary folder in `parent` that is deleted when the application exits."""
        temp_folder = self._make_new_folder(parent, prefix)
        self._system.deleteOnExit(self._path(temp_folder))
        return temp_folder

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary folder in `parent` that is deleted when the context exits."""
        temp_folder = self._make_new_folder(parent, prefix)
        try:
            yield temp_folder
        finally:
            self._system.delete(self._path(temp_folder), True)

    def _path(self, path: str) -> JavaObject:
        return self._path_class(str(path))

    def _make_new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        return folder
