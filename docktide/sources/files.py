"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified_ms: int


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def details(self, pattern: str) -> list[FileInfo]:
        """Return metadata for the files that match a glob pattern."""
        files = (status for status in self._matches(pattern) if status.isFile())
        return [
            FileInfo(
                file.getPath().toString(), file.getLen(), file.getModificationTime()
            )
            for file in files
        ]

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it exists, so only one concurrent caller succeeds."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_uri = self._system.resolvePath(temp_path).toUri()
            if temp_uri.getScheme() != "file":
                return not self._system.exists(target_path) and self._system.rename(
                    temp_path, target_path
                )
            # A POSIX rename silently overwrites an existing target, whereas creating a hard link fails.
            os.link(
                temp_uri.getPath(),
                os.path.join(
                    os.path.dirname(temp_uri.getPath()), target_path.getName()
                ),
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def touch(self, path: str) -> None:
        """Set a file's modification time to now."""
        self._system.setTimes(self._path(path), int(time.time() * 1000), -1)

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or directory. Only use this on paths the caller created during this run."""
        self._system.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``, which may span several file systems."""
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (hadoop_path(java_uri(file)) for file in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
