"""Utilities for small files on Spark's configured file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._locate(folder)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def exists(self, location: str) -> bool:
        """Return whether the file or folder exists."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def size(self, folder: str) -> int:
        """Return the total size of a folder in bytes."""
        fs, path = self._locate(folder)
        return fs.getContentSummary(path).getLength()

    def read_text(self, file: str) -> str:
        """Read a file as UTF-8 text."""
        fs, path = self._locate(file)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it on exit."""
        folder = f"{parent.rstrip('/')}/temporary-{uuid4().hex}"
        fs, path = self._locate(folder)
        fs.mkdirs(path)
        try:
            yield folder
        finally:
            fs.delete(path, True)

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a path."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toUri().toString()

    def create_once(self, file: str, content: str | bytes) -> bool:
        """Create a file atomically via rename. If it exists, leave it as is and return False."""
        fs, path = self._locate(file)
        temp_path = self._path(f"{file}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        # HDFS rejects a rename onto an existing file; other file systems need an existence check.
        return not fs.exists(path) and fs.rename(temp_path, path)
