"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        return sorted(path.getName() for path in paths)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a path. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def make_empty_folder(self, path: str) -> str:
        """Create a folder if needed and return its absolute path. Raise if it is not empty."""
        if self.names(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        return self.absolute(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit. Raise if it already exists."""
        folder = self._path(path)
        if self._fs.exists(folder):
            raise FileExistsError(path)
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)

    def remove_temporary_folder(self, path: str) -> None:
        """Immediately delete a folder created by ``make_temporary_folder``. Ignore other paths."""
        folder = self._path(path)
        if self._fs.cancelDeleteOnExit(folder):
            self._fs.delete(folder, True)
