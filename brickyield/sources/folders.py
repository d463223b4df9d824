"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for folder operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file in the folder."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str) -> OwnedFolder:
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        return OwnedFolder(self.spark, posixpath.join(self.path, name))


class OwnedFolder(Folder):
    """A folder created by the current run. A run may delete only the folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._location)
