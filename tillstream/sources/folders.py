"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Location = str | os.PathLike[str]


class Folder:
    """A folder on any file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.path = os.fspath(location).rstrip("/")

    def __fspath__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string, "{<path>,<path>}", to avoid one Py4J call per element.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return (
            sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])
            if listing
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Folder) -> None:
        """Move to ``target`` with a single rename. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Fails if the file already exists."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A folder created with a unique random name and deleted when the application exits.

    This library never deletes from any other kind of folder.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._hadoop_path)

    def discard(self, name: str | None = None) -> None:
        """Immediately delete the named entry, or the whole folder if no name is given."""
        self._files.delete((self / name if name else self)._hadoop_path, True)
        if name is None:
            self._files.cancelDeleteOnExit(self._hadoop_path)
