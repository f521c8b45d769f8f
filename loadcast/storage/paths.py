"""Lightweight metadata operations on any file system that Spark can access.

PySpark has no API for these, so they call the Hadoop FileSystem API in the JVM.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike) -> None:
        self.spark = spark
        self._location = os.fspath(location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: SharedPath) -> None:
        """Rename to `target`, which must not exist yet.

        This is atomic on HDFS. Elsewhere the existence check and the rename are separate steps, so
        concurrent runs may both succeed. Flat object stores move a directory by copying its files.
        """
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot move {self} to {target}; is another run writing there?"
            )

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[SharedPath]:
        """Create a randomly named subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._path, True)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._configuration)

    @cached_property
    def _configuration(self):
        return self.spark._jsc.hadoopConfiguration()
