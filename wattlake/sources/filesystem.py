"""A minimal wrapper around the Hadoop FileSystem API, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return Folder(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"Cannot create {self.path}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._location, self._hadoop("GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each directory entry, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._files.listStatus(self._location)
        }

    def matching(self, pattern: str) -> list[Folder]:
        """Return the paths under this directory that match a glob pattern, such as ``day=*/part-*``."""
        first_segment, _, subpattern = pattern.partition("/")
        entries = [self / name for name in self.names(first_segment)]
        return (
            [match for entry in entries for match in entry.matching(subpattern)]
            if subpattern
            else entries
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.create((self / name)._location).close()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if self._files.exists(target._location) or not self._files.rename(
            self._location, target._location
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted on application exit if not discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def outlive_application(self) -> None:
        """Cancel delete-on-exit so that the directory persists after the application ends."""
        self._files.cancelDeleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
