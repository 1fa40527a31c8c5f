"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on local or shared storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            self._relative_paths(self._files.listStatus(self._path))
            if self.exists()
            else []
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under the directory that match a glob pattern."""
        return self._relative_paths(self._files.globStatus((self / pattern)._path))

    def data_bytes(self) -> int:
        """Return the directory's size in bytes, excluding top-level files whose names start with ``_`` or ``.``."""
        if not self.exists():
            return 0
        hidden = self._files.globStatus((self / "[_.]*")._path) or ()
        return self._files.getContentSummary(self._path).getLength() - sum(
            status.getLen() for status in hidden
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file. If concurrent writers race for the same path, exactly one succeeds.

        Raises:
            FileExistsError: The file already exists.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if not temp_file._link_as(self):
                temp_file.move_to(self)
        finally:
            self._files.delete(temp_file._path, False)

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"could not create {target.path}")

    def _link_as(self, target: Location) -> bool:
        """Try to hard-link a local file, because a local rename would overwrite a concurrent writer's file."""
        if not self.qualified().startswith("file:"):
            return False
        try:
            os.link(self._local_path(), target._local_path())
        except OSError:
            return False
        return True

    def _local_path(self) -> str:
        return self._files.makeQualified(self._path).toUri().getPath()

    def _relative_paths(self, statuses: JavaObject | None) -> list[str]:
        paths = (
            self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
            if statuses
            else None
        )
        if not paths:
            return []
        # Fetch all paths as one string, "{path,path}", because each JVM call takes up to a millisecond.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{self.qualified()}/"
        parsed = [entry[:-1] for entry in listing.split(prefix)[1:]]
        return (
            parsed
            if len(parsed) == len(paths)
            else [path.toString().removeprefix(prefix) for path in paths]
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location) -> None:
        self._location = parent / f"hireledger-{uuid.uuid4().hex}"
        self.path = self._location.path
        self._location._files.mkdirs(self._location._path)
        self._location._files.deleteOnExit(self._location._path)

    def remove(self) -> None:
        self._location._files.cancelDeleteOnExit(self._location._path)
        self._location._files.delete(self._location._path, True)
