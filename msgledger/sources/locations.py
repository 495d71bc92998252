"""Folder listing and small metadata file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def names(self, prefix: str) -> list[str]:
        """Return sorted child names starting with ``prefix``; empty if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.isDirectory(path):
            return []
        # Fetch a single "{path,path}" string, as one JVM call per name is slow for large folders.
        apache = self.spark._jvm.org.apache
        statuses = file_system.listStatus(
            path, apache.hadoop.fs.GlobFilter(f"{prefix}*")
        )
        children = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(children)
        parent = f"{file_system.makeQualified(path).toString()}/"
        return sorted(name[:-1] for name in listing.split(parent)[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        return self.read().decode()

    def read(self) -> bytes:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fails if the path exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        target.require_absent()
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and delete it on application exit."""
        self.require_absent()
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create this folder, which must not exist, and delete it when the context exits."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            file_system, path = self._resolve()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
