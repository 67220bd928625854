"""Path utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Included in file names to identify what this process writes to a warehouse.
RUN_ID = uuid4().hex[:16]


class Location:
    """A file or folder accessed through a Spark session's Hadoop file system."""

    def __init__(
        self, file_system: JavaObject, path: JavaObject, path_class: JavaClass
    ) -> None:
        self._file_system = file_system
        self._path = path
        self._path_class = path_class

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a path or URI."""
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = path_class(uri)
        return cls(
            path.getFileSystem(spark._jsc.hadoopConfiguration()), path, path_class
        )

    def __truediv__(self, name: str) -> Location:
        return Location(
            self._file_system, self._path_class(self._path, name), self._path_class
        )

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is portable across processes and machines."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def literal(self) -> str:
        """The path with glob characters escaped so that Spark readers treat it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(self))

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._file_system.isDirectory(self._path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of this file, or of each file in this folder, keyed by name."""
        entries = self._file_system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def discard_own_files(self) -> bool:
        """Recursively delete files with ``RUN_ID`` in their name. Return True if no files remain."""
        all_deleted = True
        for name in self.names():
            entry = self / name
            if entry.is_folder():
                all_deleted &= entry.discard_own_files()
            else:
                all_deleted &= RUN_ID in name and self._file_system.delete(
                    entry._path, False
                )
        if all_deleted and RUN_ID in self.name:
            self._file_system.delete(self._path, True)
        return all_deleted

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._file_system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"cannot move {self}: {target} exists")
        parent = target._path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def without_checksum(self) -> Location:
        """Return a location for this file that bypasses Hadoop's local checksum sidecar file.

        Use this for files that may be edited by hand, or Spark would treat the edit as corruption.
        """
        is_local = self._file_system.getScheme() == "file"
        file_system = (
            self._file_system.getRawFileSystem() if is_local else self._file_system
        )
        return Location(file_system, self._path, self._path_class)

    def new_work_folder(self, prefix: str) -> WorkFolder:
        """Create a uniquely named subfolder, which Spark deletes on exit unless it was moved."""
        path = self._path_class(self._path, f"{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)
        return WorkFolder(self._file_system, path, self._path_class)


class WorkFolder(Location):
    """A temporary folder that this process owns and can safely delete recursively."""

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
