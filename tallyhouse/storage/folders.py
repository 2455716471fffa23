"""Folder operations on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import SparkSession

_MAX_CONCURRENT_REQUESTS = 16


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return _hadoop_path_class(self.spark._jvm)(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._file_system.isDirectory(self._location)

    def has(self, name: str) -> bool:
        return self._file_system.exists((self / name)._location)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not _is_hidden(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def sizes(self, names: Sequence[str]) -> dict[str, int]:
        """Return each named entry's size, using concurrent requests to hide storage latency."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return dict(
                zip(
                    names,
                    pool.map(lambda name: (self / name).size(), names),
                    strict=True,
                )
            )

    def has_file_over(self, max_bytes: int) -> bool:
        """Return whether any file at or below this path is larger than ``max_bytes``."""
        pending = [self._location] if self._file_system.exists(self._location) else []
        while pending:
            for entry in self._file_system.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                elif entry.getLen() > max_bytes:
                    return True
        return False

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = (self / f".{name}.{uuid.uuid4().hex}")._location
        target_path = (self / name)._location
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError((self / name).path)

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(child._location)
        return child


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@cache
def _hadoop_path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
