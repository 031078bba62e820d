"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods accept and return paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._resolve(""))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._resolve("")).toString().rstrip("/")

    def overlaps(self, other: Folder) -> bool:
        """Return True if the directories are the same or one is nested inside the other."""
        outer, inner = sorted((self.uri(), other.uri()), key=len)
        return f"{inner}/".startswith(f"{outer}/")

    def subfolders(self) -> list[str]:
        """List the names of the immediate subdirectories, in no particular order."""
        entries = self._files.listStatus(self._resolve("")) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of subdirectories named ``<prefix><number>``, ascending."""
        names = (name for name in self.subfolders() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def is_committed(self, subfolder: str) -> bool:
        """Return True if the subdirectory has a ``_SUCCESS`` marker from a completed write."""
        return self._files.exists(self._resolve(f"{subfolder}/_SUCCESS"))

    def size(self, subfolder: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(self._resolve(subfolder)).getLength()

    def publish_part_file(self, subfolder: str, target: str) -> None:
        """Rename the single part file that Spark wrote in ``subfolder`` to ``target``."""
        (part,) = self._files.globStatus(self._resolve(f"{subfolder}/part-*"))
        self._files.mkdirs(self._resolve(target).getParent())
        if not self._files.rename(part.getPath(), self._resolve(target)):
            # Most file systems reject a rename onto an existing file but allow overwriting it.
            self._rewrite(part.getPath(), self._resolve(target))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subdirectory, yield its name, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._resolve(name))
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    def _resolve(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def _rewrite(self, source: JavaObject, target: JavaObject) -> None:
        reader = self._files.open(source)
        try:
            writer = self._files.create(target, True)
            reader.transferTo(writer)
            writer.close()
        finally:
            reader.close()
