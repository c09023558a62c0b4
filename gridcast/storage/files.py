"""Directory listing, small-file I/O and renames on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return options for a streaming file source that reads directories recursively."""
    return {
        "recursiveFileLookup": True,
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    }


def find_all(spark: SparkSession, paths: Iterable[str]) -> dict[str, str | None]:
    """Resolve each path like ``Files.find``.

    For paths with a simple basename, the parent's file system and qualified path are cached.
    """
    parent_cache: dict[str, tuple[Files, str | None]] = {}

    def resolve_path(path: str) -> str | None:
        if not (match := re.fullmatch(r"(.*[^/:])/([\w-]+)", path)):
            return Files(spark, path).find(path)
        parent, name = match.groups()
        if parent not in parent_cache:
            fs = Files(spark, parent)
            parent_cache[parent] = fs, fs.find(parent)
        fs, qualified_parent = parent_cache[parent]
        return (
            f"{qualified_parent.rstrip('/')}/{name}"
            if qualified_parent and fs.exists(path)
            else None
        )

    return {path: resolve_path(path) for path in paths}


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def find(self, path: str) -> str | None:
        """Return the fully qualified path, independent of the working directory, or None if it doesn't exist."""
        return (
            self._system.makeQualified(self._path(path)).toString()
            if self.exists(path)
            else None
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a folder. Raises ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        # Detect a race: if the target was created after the check above, Hadoop moves the source inside it.
        if self.exists(f"{target}/{source.rpartition('/')[2]}"):
            raise FileExistsError(target)
