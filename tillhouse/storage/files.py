"""File and folder operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

_own_folders: set[str] = set()
"""Folders created by this process. Nothing outside them is ever deleted."""


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is an existing regular file."""
        return self._system.isFile(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `folder` that match a glob pattern."""
        matches = (
            self._system.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def claim(self, folder: str) -> str:
        """Register a folder as owned by this process and return its path. It must not exist yet."""
        if self.exists(folder):
            raise FileExistsError(folder)
        _own_folders.add(self.absolute(folder))
        return folder

    def discard(self, folder: str) -> bool:
        """Delete a folder if this process created it or its parent. Return True if deleted."""
        qualified_path = self.absolute(folder)
        if _own_folders.isdisjoint([qualified_path, qualified_path.rpartition("/")[0]]):
            return False
        _own_folders.discard(qualified_path)
        self._system.cancelDeleteOnExit(self._path(folder))
        return self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a folder. Raise FileExistsError rather than overwrite an existing target."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")
        if (qualified_source := self.absolute(source)) in _own_folders:
            _own_folders.remove(qualified_source)
            _own_folders.add(self.absolute(target))

    def remove_at_exit(self, owned_folder: str) -> None:
        """Mark a scratch folder created by this process for deletion on exit."""
        self._system.deleteOnExit(self._path(owned_folder))
