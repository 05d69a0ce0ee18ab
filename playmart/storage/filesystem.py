"""File operations that the DataFrame API lacks, for any file system Spark is configured to use."""

from __future__ import annotations

import re
import threading
import uuid
from itertools import islice

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. These are the only folders the library deletes.
_own_folders: set[str] = set()

# Some file systems let a rename overwrite an existing file, so serialize renames across this process's threads.
_rename_lock = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def matches(self, pattern: str, at_most: int | None = None) -> list[str]:
        """Return the paths that match a glob pattern, limited to ``at_most`` if given."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in islice(statuses, at_most)]

    def children(self, folder: str) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_new(self, path: str, content: str | bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target exists or the rename fails."""
        with _rename_lock:
            if self.exists(new_path) or not self._hadoop.rename(
                self._path(path), self._path(new_path)
            ):
                raise FileExistsError(new_path)

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def new_folder(self, parent: str, label: str) -> str:
        """Create a folder named ``label`` plus a random suffix, and return its qualified path."""
        folder = self.qualified(f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        _own_folders.add(folder)
        return folder

    def new_temporary_folder(self, parent: str, label: str) -> str:
        """Create a folder with ``new_folder`` and mark it for deletion when the application exits."""
        folder = self.new_folder(parent, label)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    def own_folders(self, parent: str) -> list[str]:
        """List the folders that ``new_folder`` created in this process directly under a qualified path."""
        return [
            folder
            for folder in _own_folders.copy()
            if folder.rpartition("/")[0] == parent
        ]

    def remove_own(self, folder: str) -> None:
        """Delete a folder that ``new_folder`` created in this process. Raise ``KeyError`` for any other path."""
        _own_folders.remove(folder)
        self._hadoop.delete(self._path(folder), True)
