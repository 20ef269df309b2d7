"""Read and write small metadata files on any file system accessible to the session."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._filesystem.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a directory."""
        return self.exists() and self._filesystem.getFileStatus(self._path).isFile()

    def create(self) -> None:
        self._filesystem.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or [] if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def last_number(self, name_fn: Callable[[int], str]) -> int:
        """Return the highest entry number, or 0 if none. Numbering must be contiguous from 1.

        Uses binary search to avoid listing a long history.
        """
        upper_bound = 1
        while self.has(name_fn(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda n: not self.has(name_fn(n))
        )

    def has(self, name: str) -> bool:
        return self._filesystem.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._filesystem.globStatus(self._child(pattern)))

    def read(self, name: str) -> str:
        stream = self._filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def modified_at(self, name: str) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return (
            self._filesystem.getFileStatus(self._child(name)).getModificationTime()
            / 1000
        )

    def write(self, name: str, text: str = "") -> None:
        stream = self._filesystem.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str = "") -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write(temp_name, text)
        if self.has(name) or not self._filesystem.rename(
            self._child(temp_name), self._child(name)
        ):
            self._filesystem.delete(self._child(temp_name), False)
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
