"""File system operations not covered by Spark's readers and writers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system available to the session (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if the directory does not exist."""
        split_paths = (
            status.getPath().toString().split("/") for status in self._matching(pattern)
        )
        return ["/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry matching a glob, or None, without fetching the other names."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists.

        Two concurrent calls can both succeed on file systems where rename may overwrite, as it can outside HDFS.
        """
        temp_path = self._make_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._make_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._make_path(self._path, pattern)) or []
