"""Directory and small text file utilities for any file system Spark is configured to access."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = str(path).rstrip("/")
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._files = self._location.getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        return self._files.makeQualified(self._location).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._location).depth()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._new_path(self._location, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def with_child(self, name: str) -> list[str]:
        """Return the names of subdirectories that contain the named file or directory."""
        matches = (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/*/{escape_glob(name)}")
            )
            or ()
        )
        return [status.getPath().getParent().getName() for status in matches]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(
            self._new_path(self._location, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, content: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._location, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._location, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
