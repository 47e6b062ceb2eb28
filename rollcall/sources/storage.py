"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, pattern: str, segments: int = 1) -> list[str]:
        """Return the last ``segments`` components of each path matching a glob pattern, sorted."""
        matches = self._files.globStatus(self._path(pattern)) or ()
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-segments:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._path(name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists.

        A conflict between concurrent calls is only guaranteed to be detected on file systems where
        rename is atomic and never overwrites, such as HDFS.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
