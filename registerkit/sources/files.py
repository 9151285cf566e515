"""Read and write small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path(root)
        self._system = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._system.makeQualified(root_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(folder))
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._at(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the root."""
        return self._system.getContentSummary(self._at("")).getLength()

    def read(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = self._at(f"{folder}/_{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._at(path)):
            raise FileExistsError(f"{self.root}/{path}")

    def delete(self) -> None:
        """Delete the root recursively."""
        self._system.delete(self._at(""), True)

    def _at(self, path: str):
        return self._path(f"{self.root}/{path}")
