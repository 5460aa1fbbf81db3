"""File operations missing from the PySpark API, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Recursively list data files as ``file``, ``size_bytes`` and ``modified_at``, without opening them."""
    files_df = spark.read.option("recursiveFileLookup", True).load(
        list(locations), format="binaryFile"
    )
    return files_df.selectExpr(
        "_metadata.file_path AS file",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


class Folder:
    """Access to small files in a folder. ``path`` is fully qualified, so readers and the catalog resolve it alike."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(str(path))
        self._storage = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._storage.makeQualified(folder_path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._storage.exists(self._child(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths of files and folders matching a glob pattern, sorted by name."""
        return [
            self._name(status)
            for status in self._storage.globStatus(self._child(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the glob match whose name sorts last, or None if nothing matches."""
        statuses = self._storage.globStatus(self._child(pattern))
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def size_bytes(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._storage.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read(self, name: str) -> bytes:
        """Read an entire file into memory."""
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.draft-{uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._storage.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
