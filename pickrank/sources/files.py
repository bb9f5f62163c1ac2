"""Small-file I/O and directory listings on any file system Spark is configured to use."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total size of the files, given as URIs in the format of `DataFrame.inputFiles`."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    to_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (to_path(to_uri(uri)) for uri in file_uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._to_path(self._root, name))

    def absolute_path(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a UTF-8 file from the folder."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._to_path(self._root, f"_{uuid.uuid4().hex}")
        target_path = self._to_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder, created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/pickrank-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
