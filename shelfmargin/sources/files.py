"""Directory operations on any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory such as ``/data``, ``hdfs:///data`` or ``s3a://bucket/data``, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(path)
        self.location: str = self._root.toString()

    def exists(self, name: str | None = None) -> bool:
        return self._system.exists(self._root if name is None else self._child(name))

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._root)
            if entry.isDirectory()
        )

    def num_bytes(self) -> int:
        return self._system.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(self._root, name)
