"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path with Hadoop FileSystem operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def require(self, description: str) -> "Location":
        """Return this location if it exists, or raise FileNotFoundError using `description`."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self.path}")
        return self

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isFile()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is the same on every node."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._fs.listStatus(self._hadoop_path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raises FileExistsError if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was created by another writer")


class TemporaryDirectory(Location):
    """A new, uniquely named directory that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/cohortkit-{uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)
