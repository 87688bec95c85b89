"""File utilities for any file system that Spark can write to, using the session's Hadoop configuration."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"


def open_parquet(spark: SparkSession, uri: str) -> closing:
    """Open a `ParquetFileReader` as a context manager. Opening it reads only the footer."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        getattr(jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf, path)
        .build()
    )
    return closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
    )


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the process's working directory."""
        return self._files.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        return [entry.getPath().getName() for entry in self._entries("*")]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(unique_name(".draft"))
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)

    def _entries(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []


class UniqueFolder(Folder):
    """A uniquely named folder under `parent`. It has no other writers, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = unique_name(prefix)
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._root, True)
