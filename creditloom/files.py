"""Utilities for small files on any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the format used by Spark's file sources."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified, percent-encoded URI."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def task_uri(self, path: str) -> str:
        """Return ``path`` as a PyArrow-compatible URI."""
        return self.uri(path).replace("s3a://", "s3://", 1)

    def for_tasks(self, path: str) -> tuple[arrow_fs.FileSystem, str]:
        """Return a PyArrow file system and path for accessing ``path`` from Python workers."""
        return arrow_fs.FileSystem.from_uri(self.task_uri(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file as a string."""
        return self.read(path).decode("utf-8-sig")

    def read(self, path: str) -> bytes:
        """Read a small file as bytes."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        fs, temp_path = self.locate(f"{path}.{uuid4().hex}.pending")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def claim(self, path: str, text: str) -> str:
        """Try to claim ``path`` exclusively with ``text``, and return the text stored by the first writer.

        File creation is not exclusive on every file system, but a rename never overwrites a non-empty
        directory. This therefore requires atomic renames, which plain object stores do not support.
        """
        staging_dir = f"{path}.{uuid4().hex}.pending"
        fs, staging_path = self.locate(staging_dir)
        self.create_text(f"{staging_dir}/claim", text)
        if not fs.rename(staging_path, self._path(path)):
            fs.delete(staging_path, True)
        return self.read_text(f"{path}/claim")
