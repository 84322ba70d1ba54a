"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system configured for the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(raw_path).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or ()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return len(self._matches(pattern)) > 0

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._fs.isFile(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match the glob ``pattern``."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def subfolders(self, pattern: str) -> list[str]:
        """Return the names of the subfolders that match the glob ``pattern``."""
        return [
            entry.getPath().getName()
            for entry in self._matches(pattern)
            if entry.isDirectory()
        ]

    def paths(self, subfolder: str, pattern: str) -> list[str]:
        """Return the paths in ``subfolder`` that match ``pattern``, relative to that subfolder."""
        depth = pattern.count("/") + 1
        full_paths = (
            entry.getPath().toString()
            for entry in self._matches(f"{subfolder}/{pattern}")
        )
        return ["/".join(path.split("/")[-depth:]) for path in full_paths]

    def create_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, if it exists. The destination must not exist.

        The rename is atomic, except on object stores.
        """
        source = self._at(name)
        destination = self._at(new_name)
        if self._fs.exists(source):
            self._fs.mkdirs(destination.getParent())
            if self._fs.exists(destination) or not self._fs.rename(source, destination):
                raise FileExistsError(destination.toString())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Write a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, content.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        with self.staging(f"{name}.draft-") as temp_name:
            stream = self._fs.create(self._at(temp_name), False)
            try:
                stream.write(bytearray(content))
            finally:
                stream.close()
            self.move(temp_name, name)

    @contextmanager
    def staging(self, prefix: str) -> Iterator[str]:
        """Yield a unique staging name, and delete anything written there if the block raises."""
        name = prefix + uuid4().hex
        try:
            yield name
        except BaseException:
            self._fs.delete(self._at(name), True)
            raise
