"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        # Concatenate in the JVM: fetching thousands of names one Py4J call at a time takes seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[-1] for path in joined_paths.splitlines())

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def create(self, content: str | bytes = "") -> None:
        """Create a small file, failing if the path already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def rewrite(self, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, class_name)


class TemporaryFolder(StoragePath):
    """A randomly named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/tillbook-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now rather than at application exit."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
