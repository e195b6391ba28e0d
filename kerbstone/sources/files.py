"""File operations for any Hadoop-compatible file system that Spark can access."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """The path or URI of a file or directory."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        if not (matches := self._matches(pattern)):
            return []
        # Fetching one string over Py4J is much faster than fetching thousands of objects.
        paths = self._hadoop("fs.FileUtil").stat2Paths(matches)
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        return [path[len(self._prefix) :] for path in joined_paths.split("\0")]

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    @cached_property
    def _prefix(self) -> str:
        return self.qualified().rstrip("/") + "/"

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self.file_system.globStatus((self / pattern).hadoop_path) or []

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_once(self, target: "Location") -> None:
        """Move this directory unless ``target`` exists or a concurrent job creates it first."""
        if target.exists():
            return
        self.file_system.mkdirs(target.hadoop_path.getParent())
        try:
            self.file_system.rename(self.hadoop_path, target.hadoop_path)
        except Py4JJavaError:
            if not target.exists():
                raise
        if not target.exists():
            raise FileNotFoundError(f"{self.path} could not be moved to {target.path}")

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(f"{self.path} was written by another job")
