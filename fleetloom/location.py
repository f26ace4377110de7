"""Path operations on the cluster's file system, using Spark's Hadoop FileSystem client."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Existing files are never overwritten."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths under this directory that match a glob pattern."""
        return [path.rpartition("/")[2] for path in self.matches(pattern)]

    def matches(self, *patterns: str) -> list[str]:
        """Return the matching paths for each glob pattern, relative to this directory."""
        relative_paths = []
        for pattern in patterns:
            if statuses := self._glob(pattern):
                # Concatenate in the JVM, since fetching each path takes several Py4J calls.
                paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
                path_seq = self._java("scala.runtime.ScalaRunTime").genericWrapArray(
                    paths
                )
                split_paths = (
                    path.split("/") for path in path_seq.mkString("\0").split("\0")
                )
                relative_paths += [
                    "/".join(parts[-1 - pattern.count("/") :]) for parts in split_paths
                ]
        return relative_paths

    def size(self) -> tuple[int, int]:
        """Return the count and total size in bytes of all files under this directory."""
        summary = self._files.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 text file using ``create_bytes``."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_{uuid4().hex}.draft"
        temp_file.write_new(content)
        temp_file.move_to(self)

    def write_new(self, content: bytes) -> None:
        """Create a small file non-atomically. Use only for paths that readers don't access yet."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only for paths created by the current job."""
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Defer ``remove`` until the application exits, when no DataFrame can still need this path."""
        self._files.deleteOnExit(self._hadoop_path)

    def _glob(self, pattern: str):
        return self._files.globStatus((self / pattern)._hadoop_path) or []

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
