"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. `uri` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._root = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._root)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of the directory tree or single file at the path."""
        return self._system.getContentSummary(self._root).getLength()

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._inside(pattern))
        if not statuses:
            return []
        # Fetch the listing as a single string to avoid JVM round trips for each entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri}/")[1:])

    def read_lines(self, name: str, n_lines: int) -> list[str]:
        """Read the first `n_lines` of an ASCII file, padding with "" if it is short or missing."""
        path = self._inside(name)
        if not self._system.exists(path):
            return [""] * n_lines
        with closing(self._without_checksums.open(path)) as file:
            return [file.readLine() or "" for _ in range(n_lines)]

    def write_lines(self, name: str, *lines: str) -> None:
        """Write a small ASCII file."""
        with closing(self._without_checksums.create(self._inside(name))) as file:
            file.write("".join(f"{line}\n" for line in lines).encode("ascii"))

    def move(self, source: str, target: str) -> None:
        """Move a path within this directory, creating the target's parents if needed."""
        self._system.mkdirs(self._inside(target).getParent())
        if not self._system.rename(self._inside(source), self._inside(target)):
            raise OSError(
                f"could not move {source} to {target} in {self._root.toString()}"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by the caller."""
        self._system.delete(self._inside(name), True)

    @cached_property
    def _without_checksums(self):
        """The file system without local checksum files, which a crash could leave out of sync."""
        local_fs_class = self._java("java.lang.Class").forName(
            "org.apache.hadoop.fs.LocalFileSystem"
        )
        return (
            self._system.getRaw()
            if local_fs_class.isInstance(self._system)
            else self._system
        )

    def _inside(self, relative_path: str):
        return self._java("org.apache.hadoop.fs.Path")(self._root, relative_path)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
