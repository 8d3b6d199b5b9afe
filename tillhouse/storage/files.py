"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def without_scheme(self) -> str:
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with `prefix`, or an empty list if the directory doesn't exist."""
        names = (
            (status.getPath().getName() for status in self._fs.listStatus(self._path))
            if self.exists()
            else ()
        )
        return sorted(name for name in names if name.startswith(prefix))

    def find(self, name_pattern: str) -> list[str]:
        """Recursively find files and directories whose name matches a glob pattern, returning relative paths."""
        matches, parent_glob = [], literal_pattern(str(self))
        while len(self._glob(f"{parent_glob}/*")):
            matches += [
                status.getPath().toString()
                for status in self._glob(f"{parent_glob}/{name_pattern}")
            ]
            parent_glob += "/*"
        return sorted(path.removeprefix(f"{self}/") for path in matches)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory. The target must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"can't move {self} to {target}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(SharedPath(self._spark, pattern)._path) or ()


class ManagedFolder(SharedPath):
    """A randomly named directory created by this library. Only these paths support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex[:16]}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        child = (self / name)._path
        if not self._path.equals(child.getParent()):
            raise ValueError(f"{name} is not in {self}")
        self._fs.delete(child, True)


class TemporaryFolder(ManagedFolder):
    """A directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        super().remove()
