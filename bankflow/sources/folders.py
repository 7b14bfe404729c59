"""Folder operations on any Hadoop-compatible file system."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_readable_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return ``[pattern]``, or an empty list if nothing matches, since Spark readers fail on an unmatched glob."""
    return [pattern] if Folder(spark, pattern).matches_anything() else []


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of every file under the glob pattern, without opening any files."""
    files = spark.read.load(
        get_readable_paths(spark, pattern),
        "binaryFile",
        LISTING_SCHEMA,
        recursiveFileLookup=True,
    )
    return files.select("path")


class Folder:
    """A path on a Hadoop file system. Handles metadata operations only; executors read and write the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme, as required by the catalog."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def url_path(self) -> str:
        """The absolute path without its scheme, percent-encoded to match the file paths that Spark reports."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        if not paths:
            return []
        # Fetch the listing as one "{path,path}" string. One Py4J call per entry is too slow for a week of batches.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches_anything(self) -> bool:
        return bool(self._file_system.globStatus(self._hadoop_path))

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename. An existing target is never overwritten."""
        target_exists = self._file_system.exists(target._hadoop_path)
        if target_exists or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnFolder(Folder):
    """A uniquely named folder owned by the current run. The library never deletes any other kind of folder.

    When used as a context manager, it deletes anything left at its path on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
