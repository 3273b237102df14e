"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

TEMP_DIR_PREFIX = "_temporary-"


def glob_escape(name: str) -> str:
    """Escape glob metacharacters so that the name matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


class Folder:
    """Access to a folder's contents by relative path. Only metadata and small files pass through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._jvm = spark._jvm
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_mounted(self) -> bool:
        """Whether tasks can open files through the local file system, which allows random-access writes."""
        return self.path.startswith("file:")

    @property
    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._at(""), "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Merge part files into a new file with the file system's native concat, which is zero-copy on HDFS."""
        sources = self.spark.sparkContext._gateway.new_array(self._new_path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._at(part)
        self._fs.create(self._at(name), False).close()
        if parts:
            self._fs.concat(self._at(name), sources)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the pattern."""
        statuses = self._fs.globStatus(
            self._new_path(f"{glob_escape(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths as one string, "{path,path}", to avoid a slow JVM round trip per file.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temp file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._at(name)) or not self._fs.rename(
            temp_path, self._at(name)
        ):
            raise FileExistsError(self / name)

    @contextmanager
    def workbench(self) -> Iterator[str]:
        """Yield the name of a new temp subdirectory that readers ignore, and delete it on exit."""
        name = f"{TEMP_DIR_PREFIX}{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(self / name)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
