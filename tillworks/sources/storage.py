"""Directory listing and small-file I/O on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._target = self._hadoop_path(path)
        self._files = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of a file or subdirectory in this directory."""
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, as Spark resolves it."""
        return self._files.makeQualified(self._target).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._target)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._files.isFile(self._target)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path(self._target, pattern)) or []
        return [status.getPath().getName() for status in matches]

    def latest_note(self) -> tuple[int, Any]:
        """Return the version and content of this directory's latest commit, or ``(0, None)``.

        Versions are contiguous, so a binary search finds the latest without listing the directory.
        """
        version, step, expanding = 0, 1, True
        while step:
            found = self._files.exists(
                self._hadoop_path(self._target, _commit_file_name(version + step))
            )
            version = version + step * found
            expanding = expanding and found
            step = step * 2 if expanding else step // 2
        return version, (
            self.child(_commit_file_name(version)).read_json() if version else None
        )

    def add_note(self, version: int, content: Any) -> None:
        """Write the next commit file. If two writers attempt the same version, one fails."""
        self.child(_commit_file_name(version)).create_json(content)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._target)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        temp_file.write_text(json.dumps(content, indent=1))
        if self.exists() or not self._files.rename(temp_file._target, self._target):
            raise FileExistsError(f"another job has already written {self.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._files.create(self._target, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def take_content(self, temp_file: "Location") -> None:
        """Rename a fully written temporary file to this path, overwriting any existing file."""
        if self.exists() or not self._files.rename(temp_file._target, self._target):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(temp_file._target, self._target, options)

    @contextmanager
    def draft_folder(self) -> Iterator["Location"]:
        """Yield a unique path for a hidden staging subdirectory and delete it on exit."""
        staging_dir = self.child(f"_draft-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._target, True)


def _commit_file_name(version: int) -> str:
    return f"{version:09d}.json"
