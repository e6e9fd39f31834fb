"""Atomic output commits on any Hadoop file system, without overwriting or deleting files.

A job writes to a new version directory, then publishes a numbered JSON *commit marker* that points
to it. Readers follow the latest marker, so they never see partial output, a rerun replaces the
previous result atomically, and in-flight reads of the previous result are unaffected.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

COMMIT_MARKERS_DIR = "_published"


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class OutputFolder:
    """A versioned output directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, self.path)

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def entries(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        path = self._to_path(self.child(subdir))
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def state(self) -> tuple[str, int, int, int]:
        """Return the path, file count, size in bytes and modification time."""
        path = self._to_path(self.path)
        summary = self._files.getContentSummary(path)
        modified_at = self._files.getFileStatus(path).getModificationTime()
        return self.path, summary.getFileCount(), summary.getLength(), modified_at

    @staticmethod
    def new_version() -> str:
        """Generate a unique version directory name for a write attempt."""
        return f"version-{uuid.uuid4().hex[:12]}"

    def versions(self) -> list[str]:
        """List the names of all version directories, including uncommitted ones."""
        return [name for name in self.entries("") if name.startswith("version-")]

    def published(self) -> dict | None:
        """Return the latest commit marker, or None if nothing has been committed."""
        commit_number = self._newest_number()
        if commit_number == 0:
            return None
        stream = self._files.open(self._note_path(commit_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def note(self) -> dict:
        """Return the latest commit marker; raise ``FileNotFoundError`` if there is none."""
        marker = self.published()
        if marker is None:
            raise FileNotFoundError(f"no finished output at {self.path}")
        return marker

    def publish(self, marker: dict) -> None:
        """Commit ``marker`` atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(
            self.child(f"{COMMIT_MARKERS_DIR}/{uuid.uuid4().hex}.draft")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(marker, indent=1, default=str).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_path, self._note_path(self._newest_number() + 1)
        ):
            raise OSError(
                f"could not publish to {self.path}: is another job writing there?"
            )

    def _note_path(self, commit_number: int):
        return self._to_path(
            self.child(f"{COMMIT_MARKERS_DIR}/{commit_number:010d}.json")
        )

    def _newest_number(self) -> int:
        """Find the latest commit number (0 if none) by exponential search; numbers have no gaps."""

        def is_absent(commit_number: int) -> bool:
            return not self._files.exists(self._note_path(commit_number))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_absent)
            - 1
        )
