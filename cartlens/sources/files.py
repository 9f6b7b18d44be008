"""Marker files, listings and scratch directories on any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartlens.workspace import new_shared_path

# Limit the chunk size, since each chunk is copied several times when sent to the JVM.
_WRITE_BYTES = 1024 * 1024


class StoragePath:
    """A file or directory identified by a path or URI (``file:``, ``hdfs:``, ``s3a:``, etc.)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def count_entries(self, pattern: str = "*") -> int:
        """Count the directory entries whose names match a glob pattern."""
        return len(
            self._system.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        )

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        matches = self._system.globStatus(self._hadoop.Path(self._path, pattern)) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self) -> str | None:
        """Read a small text file, returning None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite the file, creating parent directories as needed."""
        stream = self._system.create(self._path, True)
        try:
            for offset in range(0, len(content), _WRITE_BYTES):
                stream.write(content[offset : offset + _WRITE_BYTES])
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small text file, creating parent directories as needed."""
        self.write_bytes(text.encode())


def _claim_marker(spark: SparkSession, path: str) -> StoragePath:
    parent, name = posixpath.split(path.rstrip("/"))
    return StoragePath(spark, posixpath.join(parent, "_claimed", name))


def is_claimed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has been reserved for this library's output."""
    return _claim_marker(spark, path).exists()


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Reserve an unused ``path`` for output, or confirm that an earlier run has reserved it.

    Only claimed paths are overwritten, so a misconfigured output directory cannot destroy a table.
    The marker is stored outside the path so that it survives an interrupted write.
    """
    marker = _claim_marker(spark, path)
    target = StoragePath(spark, path)
    if marker.exists():
        return
    if target.exists() and (not target.is_folder() or target.count_entries()):
        raise FileExistsError(f"{path} exists and was not written by cartlens")
    marker.write_text()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a randomly named directory on shared storage and delete it on exit."""
    folder = StoragePath(spark, new_shared_path(spark, "scratch"))
    folder._system.mkdirs(folder._path)
    try:
        yield folder.path
    finally:
        folder._system.delete(folder._path, True)


def listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Executors hash the names, sizes and modification times; no file content is read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}:{digest}"


class StepTracker:
    """Records which steps of a job are finished, and for which version of their input."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _entry(self, step: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/{step}")

    def is_finished(self, step: str, version: str) -> bool:
        return self._entry(step).read_text() == f"finished {version}\n"

    def mark_finished(self, step: str, version: str) -> None:
        self._entry(step).write_text(f"finished {version}\n")

    def mark_pending(self, step: str) -> None:
        self._entry(step).write_text("pending\n")
