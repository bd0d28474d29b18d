"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHUNK_BYTES = 16 << 20


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file as bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, location).decode()


def write_new(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    # Rename overwrites on the local file system, so check for the target as late as possible.
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        error_type = FileExistsError if fs.exists(path) else OSError
        raise error_type(f"Could not create {location}.")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subdirectory of ``parent``; only the subdirectory is deleted on Spark exit."""
    location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new subdirectory of ``parent``; only the subdirectory is deleted on context exit."""
    location = make_temporary_folder(spark, parent, prefix)
    fs, path = _resolve_hadoop_path(spark, location)
    try:
        yield location
    finally:
        fs.delete(path, True)
