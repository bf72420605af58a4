"""Helpers for small files, such as reports and metadata, on any Hadoop-compatible file system."""

import hashlib
import json
import re
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


class FileStatus(NamedTuple):
    """File or directory metadata. ``folder`` is the parent's name and ``modified`` is in epoch milliseconds."""

    folder: str
    name: str
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_status(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """Return the status of each path matching a glob pattern, sorted by parent directory and name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        FileStatus(
            *status.getPath().toString().split("/")[-2:],
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.globStatus(hadoop_path) or []
    )


def stamp(spark: SparkSession, *paths: str) -> str:
    """Fingerprint the names, sizes and modification times of the given files or the given directories' contents."""
    patterns = (
        escape_glob(path)
        + ("/*" if exists(spark, path) and is_folder(spark, path) else "")
        for path in paths
    )
    return hashlib.sha256(
        repr([glob_status(spark, pattern) for pattern in patterns]).encode()
    ).hexdigest()[:16]


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier.

    Raises ``FileExistsError`` if the path already exists.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a directory as fully written. The commit marker is empty, so it cannot be partially written."""
    write_text(spark, f"{folder}/{_COMMIT_MARKER}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed directories directly under ``parent``."""
    return [
        marker.folder
        for marker in glob_status(spark, f"{escape_glob(parent)}/*/{_COMMIT_MARKER}")
    ]
