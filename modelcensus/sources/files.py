"""Path utilities for any file system the session is configured to use."""

import os
import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str | os.PathLike, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def scanned_bytes(stored: DataFrame) -> int:
    """Return the input size in bytes of a file-backed DataFrame, from its plan statistics."""
    return int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_revision(spark: SparkSession, path: str) -> str | None:
    """Return a revision id based on a file's modification time and size, or None for a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None
    )


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use in Python tasks."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
    return fs.FileSystem.from_uri(
        f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
    )
