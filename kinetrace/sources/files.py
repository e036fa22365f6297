"""File system helpers that work with any Hadoop-compatible storage."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
MAX_FILE_BYTES = 1 << 29


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_complete_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """List names of subdirectories with a success marker; empty if ``directory`` is missing."""
    hadoop_fs, pattern = _resolve_hadoop_path(spark, f"{directory}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in hadoop_fs.globStatus(pattern) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI (with scheme and authority) for remote tasks."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path for Python tasks."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a whole file, raising ``ValueError`` if it exceeds ``MAX_FILE_BYTES``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if hadoop_fs.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be read in one piece")
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file, failing if it exists, and return its fully qualified URI."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return qualify_path(spark, path)


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    hadoop_fs.deleteOnExit(hadoop_path)
