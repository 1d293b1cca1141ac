"""Hadoop FileSystem helpers for listing and reading files on any Spark-supported storage, as PySpark has no such API."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """File metadata. `is_hidden` marks files Spark skips: the file or a parent directory starts with `_` or `.`."""

    path: str
    size: int
    changed_at: int
    is_hidden: bool


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_files(spark: SparkSession, directory: str) -> Iterator[ListedFile]:
    """Recursively list all files under a directory, including empty and hidden ones."""
    fs, root = locate(spark, directory)
    pending_dirs = [(root, False)]
    while pending_dirs:
        parent, is_parent_hidden = pending_dirs.pop()
        for status in fs.listStatus(parent):
            path = status.getPath()
            is_hidden = is_parent_hidden or path.getName().startswith(("_", "."))
            if status.isDirectory():
                pending_dirs.append((path, is_hidden))
            else:
                yield ListedFile(
                    path.toString(),
                    status.getLen(),
                    status.getModificationTime(),
                    is_hidden,
                )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
