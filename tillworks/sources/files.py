"""File utilities built on the Hadoop FileSystem API, supporting any file system Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A directory entry. ``size`` is ``None`` for a subdirectory."""

    name: str
    size: int | None


@cache
def _hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path_class, hadoop_conf = _hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_hidden(name: str) -> bool:
    """Return whether readers ignore a file or subdirectory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def list_entries(spark: SparkSession, path: str) -> Iterator[Entry]:
    """Yield a directory's immediate children, or a single entry if the path is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        yield Entry(
            status.getPath().getName(),
            None if status.isDirectory() else status.getLen(),
        )


def list_visible_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list non-hidden files, as paths relative to ``folder``."""
    paths = []
    for name, size in list_entries(spark, folder) if exists(spark, folder) else []:
        if not is_hidden(name):
            children = (
                list_visible_files(spark, f"{folder}/{name}") if size is None else None
            )
            paths += (
                [name]
                if children is None
                else [f"{name}/{child}" for child in children]
            )
    return paths


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI for a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within one file system, creating the target's parent directory if needed."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    if not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
