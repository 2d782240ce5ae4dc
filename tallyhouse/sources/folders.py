"""Folder and small-file utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a safe single folder name, with no separators, dots or glob characters."""
    if not re.fullmatch(r"[0-9A-Za-z][0-9A-Za-z_-]*", name):
        raise ValueError(f"{name!r} cannot name a folder.")
    return name


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of everything matching a path or glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path)
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if ``path`` does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _list_status(spark, path)
        if status.isDirectory()
    )


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the sizes of the data files directly inside a folder."""
    return [
        status.getLen()
        for status in _list_status(spark, path)
        if status.getPath().getName().startswith("part-")
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    (fs, hadoop_path), (_, new_hadoop_path) = resolve(spark, path), resolve(
        spark, new_path
    )
    if fs.exists(new_hadoop_path):
        raise FileExistsError(
            f"{new_path} exists already. Is another job writing there?"
        )
    if not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def _list_status(spark: SparkSession, path: str):
    fs, hadoop_path = resolve(spark, path)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
