"""Directory listing and small-file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from functools import cache

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession


@cache
def _get_java_class(jvm: JVMView, name: str):
    return getattr(jvm, name)


def _to_hadoop_path(spark: SparkSession, path: str):
    return _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, skipping those Spark hides, or ``[]`` if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must be an unused path in an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _to_hadoop_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    if exists(spark, path):
        raise FileExistsError(f"{path} was written by another job in the meantime")
    move(spark, temp_path, path)
