"""Small file-system questions asked through Hadoop, so they work on any cluster file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, the same from every working directory.

    A path without a scheme belongs to the cluster's default file system.
    """
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file whole: readers see either nothing or all of it."""
    fs, hpath = _fs_path(spark, path)
    part = hpath.suffix(f".{uuid.uuid4().hex}.part")
    stream = fs.create(part, True)
    stream.write(bytearray(data))
    stream.close()
    if not fs.rename(part, hpath):  # another session was faster
        fs.delete(part, False)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``; empty when ``path`` does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Callers pass only folders that they made themselves."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
