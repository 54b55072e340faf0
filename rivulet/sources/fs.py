"""Small file-system helpers over Hadoop's FileSystem API (works for HDFS, object stores and local)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of a folder (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def latest_version(spark: SparkSession, root: str, prefix: str = "v=") -> str | None:
    """Name of the newest committed version folder under ``root``.

    Versions are immutable folders named ``v=<zero-padded number>``; a version
    is published once Spark's job commit has written its ``_SUCCESS`` marker,
    so a reader never picks a half-written version.
    """
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            return name
    return None


def next_version(spark: SparkSession, root: str, prefix: str = "v=", width: int = 12) -> str:
    """Folder name for a version above every folder under ``root``, those of failed runs included."""
    found = [re.match(r"\d+", name[len(prefix):]) for name in list_names(spark, root) if name.startswith(prefix)]
    number = max((int(m[0]) for m in found if m), default=0) + 1
    return f"{prefix}{number:0{width}d}"
