"""Path and file utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from pyspark import SparkContext
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob ``pattern``, in ascending order."""
    fs, path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path for ``location``, or None if it is not a local directory."""
    fs, path = _resolve_hadoop_path(spark.sparkContext, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and fs.isDirectory(path) else None


def write_file(sc: SparkContext, location: str, content: bytes) -> str:
    """Write a small file that must not exist yet, and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(sc, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(path).toString()


def _resolve_hadoop_path(sc: SparkContext, location: str) -> tuple:
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
