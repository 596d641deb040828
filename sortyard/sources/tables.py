"""Batch and streaming readers for the tables in a data folder.

A table ``NAME`` consists of the Parquet file or folder ``NAME.parquet``, plus any commits under
``NAME/`` if the folder is also a table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortyard.schemas import get_schema
from sortyard.sources.commits import list_commits, read_parquet
from sortyard.sources.files import glob_paths


def get_archive_folder(folder: str, name: str) -> str:
    """Return the path where archiving writes the retained rows for a new store in ``folder``."""
    return f"{folder}/kept/{name}"


def list_archived_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    return [
        commit.path for commit in list_commits(spark, get_archive_folder(folder, name))
    ]


def list_base_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List a table's base data paths, supplied externally or written by archiving, if any."""
    return glob_paths(spark, f"{folder}/{name}.parquet") or list_archived_paths(
        spark, folder, name
    )


def list_table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List all paths of a table, raising ``FileNotFoundError`` if it does not exist."""
    commit_paths = [commit.path for commit in list_commits(spark, f"{folder}/{name}")]
    paths = list_base_paths(spark, folder, name) + commit_paths
    if not paths:
        raise FileNotFoundError(f"there is no table {name} in {folder}")
    return paths


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a registered table using its declared schema."""
    return read_parquet(spark, get_schema(name), list_table_paths(spark, folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving files of ``NAME.parquet`` as a stream."""
    reader = spark.readStream.schema(get_schema(name))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
