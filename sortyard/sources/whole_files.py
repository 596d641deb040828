"""Read a folder as one row per file, scaling to large numbers of small files."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.session import checkpoint, parallelism, ship_package
from sortyard.sources.files import get_local_path

_FILES_PER_TASK = 20_000
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20

# File names that Spark's readers ignore, and the characters they percent-encode in a name.
_HIDDEN_FILE_PATTERN = re.compile(rb"\A[._]|\._COPYING_\Z")
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI-encoded ``file`` name and possibly empty ``content`` of each file.

    Spark's reader builds the file listing on the driver and holds it in memory. To avoid that,
    an unpartitioned folder that is mounted on the executors is listed and read in tasks instead.
    """
    if (path := get_local_path(spark, folder)) is None:
        return _read_with_spark_reader(spark, folder)
    ship_package(spark)
    seed = spark.range(1, numPartitions=1)
    entries = checkpoint(
        seed.mapInArrow(partial(_list_entries, path), "name binary, is_folder boolean")
    )
    num_files, is_partitioned = entries.agg(
        F.count("*"), F.bool_or("is_folder")
    ).first()
    if is_partitioned:
        return _read_with_spark_reader(spark, folder)
    repartitioned = entries.repartition(_get_num_tasks(spark, num_files), "name")
    return repartitioned.mapInArrow(partial(_read, path), "file string, content binary")


def _get_num_tasks(spark: SparkSession, num_files: int) -> int:
    return max(parallelism(spark), math.ceil(num_files / _FILES_PER_TASK))


def _read_with_spark_reader(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder)
    paths = pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    # Spark's file open cost is several megabytes, so it packs only a few small files per task.
    num_tasks = _get_num_tasks(spark, len(paths))
    non_empty = files.select(_name("_metadata.file_path"), "content").coalesce(
        num_tasks
    )
    # Spark lists zero-byte files but does not read them.
    empty = (
        spark.createDataFrame(paths)
        .select(_name("path"))
        .join(non_empty, "file", "left_anti")
    )
    return non_empty.union(empty.withColumn("content", F.lit(b"")))


def _name(uri_col: str) -> Column:
    return F.substring_index(uri_col, "/", -1).alias("file")


def _list_entries(folder: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of non-hidden files and ``key=value`` partition folders."""
    with os.scandir(folder.encode()) as entries:
        visible = (
            {"name": entry.name, "is_folder": entry.is_dir()}
            for entry in entries
            if not _HIDDEN_FILE_PATTERN.search(entry.name)
            and (entry.is_file() or (entry.is_dir() and b"=" in entry.name))
        )
        while batch := list(islice(visible, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for name in batch["name"].to_pylist():
            with open(os.path.join(folder.encode(), name), "rb", buffering=0) as file:
                content = file.read()
            escaped = _URI_ESCAPE_PATTERN.sub(
                lambda match: quote(match[0]), name.decode(errors="replace")
            )
            rows.append({"file": escaped, "content": content})
            buffered_bytes += len(content)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
