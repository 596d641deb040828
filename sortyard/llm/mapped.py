"""Read-only, memory-mapped tables shared by all Python workers on a node.

A closure is serialized with every task and a broadcast variable is unpickled by every worker, so a
node holds one copy per core. Here the arrays are distributed once, as a file that workers mmap.
"""

from __future__ import annotations

import pickle
import posixpath
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from sortyard.session import scratch_folder
from sortyard.sources.files import write_file

Value = TypeVar("Value")

_ALIGNMENT = 64


class MemoryMapped(Generic[Value]):
    """Lightweight handle to a ``value`` of NumPy and Arrow arrays. The caller must bound its size.

    The file is written to shared storage, so replacement executors can also fetch it.
    """

    def __init__(self, spark: SparkSession, value: Value, label: str) -> None:
        buffers = []
        content = bytearray()
        self._extents = []
        self._skeleton = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        for buffer in map(pickle.PickleBuffer.raw, buffers):
            self._extents.append((len(content), len(buffer)))
            content += buffer
            content += bytes(-len(content) % _ALIGNMENT)
        sc = spark.sparkContext
        path = scratch_folder(spark, label)
        sc.addFile(write_file(sc, path, content))
        self._name = posixpath.basename(path)

    def load(self) -> Value:
        """Load the value, with its arrays as zero-copy views of the memory-mapped file."""
        content = pa.memory_map(SparkFiles.get(self._name)).read_buffer()
        return pickle.loads(
            self._skeleton, buffers=[content.slice(*extent) for extent in self._extents]
        )
