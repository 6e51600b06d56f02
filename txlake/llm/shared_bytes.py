"""A memory-mapped broadcast that an executor's Python workers share instead of each loading its own copy."""

import mmap
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Marks the start of the payload in the broadcast file. Its length aligns large payloads to eight bytes.
_MAGIC_BYTES = b"\xffshared bytes"


class SharedBytes:
    """The concatenation of ``parts``, readable on every worker."""

    def __init__(self, spark: SparkSession, parts: Iterable[bytes]):
        buffer = bytearray(_MAGIC_BYTES)
        for part in parts:
            buffer += part
        self._length = len(buffer) - len(_MAGIC_BYTES)
        self._broadcast = spark.sparkContext.broadcast(buffer)

    def view(self) -> memoryview:
        """Memory-map the executor's broadcast file, falling back to loading a copy if Spark encrypts it."""
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        start = buffer.find(_MAGIC_BYTES) + len(_MAGIC_BYTES)
        return memoryview(buffer)[start : start + self._length]
