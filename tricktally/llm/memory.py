"""Utilities for reducing executor memory overhead outside the JVM heap.

Texts are sent to Python in Arrow batches, which both sides copy off-heap. Python workers are reused across tasks, and
their allocators retain the peak memory of the largest task. This overhead accumulates in a chain of operators.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from tricktally.settings import get_size_in_bytes

# Soft limit on Arrow batch size: the row that reaches the limit is still included in the batch.
BATCH_BYTES = 1 << 21

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_Task = Callable[[Iterator], Iterator]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for jobs run in this context, restoring the config on exit."""
    previous_value = spark.conf.get(_BATCH_OPTION, None)
    spark.conf.set(
        _BATCH_OPTION, min(get_size_in_bytes(spark, _BATCH_OPTION), BATCH_BYTES)
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_OPTION)
        else:
            spark.conf.set(_BATCH_OPTION, previous_value)


def releases_memory(task: _Task) -> _Task:
    """Decorate a batch iterator function to release freed memory to the operating system when it finishes."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # NumPy arrays and long Python strings use the C allocator. Only glibc needs an explicit trim to release them.
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper
