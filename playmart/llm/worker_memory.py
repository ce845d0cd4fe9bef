"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes

from pyspark.sql import SparkSession

#: Bytes of the batches in which Spark hands texts to Python.  Both sides hold a few batches at a time.
BATCH_BYTES = 8_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand over texts in small batches, unless it sets a size of its own.

    Spark counts rows by default, and 10,000 documents can be long.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def give_back_memory() -> None:
    """Return what this Python worker has freed to the system.

    Spark keeps its workers for later tasks, and the C library would keep
    the memory of large arrays as long.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
