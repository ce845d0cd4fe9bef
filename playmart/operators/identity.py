"""Dense identity columns: ``IDENTITY(start, 1)`` for a distributed table.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` alone leaves gaps of 2**33 between
partitions.  Instead each row is written to the shared checkpoint folder
together with its partition and its place there.  The running total of the
earlier partitions' counts is then added to the stored place.  Numbers depend
on nothing but the stored columns, so it does not matter how the files are
split when they are read, or whether the cluster has changed in between.
The table of offsets has one row per written partition, so its size does not
grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_path

_POS_BITS = 33


def stabilize(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Reading the written files back cuts the lineage: later jobs, and tasks
    retried after a lost executor, see exactly these rows in the same
    splits.  Parquet keeps it columnar and compressed, which makes it
    cheaper to write and read than a serialized RDD checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stable")
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def first_numbers(stored: DataFrame, n: Column, column: str, start: int = 0) -> tuple[DataFrame, int]:
    """Replace the place ``__mid`` of stored rows by ``column``, the first of the ``n`` numbers each row takes.

    ``__mid`` is the ``monotonically_increasing_id`` at the time of writing,
    over rows of which each stored row stands for ``n``.  Also returns the number after the last.
    """
    part = F.shiftright("__mid", _POS_BITS)
    place = F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    offsets, running = [], start
    for number, count in sorted(stored.groupBy(part).agg(F.sum(n)).collect()):
        offsets.append((number, running))
        running += count
    offset_df = stored.sparkSession.createDataFrame(offsets, "__part bigint, __offset bigint")
    placed = stored.withColumn("__part", part).join(F.broadcast(offset_df), "__part")
    return placed.withColumn(column, F.col("__offset") + place).drop("__part", "__offset", "__mid"), running


def with_identity(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Prepend ``column`` numbering the rows ``start``, ``start + 1``, ... densely.

    The order is that of the partitions when the rows are written.
    """
    base = stabilize(df.withColumn("__mid", F.monotonically_increasing_id()))
    numbered, _ = first_numbers(base, F.lit(1), "__number", start)
    return numbered.select(F.col("__number").alias(column), *[F.col(c) for c in df.columns])
