"""Equi-joins in which single keys may make a large share of the result.

One artist name can carry a large share of all plays, or of the catalog.  In
a shuffled join every row of a key goes to one task, so such a name would
make one task do a large share of the whole join.  ``hot_key_join`` counts
the rows of each key on both sides, and splits the keys that make most of the
joined rows: the rows of the larger side are dealt over sub-keys, those of the
smaller side are copied once for each.  All keys then go through one join.
The result equals the plain inner join.

A key is hot when it makes more than ``1 / (2 * partitions)`` of the joined
rows, so there are fewer than ``2 * partitions`` of them at any data size.  It
gets one sub-key for each such share that it makes, so all hot keys together
have fewer than ``4 * partitions`` sub-keys, and few rows are copied.

``numbered_join`` also numbers the joined rows, without storing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playmart.operators.identity import first_numbers, stabilize


def hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, partitions: int) -> list[Row]:
    """Keys that make more than half a partition's share of the joined rows.

    Each has its ``key`` and whether the left side has more rows of it
    (``left_larger``).
    """
    return [Row(key=r["key"], left_larger=r["left_larger"]) for r in _hot_key_shares(left, right, left_key, right_key, partitions)]


def _hot_key_shares(left: DataFrame, right: DataFrame, left_key: str, right_key: str, partitions: int) -> list[Row]:
    """The :func:`hot_keys`, each with how many half partitions its joined rows would fill (``shares``)."""
    counts = lambda side, key, name: side.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).cast("double").alias(name))
    work = counts(left, left_key, "n_left").join(counts(right, right_key, "n_right"), "key")
    work = work.select("key", (F.col("n_left") >= F.col("n_right")).alias("left_larger"), (F.col("n_left") * F.col("n_right")).alias("n")).persist()
    try:
        total = work.agg(F.sum("n")).first()[0] or 0
        share = max(1, total / (2 * max(1, partitions)))
        return work.where(F.col("n") > share).select("key", "left_larger", F.ceil(F.col("n") / share).cast("int").alias("shares")).collect()
    finally:
        work.unpersist()


def hot_key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    partitions: int | None = None,
    salts: int | None = None,
    distinct_left: bool = False,
    count_left_by: list[str] | None = None,
) -> DataFrame:
    """Inner join ``left.left_key == right.right_key`` that splits hot keys.

    ``partitions`` defaults to the session's shuffle partitions.  ``salts``, by
    default the same number, is the most sub-keys that one key gets.  NULL keys match nothing, as in any
    equi-join.  The two sides must not share column names.  With
    ``distinct_left`` repeated rows of the left side are joined once; they are
    dropped where the join has brought them together, without another shuffle.
    With ``count_left_by`` these distinct rows are also counted there, by the key and
    the given columns, so that one row with ``n_left`` meets the right side for all of them.
    """
    spark = left.sparkSession
    parts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = int(salts or parts)
    left, right = left.where(F.col(left_key).isNotNull()), right.where(F.col(right_key).isNotNull())
    hot = _hot_key_shares(left, right, left_key, right_key, parts)

    def once(rows: DataFrame, *keys: str) -> DataFrame:
        if distinct_left or count_left_by is not None:
            rows = rows.repartition(parts, *keys).distinct()
        if count_left_by is not None:
            rows = rows.groupBy(*keys, *count_left_by).agg(F.count(F.lit(1)).alias("n_left"))
        return rows

    if not hot:
        return once(left, left_key).join(right, F.col(left_key) == F.col(right_key))

    key_type = left.schema[left_key].dataType.simpleString()
    hot_list = F.broadcast(spark.createDataFrame(hot, f"__hot {key_type}, __left_larger boolean, __shares int"))
    n_own = F.least(F.col("__shares"), F.lit(n_salts))
    every = F.sequence(F.lit(0), n_own - 1)

    def salted(side: DataFrame, key: str, larger: Column, name: str) -> DataFrame:
        # A row's sub-key comes from a hash of its own content, so a retried
        # task puts every row in the same place again.
        own = F.array(F.pmod(F.xxhash64(*side.columns), n_own).cast("int"))
        salts = F.when(larger.isNull(), F.array(F.lit(0))).when(larger, own).otherwise(every)
        return side.join(hot_list, F.col(key) == F.col("__hot"), "left").select(*side.columns, F.explode(salts).alias(name))

    # Equal rows have equal sub-keys.
    a = once(salted(left, left_key, F.col("__left_larger"), "__salt"), left_key, "__salt")
    b = salted(right, right_key, ~F.col("__left_larger"), "__salt2")
    return a.join(b, (F.col(left_key) == F.col(right_key)) & (F.col("__salt") == F.col("__salt2"))).drop("__salt", "__salt2")


def numbered_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, column: str, start: int = 0) -> tuple[DataFrame, int]:
    """:func:`hot_key_join` of the distinct left rows, its rows numbered ``start``, ``start + 1``, ... in ``column``.

    Also returns the number after the last.  The joined rows can be many
    times the left rows, so only the left rows are stored, each with the number
    of the first row it gives.  The place of a right row among those of its
    key gives the rest.
    """
    nth = F.row_number().over(Window.partitionBy(right_key).orderBy(*right.columns)) - 1
    sizes = right.groupBy(right_key).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    met = hot_key_join(left, sizes, left_key, right_key, distinct_left=True)
    # One row for each joined row, so that the place of the first is known when the left row is stored.
    joined = met.select(*left.columns, "__n", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("__nth"))
    firsts = joined.withColumn("__mid", F.monotonically_increasing_id()).where("__nth = 0").drop("__nth")
    numbered, end = first_numbers(stabilize(firsts), F.col("__n"), "__first", start)
    rows = hot_key_join(numbered.select("__first", *left.columns), right.withColumn("__nth", nth), left_key, right_key)
    return rows.select((F.col("__first") + F.col("__nth")).alias(column), *left.columns, *right.columns), end
