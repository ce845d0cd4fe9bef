"""Ordered per-key sequences without one task per key.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a listener (or bot) holding a large share of the log would stall
the job.  These helpers split each key's rows into order buckets
(``bucket`` must be non-decreasing along the order, e.g. ``ts div 1h``):

1. windows run within (key, bucket) only;
2. one summary row per (key, bucket) carries what the next bucket needs
   (its last values, its count of flags);
3. a window over the summaries (one row per key and bucket, bounded by the
   time span rather than by the data) passes that state forward;
4. the summaries join back on (key, bucket).

Results equal those of the single whole-key window.

Rows are partitioned once, on non-NULL stand-ins of the key and bucket
columns (a value with NULL replaced, plus an is-NULL flag), and every step
reuses those columns: the windows, the summary aggregation and the
join-back all keep the same partitioning, so only the small summaries
move again, and a second helper applied to the result adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__seq_b"


def _filler(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast(data_type)
    return F.lit(0).cast(data_type)


def prepare(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """Add the non-NULL key and bucket stand-ins the helpers partition on."""
    if _BUCKET in df.columns:
        return df
    out = df.withColumn("__seq_braw", bucket)
    for k in keys:
        out = out.withColumn(f"__seq_k_{k}", F.coalesce(F.col(k), _filler(df.schema[k].dataType))).withColumn(
            f"__seq_z_{k}", F.col(k).isNull()
        )
    out = out.withColumn(_BUCKET, F.coalesce(F.col("__seq_braw"), F.lit(0).cast("bigint"))).withColumn(
        "__seq_bz", F.col("__seq_braw").isNull()
    )
    return out.drop("__seq_braw")


def _key_cols(keys: list[str]) -> list[str]:
    return [c for k in keys for c in (f"__seq_k_{k}", f"__seq_z_{k}")]


def _part_cols(keys: list[str]) -> list[str]:
    return _key_cols(keys) + ["__seq_bz", _BUCKET]


def _bucket_order(descending: bool = False) -> list[Column]:
    # NULL buckets sort first in an ascending order and last in a descending one.
    if descending:
        return [F.asc("__seq_bz"), F.desc(_BUCKET)]
    return [F.desc("__seq_bz"), F.asc(_BUCKET)]


def drop_prepared(df: DataFrame) -> DataFrame:
    """Remove the stand-in columns added by :func:`prepare`."""
    return df.drop(*[c for c in df.columns if c.startswith("__seq_")])


def with_previous(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[str],
    columns: list[str],
    prefix: str = "prev_",
    descending: bool = False,
) -> DataFrame:
    """Add ``prev_<c>``: column ``c`` of the previous row of the same key in ``order``.

    With ``descending`` the order runs backwards (largest first), so the
    previous row is the following one in ascending order; the order
    columns must then hold no NULLs.  The result keeps the stand-in
    columns; select the columns you need, or call :func:`drop_prepared`.
    """
    rows = prepare(df, keys, bucket)
    part = _part_cols(keys)
    sort = [F.desc(o) for o in order] if descending else [F.col(o) for o in order]
    local_w = Window.partitionBy(*part).orderBy(*sort)
    rows = rows.withColumn("__seq_rn", F.row_number().over(local_w))
    for c in columns:
        rows = rows.withColumn(f"__seq_lag_{c}", F.lag(c).over(local_w))
    value = F.struct(*[F.col(c) for c in columns])
    position = F.struct(*[F.col(o) for o in order])
    last = F.min_by(value, position) if descending else F.max_by(value, position)
    summary = rows.groupBy(*part).agg(last.alias("__seq_last"))
    sum_w = Window.partitionBy(*_key_cols(keys)).orderBy(*_bucket_order(descending))
    summary = summary.select(*part, F.lag("__seq_last").over(sum_w).alias("__seq_carry"))
    joined = rows.join(summary, part)
    for c in columns:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("__seq_rn") == 1, F.col(f"__seq_carry.{c}")).otherwise(F.col(f"__seq_lag_{c}")),
        )
    return joined.drop("__seq_rn", "__seq_carry", *[f"__seq_lag_{c}" for c in columns])


def with_running_count(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[str],
    flag: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` = 1 up to and including this one."""
    rows = prepare(df, keys, bucket)
    part = _part_cols(keys)
    local_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__seq_local", F.sum(flag).over(local_w))
    summary = rows.groupBy(*part).agg(F.sum(flag).alias("__seq_flags"))
    before_w = Window.partitionBy(*_key_cols(keys)).orderBy(*_bucket_order()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.select(*part, F.coalesce(F.sum("__seq_flags").over(before_w), F.lit(0)).alias("__seq_before"))
    joined = rows.join(summary, part)
    return joined.withColumn(out, (F.col("__seq_before") + F.col("__seq_local")).cast("int")).drop(
        "__seq_local", "__seq_before"
    )


def with_next(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[str],
    columns: list[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<c>``: column ``c`` of the following row of the same key in ``order``.

    Order columns must hold no NULLs.
    """
    return with_previous(df, keys, bucket, order, columns, prefix, descending=True)
