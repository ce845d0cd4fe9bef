"""Declared constraints that Parquet tables do not enforce themselves.

``enforce_not_null`` turns a NULL in a required column into a task
failure inside the write itself (``raise_error``), so a bad row fails the
whole job before the commit and the table keeps its old contents.  The
audits report repeated keys and NULL counts with one aggregation per
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.identity import stabilize
from playmart.schemas import TableSpec


class ConstraintViolation(RuntimeError):
    """A write would break a declared NOT NULL requirement."""


def enforce_not_null(df: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Fail any row that has NULL in one of the spec's required columns."""
    required = [c for c in (columns or spec.required) if c in df.columns]
    if not required:
        return df
    out = []
    for c in df.columns:
        if c in required:
            msg = f"NOT NULL violated: {spec.name}.{c} is NULL"
            out.append(F.coalesce(F.col(c), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def not_null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per required column: table, column, n_null."""
    aggs = [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in spec.required]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in spec.required)
    return wide.selectExpr(
        f"'{spec.name}' AS table", f"stack({len(spec.required)}, {stacked}) AS (column, n_null)"
    ).select("table", "column", F.col("n_null").cast("bigint"))


def key_as_text(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values found in more than one row: table, key (as text), n_rows.

    Whole-number keys are first checked in blocks, so that unique ones are
    not moved one by one.
    """
    if isinstance(df.schema[key].dataType, T.IntegralType):
        df = _blocks_with_repeats(df, key)
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    return counted.select(
        F.lit(table).alias("table"),
        key_as_text(F.col(key), df.schema[key].dataType).alias("key"),
        F.col("n_rows"),
    )


def _blocks_with_repeats(df: DataFrame, key: str) -> DataFrame:
    """The key of all rows in blocks of 64 numbers in which some number repeats; NULLs are a block of their own."""
    block = F.shiftright(F.col(key).cast("bigint"), 6).alias("__block")
    # A block without repeats has as many rows as different bits set.
    bits = F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, cast(`{key}` & 63 AS int))")))
    seen = df.groupBy(block).agg(F.count(F.lit(1)).alias("n"), F.coalesce(bits, F.lit(1)).alias("n_keys"))
    repeats = stabilize(seen.where("n > n_keys").select("__block"))
    if repeats.isEmpty():
        return df.select(key).where(F.lit(False))
    return df.select(key, block).join(repeats.withColumnRenamed("__block", "__repeats"), F.col("__block").eqNullSafe(F.col("__repeats")), "left_semi")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
