"""What the raw source files hold, before or beside a load.

``source_inventory`` counts files and lines per source prefix,
``json_key_drift`` compares the keys records carry with the keys the
load mapping knows, and ``late_log_records`` measures how far records
sit in files dated after their own day.  All three are aggregations over
the raw lines; none loads anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.functions.json_values import parse_document, single_object_reason
from playmart.operators.identity import stabilize
from playmart.sources import json_load as jl


def source_inventory(*line_tables: DataFrame) -> DataFrame:
    """Files and lines per prefix (first segment of the file path).

    Files in deeper folders, such as retried uploads, count under their
    prefix; the same content under two paths counts as two files.
    """
    lines = line_tables[0]
    for more in line_tables[1:]:
        lines = lines.unionByName(more)
    prefixed = lines.select(F.substring_index("file_path", "/", 1).alias("prefix"), "file_path")
    # Count per file first: the two-level aggregation keeps a prefix that
    # holds most files from landing in one task.
    per_file = prefixed.groupBy("prefix", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_lines")
    )


def files_under(spark, prefixes: dict[str, str]) -> DataFrame:
    """Files and bytes under each named prefix of raw storage, nested folders included.

    Uses the binary-file source with only ``path`` and ``length`` selected,
    so file contents are never read.  Empty files are skipped by the source.
    Returns prefix, n_files, n_bytes.
    """
    frames = None
    for name, path in prefixes.items():
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select(F.lit(name).alias("prefix"), "path", "length")
        )
        frames = listed if frames is None else frames.unionByName(listed)
    return frames.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes")
    )


def json_key_drift(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Mapped keys that lines leave out, and keys the mapping does not know.

    Over lines holding exactly one JSON object; top-level keys compared
    exactly.  Returns key, kind ('missing' or 'unknown'), n_lines, n_files.
    """
    mapped = [jl.key_of_path(p) for p in jl.mapping_paths(jsonpaths)]
    mapped_arr = F.array(*[F.lit(k) for k in mapped if k is not None])
    docs = lines.select("file_path", "line", parse_document(F.col("line")).alias("doc"))
    ok = docs.where(single_object_reason(F.col("line"), F.col("doc")).isNull())
    keyed = ok.select("file_path", F.array_distinct(F.json_object_keys("line")).alias("keys"))
    missing = keyed.select(
        "file_path", F.explode(F.array_except(mapped_arr, F.col("keys"))).alias("key"), F.lit("missing").alias("kind")
    )
    unknown = keyed.select(
        "file_path", F.explode(F.array_except(F.col("keys"), mapped_arr)).alias("key"), F.lit("unknown").alias("kind")
    )
    per_file = missing.unionByName(unknown).groupBy("key", "kind", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("key", "kind").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


def file_date(file_path) -> F.Column:
    """The date YYYY-MM-DD that begins a file's name."""
    name = F.substring_index(file_path, "/", -1)
    return F.to_date(F.substring(name, 1, 10), "yyyy-MM-dd")


def late_log_records(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Per log file: accepted records, late records and the largest lateness in days."""
    # Written before the filter, which would parse each line again.
    parsed = stabilize(jl.parse_log_lines(lines, jl.mapping_paths(jsonpaths)).select("file_path", "ts", "reason"))
    ok = parsed.where(F.col("reason").isNull()).select(
        "file_path", file_date(F.col("file_path")).alias("file_date"), tf.day_of("ts").alias("d")
    )
    late = F.col("d") < F.col("file_date")
    return ok.groupBy("file_path", "file_date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max(F.when(late, F.datediff("file_date", "d"))).cast("int").alias("max_days_late"),
    )
