"""Reading stored source tables.

A source folder holds one Parquet dataset per table
(``<folder>/<name>.parquet``).  The loaded log and catalog tables are the
warehouse's staging tables; ``staging_events`` and ``staging_songs``
conform them to the staging schemas (column order and types) so that
every later step sees exactly the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.identity import stabilize
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Use every core on inputs stored in fewer splits than there are cores.

    A table held in one large row group is read by one task, and every
    operator up to the first shuffle (filters, the fan-out join, partial
    aggregation) would run in it.  A round-robin repartition spreads such
    input; tables stored in many files, the usual case at scale, already
    have enough splits and are left as read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table of the source folder, spread over the cores when small."""
    return spread(spark.read.parquet(table_path(source_dir, name)))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded activity log as ``staging_events``."""
    return conform(read_table(spark, source_dir, "log_events"), STAGING_EVENTS)


def staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded song catalog as ``staging_songs``."""
    return conform(read_table(spark, source_dir, "song_catalog"), STAGING_SONGS)


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log lines not yet loaded: file_path, line_no, line."""
    return read_table(spark, source_dir, "log_lines").select("file_path", "line_no", "line")


def song_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw catalog lines not yet loaded: file_path, line_no, line."""
    return read_table(spark, source_dir, "song_lines").select("file_path", "line_no", "line")


def jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load mapping: position, path."""
    return read_table(spark, source_dir, "log_jsonpaths").select("position", "path")


def jsonpaths_file(spark: SparkSession, path: str) -> DataFrame:
    """The load mapping from a JSON file with a list of ``jsonpaths``: position, path."""
    mapping = spark.read.schema("jsonpaths array<string>").json(path, multiLine=True)
    return mapping.select(F.posexplode("jsonpaths").alias("position", "path"))


def read_json_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Raw JSON-lines files under a prefix, nested folders included.

    Returns file_path, line_no (1-based within its file) and line.  Large
    files are split among tasks.  A line's number is its place in its split
    plus the lines of the file's earlier splits.
    """
    read = (
        spark.read.option("recursiveFileLookup", "true")
        .text(prefix, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
    )
    # Written once, so that the places stay the same for both uses.
    lines = stabilize(read)
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_path", "split"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line")
