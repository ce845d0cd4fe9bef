"""Numbering, streams and model features do not depend on how rows are stored or split."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart import entrypoints as ep
from playmart.operators.identity import with_identity
from playmart.sources.tables import staging_events


def test_numbers_stay_dense_when_reads_are_split_differently(spark):
    numbered = with_identity(spark.range(20_000).repartition(7), "n", start=5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        row = numbered.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("id")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tuple(row) == (20_000, 20_000, 5, 20_004, 20_000)
    assert with_identity(spark.range(0), "n").count() == 0


def test_streams_read_tables_in_part_files(spark, sf_tiny, tmp_path):
    events = spark.read.parquet(f"{sf_tiny}/log_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/log_events.parquet")
    expected = sorted(map(tuple, ep.stream_play_counts(spark, sf_tiny).collect()))
    assert expected and sorted(map(tuple, ep.stream_play_counts(spark, str(tmp_path)).collect())) == expected
