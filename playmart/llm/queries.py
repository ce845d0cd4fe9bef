"""The corpus operators applied to the tables of a source folder.

Each function takes the session and the folder that holds one Parquet
dataset per table, works on every row of its table and returns one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    decontamination,
    language,
    mixing,
    page_text,
    quality,
    ranked_search,
    repeated_passages,
    secret_scan,
    similarity_join,
    sketch_groups,
)
from playmart.operators.identity import stabilize
from playmart.sources.tables import table_path


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table of the source folder, as it is stored."""
    return spark.read.parquet(table_path(source_dir, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the third that models are tested on and never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document would be labelled good: doc_id, held_out, score, predicted."""
    described = stabilize(quality.document_statistics(read(spark, source_dir, "documents")))
    labels = read(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    known = described.select(F.col("row.doc_id").alias("doc_id"), F.col("found").alias("stats")).join(labels, "doc_id")
    model = quality.fit(known.select("stats", F.col("quality").alias("label")))
    return quality.chance_of_good(described, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mix_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    plan = mixing.mix_sources(read(spark, source_dir, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", "taken", F.size("copies").alias("n_copies"), F.col("copies.shard").alias("shards"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document: counts, a digest of the base kinds' spans, and all spans."""
    found = secret_scan.find_secrets(read(spark, source_dir, "documents"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return found.select("row.doc_id", *[count(k) for k in kinds], F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document: doc_id, held_out, lang_pred, score."""
    docs = read(spark, source_dir, "documents")
    network = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, network)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document shares with the benchmark: word counts, items found and their digest."""
    found = decontamination.find_benchmark_items(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars."""
    found = page_text.extract_main_text(read(spark, source_dir, "pages"))
    return found.select("row.page_id", "row.url", F.col("found").alias("text"), F.length("found").cast("bigint").alias("n_chars"))


def shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that links of 90% shared three-word shingles connect."""
    return similarity_join.near_duplicate_groups(read(spark, source_dir, "documents"), words=3, percent=90)


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing passages of 50 bytes that earlier documents have leaves of each document."""
    found = repeated_passages.remove_repeats(read(spark, source_dir, "documents"), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return ranked_search.ranked_search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that links of 80% shared word pairs connect, and which document of each group stays."""
    found = sketch_groups.sketch_groups(read(spark, source_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
