"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept
and the source folder, whose ``labels`` and ``benchmark`` tables some stages
use, and returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, mixing, quality, secret_scan, similarity_join
from playmart.llm.narrow_joins import join_texts
from playmart.llm.queries import read
from playmart.operators.identity import stabilize, with_identity


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date, if there is one."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    labels = read(spark, source_dir, "labels").select("doc_id", "quality")
    stats = quality.document_statistics(docs).select(F.col("row.doc_id").alias("doc_id"), F.col("found").alias("stats"))
    model = quality.fit(stabilize(stats.join(labels, "doc_id").select("stats", F.col("quality").alias("label"))))
    return quality.chance_of_good(quality.document_statistics(docs, docs.columns), model).where("score >= 0.5").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near duplicates.

    Rows are told apart by number, since ids may repeat.  Texts without words
    are copies only if their ids are the same too.
    """
    rows = with_identity(docs, "__row")
    groups = similarity_join.near_duplicate_groups(rows, "__row").withColumnRenamed("doc_id", "__row")
    ids = rows.select("__row", F.col("doc_id").alias("id"), F.when(F.btrim("text", F.lit(" \t\n\v\f\r")) == "", F.col("text")).alias("blank"))
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("id")), F.when(wordless, F.col("blank"))]
    found = stabilize(groups.join(ids, "__row").select("__row", "id", *[g.alias(f"by{i}") for i, g in enumerate(group)]))
    first = F.min(F.struct(F.col("id").isNull(), "id", "__row"))["__row"].alias("__row")
    kept = found.groupBy("by0", "by1", "by2").agg(first)
    left_out = stabilize(found.select("__row").join(kept, "__row", "left_anti"))
    return join_texts(rows, left_out, "__row", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_benchmark_items(docs, read(spark, source_dir, "benchmark"), docs.columns)
    return found.where("found.n_hit = 0").select("row.*")


def documents_without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    found = secret_scan.find_secrets(docs, docs.columns)
    masked = found.select(F.col("row").withField("text", secret_scan.redact("row.text", "found")).alias("row"))
    return _with_lengths(masked.select("row.*"))


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training mix: sources at their target weights, in shuffled shards."""
    return mixing.mixed_rows(mixing.mix_sources(docs, docs.columns))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", documents_without_secrets),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stabilize(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
