"""The stages one after the other on stored made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_do_what_they_decide(spark, tmp_path):
    rng = random.Random(8)
    draw = lambda n: " ".join("".join(rng.choices(["the", "ing", "a", "sh", "on"], k=rng.randrange(1, 5))) for _ in range(n)) + "."
    texts = {i: draw(rng.randrange(40, 90)) for i in range(300)}
    labels = {i: 1 for i in range(300)}
    for i in range(300, 380):
        texts[i], labels[i] = draw(60).upper().replace(" ", "!! "), 0
    item = draw(20)
    secret = "password=" + "Ab3" * 6  # made up
    texts |= {500: texts[1], 501: texts[1] + " more", 502: draw(30) + " " + item, 503: draw(50) + " " + secret, 504: None}
    source = lambda i: None if i % 11 == 0 else f"s{i % 3}"
    docs = [(i, t, "en", source(i), len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, found string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, q in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, distinct, clean, safe, mixed = kept
    assert set(range(300)) - good == set() and good & set(range(300, 380)) == set()
    assert good - distinct == {500, 501} and distinct - clean == {502} and clean == safe
    assert mixed <= safe and docs.where(F.col("text").contains("Ab3Ab3") | (F.length("text") != F.col("n_chars"))).count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    other = " ".join(f"v{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, other), (3, text), (3, "a text of its own under an id used twice"), (4, None), (4, None), (5, " "), (5, " "), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.distinct_documents(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, text), (2, other), rows[4], (4, None), (5, " "), (6, None)], key=str)
