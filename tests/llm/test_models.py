"""Quality scores and languages: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playmart.llm import language, quality

SYLLABLES = {"xa": ["the", "ing", "wh", "and", "sh"], "xb": ["der", "sch", "ung", "ü", "ei"], "xc": ["que", "eau", "é", "la", "oi"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)) + "."


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, lang, sentence(rng, lang, rng.randrange(5, 200))) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    network = language.fit(docs.where("doc_id % 3 <> 1"))
    got = language.identify(docs.where("doc_id % 3 = 1"), network, ["lang"]).agg(F.avg((F.col("row.lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert got > 0.97
    odd = {r.doc_id: r.lang for r in language.identify(odd_docs, network).select("row.doc_id", "found.lang").collect()}
    assert [odd[i] for i in (0, 1, 2, 6)] == ["und"] * 4 and odd[7] in SYLLABLES
    assert language.fit(no_docs) is None
    assert {r.lang for r in language.identify(odd_docs, None).select("found.lang").collect()} == {"und"}


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    good = lambda: sentence(rng, "xa", rng.randrange(10, 150))
    bad = lambda: rng.choice([good().upper().replace(" ", "!! "), " ".join(["spam"] * rng.randrange(20, 90)), good().replace(" ", " | ")])
    rows = [(i, i % 4 != 0, good() if i % 4 else bad()) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, label boolean, text string")
    stats = quality.document_statistics(docs, ["doc_id", "label"])
    known = stats.where("row.doc_id % 3 <> 1").select(F.col("found").alias("stats"), F.col("row.label").cast("int").alias("label"))
    model = quality.fit(known)
    scored = quality.chance_of_good(stats.where("row.doc_id % 3 = 1"), model)
    assert scored.agg(F.avg((F.col("row.label") == (F.col("score") >= 0.5)).cast("int"))).first()[0] > 0.95
    odd = quality.chance_of_good(quality.document_statistics(odd_docs), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.fit(quality.document_statistics(no_docs).select(F.col("found").alias("stats"), F.lit(1).alias("label"))) is None


def test_isotonic_pools_neighbours_that_fall():
    places, means = quality.isotonic([0, 1, 2, 3], [0.0, 0.6, 0.2, 1.0], [1, 1, 3, 1])
    assert means.round(3).tolist() == [0.0, 0.3, 1.0] and places.tolist() == [0, 1.75, 3]
