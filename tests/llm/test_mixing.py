"""Source targets, word counts and repeats of the mix."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.llm import mixing


def filled(sizes, weights, most):
    """Share by weight, again and again, until no source is above its limit."""
    full, total = {}, sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        left, weight = total - sum(full.values()), sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not over:
            return [full[i] if i in full else left * weights[i] / weight for i in range(len(sizes))]
        full |= {i: most * sizes[i] for i in over}


def test_targets_and_copies(spark):
    sizes = {"a": 900, "b": 20, "c": 300, "é": 40, None: 60}
    rows = [(i, s, " ".join(["w"] * (1 + i % 7))) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    plan = mixing.mix_sources(docs, docs.columns, blocks=16, levels=3).cache()
    got = plan.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"))
    got = sorted(got.collect(), key=lambda r: (r.source is None, r.source or ""))
    expected = filled([r["size"] for r in got], [1, 2, 3, 1, 2], 3)
    # Documents stay whole, so a source may miss its target by half of the longest one, and by the rounding.
    assert all(abs(r.target - e) < 1e-6 and abs(r.taken - e) <= 7 / 2 + 0.5 for r, e in zip(got, expected))
    assert plan.where("taken % size <> 0").count() == 0
    assert plan.where("taken > 3 * size").count() == 0
    assert plan.where("taken <> aggregate(copies, 0L, (n, c) -> n + c.words)").count() == 0
    shards = plan.select(F.inline("copies")).groupBy("shard").count().collect()
    assert {r.shard for r in shards} == set(range(8))
    mixed = mixing.mixed_rows(plan)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in got)
    assert mixed.distinct().exceptAll(docs).count() == 0
    again = mixing.mix_sources(docs, docs.columns, blocks=16, levels=3)
    assert again.exceptAll(plan).count() == 0


def test_shards_share_every_source(spark):
    quotas = {0: 6400, 1: 800, 2: 1, 3: 0, 4: 3000}
    runs = mixing.shard_runs(spark.createDataFrame(list(quotas.items()), "number int, blocks bigint"), 3, 7).collect()
    by_shard = {k: sum(r.blocks for r in runs if r.shard == k) for k in range(8)}
    assert max(by_shard.values()) - min(by_shard.values()) <= 1
    for number, quota in quotas.items():
        own = sorted((r.first, r.blocks) for r in runs if r.number == number)
        assert sum(n for _, n in own) == quota and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        # Drawing an eighth of all blocks without replacement: the spread of a hypergeometric count.
        total, eighth = sum(quotas.values()), sum(quotas.values()) / 8
        deviation = (eighth * quota / total * (1 - quota / total) * (total - eighth) / (total - 1)) ** 0.5
        assert all(abs(n - quota / 8) < 5 * deviation + 1 for _, n in own)


def test_long_documents_stay_whole(spark):
    # Line breaks and most of a source's words in one document.
    texts = {("a", 0): "one\ntwo\n" * 400, ("a", 1): "x  y", ("b", 2): "p\tq " * 300, ("c", 3): "r s\n" * 500}
    docs = spark.createDataFrame([(i, s, t) for (s, i), t in texts.items()], "doc_id bigint, source string, text string")
    plan = mixing.mix_sources(docs, docs.columns).cache()
    mixed = mixing.mixed_rows(plan).collect()
    assert mixed and all(r.text == texts[r.source, r.doc_id] for r in mixed)
    by_source = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"))
    assert by_source.where("abs(taken - target) > most / 2 + 0.5").count() == 0


def test_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs.where("doc_id < 3")).agg(F.sum("taken")).first()[0] == 0
    assert mixing.mix_sources(no_docs).count() == 0
