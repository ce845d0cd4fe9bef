"""Benchmark matches against a plain search over all word windows."""

from __future__ import annotations

import random
import re

from playmart.llm.decontamination import covered, find_benchmark_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, window=10):
    out = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(window, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[k : k + n]:
                        hit.update(range(at, at + n))
                        ids.add(item)
        out.append((len(own), len(hit), sorted(ids)))
    return out


def found(spark, docs, items, **kw):
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = find_benchmark_items(docs, bench, **kw).select("row.doc_id", "found.*").collect()
    return rows


def test_equals_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c", "é", "7", "dd"]
    draw = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(f"i{k}", draw(n)) for k, n in enumerate([3, 4, 9, 10, 11, 14, 25, 1])] + [("i9", "zz"), ("none", ""), ("null", None), ("i0", draw(12))]
    texts = [draw(rng.randrange(0, 60)) for _ in range(60)] + [draw(9) + " " + items[6][1].upper() + " " + items[5][1], None, "", "zz", items[3][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for kw in ({}, {"block_bytes": 60}):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found(spark, docs, items, **kw)}
        assert [got[i] for i in range(len(texts))] == plain_search(texts, items)


def test_matches_give_longest_passages(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, "x y " + passage + " z")], "doc_id bigint, text string")
    (row,) = found(spark, docs, [("p", passage)])
    assert [tuple(m) for m in row.matches] == [("p", 2, 15)]


def test_odd_rows(spark, odd_docs, no_docs):
    assert len(found(spark, odd_docs, [("a", "word")])) == odd_docs.count()
    assert all(r.n_hit == 0 for r in found(spark, odd_docs, []))
    assert found(spark, no_docs, [("a", "word")]) == []


def test_covered_counts_overlaps_once():
    assert covered([(5, 9), (0, 3), (1, 6)]) == 9
