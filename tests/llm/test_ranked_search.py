"""Ranked search against scoring every document, in plain Python and in SQL."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb

from playmart.llm import ranked_search
from playmart.llm.queries import lexical_search
from playmart.llm.ranked_search import RANKED_SEARCH_SQL

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 75 + 25 * sum(c.values()) * len(counts) // total
            weigh = lambda w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
            scored.append((-sum(weigh(w) * (10**9 * c[w] // (1000 * c[w] + 12 * length)) for w in words(text) if w in c), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return out


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [rng.choice("abcdeé漢") + rng.choice("xyzXYZ") + str(k % 7) for k in range(120)]
    draw = lambda n: " ".join(vocabulary[min(119, int(rng.expovariate(0.05)))] for _ in range(n))
    docs = [(i, draw(rng.choice([0, 1, 3, 20, 60]))) for i in range(900)] + [(1000, None), (1001, " ., "), (1002, vocabulary[0] * 2)]
    docs += [(2000 + i, docs[5][1]) for i in range(40)]
    items = [(i, draw(rng.randrange(1, 12))) for i in range(25)] + [(50, None), (51, ""), (52, "unknown words"), (53, docs[5][1])]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    search = lambda **more: {tuple(r) for r in ranked_search.ranked_search(table, asked, k=7, **more).collect()}
    expected = plain_search(docs, items, 7)
    assert search() == expected
    assert search(pass_bytes=300) == expected
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 150)
    assert search() == expected


def test_blocks_are_skipped():
    import numpy as np

    rng = np.random.default_rng(4)
    n_words, docs = 400, 3000
    sizes = rng.integers(5, 30, docs)
    terms = np.concatenate([np.sort(rng.choice(n_words, n, replace=False)) for n in sizes]).astype(np.int32)
    scores = rng.integers(1, 1000, len(terms)) * (1 + terms.astype(np.int64))
    shard = ranked_search.Shard(np.arange(docs), np.append(0, np.cumsum(sizes)), terms, scores, n_words)
    scored = []
    score = shard.score
    shard.score = lambda some, asked: scored.append(len(some)) or score(some, asked)
    found = shard.search(np.array([5, 390, 399]), np.ones(3, int), (np.empty(0, int), np.empty(0, int)), 5)
    holders = np.unique(np.concatenate([shard.postings[shard.lists[t] : shard.lists[t + 1]] for t in (5, 390, 399)]))
    asked = np.zeros(n_words, int)
    asked[[5, 390, 399]] = 1
    every = score(holders, asked)
    first = np.lexsort((shard.ids[holders], -every))[:5]
    assert found[0].tolist() == every[first].tolist() and found[1].tolist() == shard.ids[holders][first].tolist()
    assert sum(scored) < len(holders) / 2


def test_equals_sql(spark, sf_tiny):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf_tiny, table)}.parquet')")
    assert {tuple(r) for r in lexical_search(spark, sf_tiny).collect()} == set(con.execute(RANKED_SEARCH_SQL).fetchall())


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "eleven", "x"), (1, "eleven", "x"), (2, None, "x")], "item_id int, text string, score string")
    assert [(r.doc_id, r["rank"]) for r in ranked_search.ranked_search(odd_docs, items).orderBy("rank").collect()] == [(3, 1), (3, 2), (4, 3)]
    assert ranked_search.ranked_search(no_docs, items).count() == 0
    assert ranked_search.ranked_search(odd_docs, items.limit(0)).count() == 0
