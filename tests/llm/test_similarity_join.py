"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from playmart.llm.components import connected_components
from playmart.llm.similarity_join import linked_sets, near_duplicate_groups


def plain_groups(texts, words, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def some_texts(rng):
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]
    texts = [" ".join(draw(rng.randrange(0, 12))) for _ in range(60)]
    for _ in range(12):
        base = draw(rng.randrange(12, 120))
        for _ in range(rng.randrange(1, 14)):
            own = list(base)
            for _ in range(rng.randrange(0, 5)):
                own[rng.randrange(len(own))] = rng.choice(["new", "NEW", "other"])
            texts.append(" ".join(own[rng.randrange(3) :]))
    return texts + [texts[-1].upper(), None, ""]


def test_equals_all_pairs(spark):
    texts = some_texts(random.Random(7))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for words, percent in ((3, 90), (5, 80)):
        for shingles in (4_000_000, 700):  # the second splits families into blocks
            got = near_duplicate_groups(docs, words=words, percent=percent, family_shingles=shingles)
            assert {r[0]: (r[1], r[2]) for r in got.collect()} == plain_groups(texts, words, percent)


def test_links_connect_close_copies_once():
    rng = np.random.default_rng(1)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.sort(np.append(base[rng.permutation(200)[:195]], np.uint64(1000 + i))) for i in range(300)]
    assert len(linked_sets(np.arange(300), sets, 90)) == 299


def test_components_of_chains(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 300)
    links = [(a, b) for k in range(0, 300, 100) for a, b in zip(names[k : k + 99], names[k + 1 : k + 100])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: min(names[k : k + 100]) for k in range(0, 300, 100) for n in names[k : k + 100]}


def test_odd_rows(spark, odd_docs, no_docs):
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(odd_docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    assert near_duplicate_groups(no_docs).count() == 0
