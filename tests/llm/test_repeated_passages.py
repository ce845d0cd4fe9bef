"""Removed passages against a plain search for every window in all earlier documents."""

from __future__ import annotations

import hashlib
import random

from playmart.llm.repeated_passages import remove_repeats


def plain_removal(texts, length):
    """``texts`` by id, ascending."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        windows = [raw[k : k + length] for k in range(len(raw) - length + 1)]
        gone = set().union(*[range(k, k + length) for k, w in enumerate(windows) if w in seen])
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(raw), len(gone), runs, hashlib.sha256(kept).hexdigest())
        seen.update(windows)
    return out


def digest(rows):
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in rows}


def test_equals_plain_search(spark):
    rng = random.Random(11)
    draw = lambda n: "".join(rng.choice(["ab", "é", "c ", "xyz", "0"]) for _ in range(n))
    shared = [draw(n) for n in (20, 30, 31, 60, 200)] + ["z" * 130, "na" * 60]
    texts = {}
    for i in rng.sample(range(-50, 1000), 150):
        texts[i] = "".join(rng.choice([draw(rng.randrange(30)), rng.choice(shared), rng.choice(shared)[3:50]]) for _ in range(rng.randrange(5)))
    texts |= {2001: texts[min(texts)], 2002: None, 2003: "", 2004: shared[4], 2005: shared[4]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    for length in (50, 33, 10):
        assert digest(remove_repeats(docs, length=length).collect()) == plain_removal(texts, length)


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    gone = {r.doc_id: sum(s.end - s.start for s in r.spans) for r in rows}
    assert all(gone[i] == 0 for i in (0, 1, 2, 3, 5, 6, 7, 8))
    size = {r.doc_id: r.n_bytes for r in rows}
    assert gone[4] == size[4] and gone[9] == size[8] and size[0] == 0
    assert remove_repeats(no_docs).count() == 0
