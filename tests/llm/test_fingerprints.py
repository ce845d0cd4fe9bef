"""Fingerprints: equal texts agree, edited ones stay close, unrelated ones do not."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from playmart.llm import fingerprints as fp


def test_document_frequencies_equal_a_count(spark, odd_docs):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    count = Counter(w for r in odd_docs.collect() for w in set(re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))))
    expected = sorted(count.values())
    assert sorted(r.documents for r in fp.document_frequencies(odd_docs).collect()) == expected


def test_likeness_follows_shared_terms(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = [f"t{i}" for i in range(3000)]
    texts = [" ".join(rng.sample(words, 120)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lexicon = fp.band_lexicon(docs)
    assert 2900 < len(lexicon) <= 3000
    half = [" ".join(a.split()[:60] + b.split()[:60]) for a, b in zip(texts, texts[1:])]
    marks, edited = fp.fingerprints(pa.array(texts), lexicon), fp.fingerprints(pa.array(half), lexicon)
    assert marks == fp.fingerprints(pa.array([t.upper() + "  " for t in texts]), lexicon)
    near, other = fp.likeness(marks[:-1], edited), fp.likeness(marks[:-1], marks[1:])
    assert 0.25 < near.mean() < 0.45 and other.mean() < 0.15 and (fp.likeness(marks, marks) == 1).all()
    odd = {r[0]: r[1] for r in fp.document_fingerprints(odd_docs, lexicon).select("row.doc_id", "found").collect()}
    assert odd[0] == odd[1] == odd[2] == "00" * fp.SUBSETS and odd[3] != odd[7]
    assert len(fp.band_lexicon(no_docs)) == 0
