"""Groups found with odd sketches against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from playmart.llm import sketch_groups as sg
from tests.llm.test_similarity_join import plain_groups, some_texts


def groups(docs, **more):
    return {r[0]: (r[1], r[2]) for r in sg.sketch_groups(docs, **more).collect()}


def test_equals_all_pairs(spark):
    texts = some_texts(random.Random(9))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for words, percent in ((2, 80), (5, 85)):
        assert groups(docs, words=words, percent=percent) == plain_groups(texts, words, percent)


def test_large_families_in_blocks(spark):
    """Chains of copies, each a little further from the first, in families of many blocks."""
    rng = random.Random(4)
    texts = []
    for _ in range(3):
        now = [str(rng.randrange(10_000)) for _ in range(80)]
        for k in range(40):
            texts.append(" ".join(now))
            now[rng.randrange(80)] = f"new{k}"
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert groups(docs, words=2, task_bytes=3_000) == plain_groups(texts, 2, 80)


def sets_with_overlap(rng, share, size=200):
    union = rng.integers(0, 1 << 63, size).astype(np.uint64)
    both = round(share * size)
    rest = (size - both) // 2
    return np.unique(union[: both + rest]), np.unique(np.append(union[:both], union[both + rest :]))


def test_sketches_and_bands_tell_overlap():
    rng = np.random.default_rng(2)
    most = sg.most_odd_bits(80)
    found = {}
    for share in (0.2, 0.8):
        pairs = [sg.samples(list(sets_with_overlap(rng, share))) for _ in range(400)]
        odd = [int(np.bitwise_count(np.bitwise_xor(*sg.odd_sketches(p))).sum()) for p in pairs]
        bands = [int((np.equal(*sg.band_hashes(p))).sum()) for p in pairs]
        found[share] = np.array(odd), np.array(bands)
    assert (found[0.8][0] <= most).all() and (found[0.2][0] > most).mean() > 0.99
    # Each band is shared with a chance of 0.8 ** 4.
    assert found[0.8][1].min() > 0 and abs(found[0.8][1].mean() - sg.BANDS * 0.8**4) < 1


def test_odd_rows(spark, odd_docs, no_docs):
    assert {i: c for i, (_, c) in groups(odd_docs).items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    assert sg.sketch_groups(odd_docs).count() == odd_docs.count()
    assert sg.sketch_groups(no_docs).count() == 0
    with pytest.raises(ValueError):
        sg.sketch_groups(no_docs, percent=50)
