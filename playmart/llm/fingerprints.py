"""I-Match fingerprints of documents from corpus statistics.

Only terms whose inverse document frequency lies in a chosen band say what
a document is about: commoner ones are everywhere, rarer ones are often
typing errors.  The lexicon of these terms is dealt at random into
subsets.  For each subset, the document's distinct terms in it are sorted
and hashed, so one changed term changes one hash and leaves the others.

The lexicon cannot outgrow memory: a term in at least a share ``s`` of
all documents is one of at most (distinct terms per document) / ``s``,
however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate
from playmart.llm.text_arrays import SPACE_SEPARATED, mix, slices, text_bytes, word_hashes

SUBSETS = 256
#: Bounds of the band, as natural logarithms of documents per document with the term.
LEAST_IDF, MOST_IDF = math.log(10), math.log(1000)


def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``term`` (a word's hash, A to Z lower-cased) and the number of documents that hold it."""

    def count(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch.column(0))
            terms = []
            for i, j in slices(offsets):
                hashes, _, _, bounds = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], SPACE_SEPARATED, True)
                terms += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            if terms:
                term, n = np.unique(np.concatenate(terms), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "documents"])

    texts = docs.select(F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents"))


def band_lexicon(docs: DataFrame, text: str = "text", least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> np.ndarray:
    """Sorted hashes of the terms whose inverse document frequency lies in the band."""
    total = docs.count()
    low, high = total / math.exp(most_idf), total / math.exp(least_idf)
    rows = document_frequencies(docs, text).where(F.col("documents").between(low, high)).select("term").toArrow()
    return np.sort(rows["term"].to_numpy().view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """The fingerprint of each text: two hexadecimal digits for each subset of the lexicon.

    ``00`` stands for a subset of which the text has no term.  A text
    without any term of the lexicon is described by all its words, and a
    text without words has zeros only.
    """
    raw, offsets = text_bytes(texts)
    out: list[str] = []
    for i, j in slices(offsets):
        hashes, _, _, bounds = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], SPACE_SEPARATED, True)
        if len(lexicon):
            inside = lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes
        else:
            inside = np.zeros(len(hashes), bool)
        table = np.zeros((j - i, SUBSETS), np.uint64)
        for d, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = hashes[a:b][inside[a:b]] if inside[a:b].any() else hashes[a:b]
            if len(own):
                terms = mix(np.unique(own))
                subset = (terms % np.uint64(SUBSETS)).astype(np.intp)
                order = np.argsort(subset, kind="stable")
                first = np.flatnonzero(np.diff(subset[order], prepend=-1))
                # Sorted terms, each weighted by nothing but itself: equal sets have equal sums.
                sums = np.add.reduceat(mix(terms[order]), first)
                table[d, subset[order][first]] = mix(sums) % np.uint64(255) + np.uint64(1)
        digits = table.astype(np.uint8).tobytes().hex()
        out += [digits[k : k + 2 * SUBSETS] for k in range(0, len(digits), 2 * SUBSETS)]
    return out


def likeness(one: Sequence[str], other: Sequence[str]) -> np.ndarray:
    """How alike the term sets behind two fingerprints are, from 0 to 1, pair by pair.

    The shares of subsets that differ, and that either text uses, estimate
    how many terms differ and how many there are.
    """
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, SUBSETS) for x in (one, other))
    differ, used = (a != b).sum(1), ((a > 0) | (b > 0)).sum(1)
    terms = lambda n: -np.log1p(-np.minimum(n, SUBSETS - 0.5) / SUBSETS)
    return np.where(differ == 0, 1.0, np.clip(1 - terms(differ) / terms(np.maximum(used, 1)), 0, 1))


def document_fingerprints(docs: DataFrame, lexicon: np.ndarray, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``row`` (the columns in ``keep``) and ``found``, the fingerprint of the whole text (null: empty)."""
    return annotate(docs, text, keep, "string", lambda texts: fingerprints(texts, lexicon))
