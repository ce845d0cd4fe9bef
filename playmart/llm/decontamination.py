"""Finding benchmark items inside training documents with suffix arrays.

Each task builds suffix arrays over the words of its documents, shard by
shard, and looks up every suffix of the benchmark in them by binary
search.  Suffixes are ordered through ``window`` words, which is as far as
a match needs to be told apart; longer verbatim matches show as matches
that continue at the next word.  Documents never leave their task, so the
search needs no shuffle however many documents share a passage.

Benchmarks are small beside a corpus.  They reach the tasks in blocks of a
bounded size, and a benchmark of several blocks takes as many searches
within the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate, quoted
from playmart.llm.text_arrays import ALPHANUMERIC, slices, text_bytes, word_hashes

BLOCK_BYTES = 16_000_000

RESULT = (
    "struct<n_words bigint, n_hit bigint, items array<string>, "
    "matches array<struct<item_id string, start int, length int>>>"
)


class SuffixQueries:
    """The distinct word windows of some benchmark items, ready for binary search."""

    def __init__(self, item_ids: Sequence[str], texts: pa.Array, window: int):
        raw, offsets = text_bytes(texts)
        hashes, _, _, bounds = word_hashes(raw, offsets, ALPHANUMERIC, True)
        self.item_ids = np.array([str(x) for x in item_ids], object)
        self.window = window
        self.vocabulary = np.unique(hashes)
        self.width = ">u2" if len(self.vocabulary) < 65_000 else ">u4"
        codes = np.searchsorted(self.vocabulary, hashes) + 1
        keys, self.lengths, self.owners, self.places = [], [], [], []
        for item, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            length = min(window, b - a)
            for start in range(a, b - length + 1 if length else a):
                key = np.zeros(window, self.width)
                key[:length] = codes[start : start + length]
                keys.append(key.tobytes())
                self.lengths.append(length)
                self.owners.append(item)
                self.places.append(start - a)
        size = window * np.dtype(self.width).itemsize
        self.low = np.array(keys, f"S{size}")
        # A shorter item is a prefix: its matches end before the prefix filled up with the largest words.
        step = np.dtype(self.width).itemsize
        self.high = np.array([k[: n * step] + b"\xff" * (size - n * step) for k, n in zip(keys, self.lengths)], f"S{size}")
        self.lengths = np.array(self.lengths, np.int64)
        self.owners = np.array(self.owners, np.int64)
        self.places = np.array(self.places, np.int64)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window: word position and number of the window."""
        none = np.empty(0, np.int64)
        if not len(self.low) or not len(hashes):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        # One word that matches nothing ends each document, and enough of them end the last one.
        docs = len(bounds) - 1
        shift = np.repeat(np.arange(docs), np.diff(bounds))
        codes = np.zeros(len(hashes) + docs + self.window, self.width)
        codes[np.arange(len(hashes)) + shift] = known
        # Only suffixes whose first words all occur in the benchmark can match.
        least = int(self.lengths.min())
        filled = np.concatenate([[0], np.cumsum(codes != 0)])
        starts = np.flatnonzero(filled[least:] - filled[:-least] == least)
        starts = starts[starts <= len(codes) - self.window]
        if not len(starts):
            return none, none
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.window)[starts]
        suffixes = np.ascontiguousarray(windows).view(self.low.dtype).ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        left = np.searchsorted(suffixes, self.low, "left")
        right = np.searchsorted(suffixes, self.high, "right")
        found = np.flatnonzero(right > left)
        counts = (right - left)[found]
        query = np.repeat(found, counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = starts[np.repeat(left[found], counts) + inside]
        separators = bounds[1:] + np.arange(docs)
        return places - np.searchsorted(separators, places), query


def _matches(queries: SuffixQueries, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple]:
    """Per document (number of words, hit words, matches as (item, start, length))."""
    places, query = queries.search(hashes, bounds)
    lengths, sizes = queries.lengths[query], np.diff(bounds)
    size = len(hashes) + 1
    marks = np.bincount(places, minlength=size) - np.bincount(places + lengths, minlength=size)
    hit = np.concatenate([[0], np.cumsum(np.cumsum(marks[:-1]) > 0)])
    out = [[int(n), int(hit[b] - hit[a]), []] for n, a, b in zip(sizes, bounds[:-1], bounds[1:])]
    # Windows of one item that follow each other in both texts are one longer match.
    item, line = queries.owners[query], places - queries.places[query]
    order = np.lexsort((places, line, item))
    places, lengths, item, line = places[order], lengths[order], item[order], line[order]
    if len(places):
        new = np.ones(len(places), bool)
        new[1:] = (item[1:] != item[:-1]) | (line[1:] != line[:-1]) | (places[1:] != places[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(places)) - 1
        docs = np.searchsorted(bounds, places[first], "right") - 1
        for d, i, a, b in zip(docs, item[first], places[first], places[last] + lengths[last]):
            out[d][2].append((queries.item_ids[i], int(a - bounds[d]), int(b - a)))
    return out


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> list[SuffixQueries]:
    """The benchmark's windows in blocks of about ``block_bytes`` of text each."""
    items = benchmark.select(
        F.coalesce(F.col(quoted(item_id)).cast("string"), F.lit("")).alias("item"), F.col(quoted(text)).cast("string").alias("text")
    ).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(total) // block_bytes
    blocks = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().orderBy("item", "text").toArrow()
        blocks.append(SuffixQueries(rows["item"].to_pylist(), rows["text"].combine_chunks(), window))
    return blocks


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark what each document shares with the items of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with
    A to Z lower-cased.  An item matches where ``window`` of its words occur
    in a row; an item of fewer words matches where all of them do.

    Returns ``row`` (the columns in ``keep``) and ``found``: ``n_words``,
    ``n_hit`` (words inside a match), ``items`` (distinct ids, sorted as
    strings) and ``matches`` (item, first word and length in words of each
    longest verbatim match).  A null or empty text has no words and no
    match, and so has every document if the benchmark is empty.  Items
    without an id count as the item with the empty id, and repeated items
    count once.
    """
    blocks = benchmark_blocks(benchmark, item_id, item_text, window, block_bytes)

    def search(texts):
        raw, offsets = text_bytes(texts)
        out = []
        for i, j in slices(offsets):
            hashes, _, _, bounds = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC, True)
            for several in zip(*[_matches(b, hashes, bounds) for b in blocks]):
                matches = sorted(m for _, _, own in several for m in own)
                hit = several[0][1] if len(several) == 1 else covered([(a, a + n) for _, a, n in matches])
                out.append(
                    {
                        "n_words": several[0][0],
                        "n_hit": hit,
                        "items": sorted({m[0] for m in matches}),
                        "matches": [{"item_id": m, "start": a, "length": n} for m, a, n in matches],
                    }
                )
        return out

    return annotate(docs, text, keep, RESULT, search)


def covered(spans: list[tuple[int, int]]) -> int:
    """How many places lie in at least one of the spans ``[start, end)``."""
    total, reach = 0, 0
    for a, b in sorted(spans):
        total += max(0, b - max(a, reach))
        reach = max(reach, b)
    return total
