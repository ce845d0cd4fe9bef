"""Ranked search of documents by words, with posting lists cut into blocks of similar documents.

A batch of queries is answered in one pass over the documents:

1. Each document is reduced to how often it holds each word that any query
   asks for.  Word statistics are summed over all documents.
2. Tasks take documents in shards and index each shard.  Documents are ordered
   by similarity (the signs of a random projection), so every word's posting
   list runs through groups of similar documents.  It is cut into blocks, and a
   block's summary holds the largest score that any of its documents gets from
   each word.
3. A query visits the lists of its words, the most valuable first.  The summary
   bounds what any document of a block can score, so a block is skipped if even
   that is less than the results found so far, and the visit ends when the
   words left can't reach them together.  Bounds are exact, so the results are
   those of scoring every document.

Only the best documents of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.llm.annotate import annotate, quoted
from playmart.llm.text_arrays import ALPHANUMERIC, ranges, slices, text_bytes, word_hashes
from playmart.operators.identity import stabilize

#: Queries that one pass over the documents answers: text bytes and number.
PASS_BYTES, PASS_QUERIES = 1_000_000, 10_000
SHARD_DOCUMENTS = 8_192
BLOCK_DOCUMENTS = 32
#: Blocks of a list that are scored before the others are bounded again.
FIRST_BLOCKS = 4
PROJECTIONS = 12


class Queries:
    """The words of some queries: ``words`` are all distinct hashes, ``terms`` and ``times`` those of each query."""

    def __init__(self, texts: pa.Array):
        raw, offsets = text_bytes(texts)
        hashes, _, _, bounds = word_hashes(raw, offsets, ALPHANUMERIC, True)
        self.words, terms = np.unique(hashes, return_inverse=True)
        own = [np.unique(terms[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        self.terms, self.times = [x for x, _ in own], [x for _, x in own]


def document_terms(docs: DataFrame, id_column: str, text: str, words: np.ndarray) -> DataFrame:
    """Per document ``id``, ``n`` (all its words), ``terms`` (places in ``words``) and ``counts``, packed as 32-bit numbers."""

    def describe(texts):
        raw, offsets = text_bytes(texts)
        out = []
        for i, j in slices(offsets):
            hashes, _, _, bounds = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC, True)
            sizes = np.diff(bounds)
            place = np.searchsorted(words, hashes)
            asked = words[np.minimum(place, len(words) - 1)] == hashes
            owner = np.repeat(np.arange(j - i), sizes)[asked]
            pairs, counts = np.unique(owner * len(words) + place[asked], return_counts=True)
            edges = np.searchsorted(pairs, np.arange(j - i + 1) * len(words))
            terms, counts = (pairs % len(words)).astype(np.int32), counts.astype(np.int32)
            out += [{"n": int(n), "terms": terms[a:b].tobytes(), "counts": counts[a:b].tobytes()} for n, a, b in zip(sizes, edges[:-1], edges[1:])]
        return out

    found = annotate(docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text")), "text", ["id"], "struct<n bigint, terms binary, counts binary>", describe)
    return found.select("row.id", "found.*")


def word_weights(described: DataFrame, n_words: int, documents: int) -> np.ndarray:
    """The weight of each word that queries ask for, from the number of documents that hold it."""

    def count(batches):
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    found = described.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(n_words, np.int64)
    holders[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)


class Shard:
    """An index of some documents whose scores by word are given."""

    def __init__(self, ids: np.ndarray, edges: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_words: int):
        order = self._by_similarity(edges, terms, scores, n_words)
        places, starts = ranges(edges[:-1][order], edges[1:][order])
        self.ids, self.terms, self.scores = ids[order], terms[places], scores[places]
        self.edges = np.append(starts, len(places))
        self.n_words = n_words
        owner = np.repeat(np.arange(len(ids)), np.diff(self.edges))
        by_term = np.argsort(self.terms, kind="stable")
        self.postings = owner[by_term]
        self.lists = np.searchsorted(self.terms[by_term], np.arange(n_words + 1))
        self.most = np.zeros(n_words, np.int64)
        np.maximum.at(self.most, self.terms, self.scores)
        self.summaries: dict[int, tuple] = {}

    @staticmethod
    def _by_similarity(edges, terms, scores, n_words) -> np.ndarray:
        axes = np.random.default_rng(1).standard_normal((PROJECTIONS, n_words), np.float32)
        code = np.zeros(len(edges) - 1, np.int64)
        for axis in axes:
            sums = np.append(0.0, np.cumsum(axis[terms] * scores))
            along = sums[edges[1:]] - sums[edges[:-1]]
            code = 2 * code + (along > np.median(along))
        return np.argsort(code, kind="stable")

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A posting list in blocks: where each begins, and the terms, largest scores and edges of the summaries."""
        if term not in self.summaries:
            docs = self.postings[self.lists[term] : self.lists[term + 1]]
            places, _ = ranges(self.edges[docs], self.edges[docs + 1])
            block = np.repeat(np.arange(len(docs)) // BLOCK_DOCUMENTS, self.edges[docs + 1] - self.edges[docs])
            key = block * self.n_words + self.terms[places]
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            largest = np.maximum.reduceat(self.scores[places][order], first)
            edges = np.searchsorted(key[first], np.arange(block[-1] + 1) * self.n_words)
            self.summaries[term] = (np.arange(0, len(docs), BLOCK_DOCUMENTS), key[first] % self.n_words, largest, edges)
        return self.summaries[term]

    def score(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """What some documents score when each word counts ``asked`` times."""
        places, starts = ranges(self.edges[docs], self.edges[docs + 1])
        return np.add.reduceat(asked[self.terms[places]] * self.scores[places], starts) if len(docs) else np.empty(0, np.int64)

    def search(self, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best`` (scores, ids) and this shard's documents, best first."""
        most = self.most[terms] * times
        order = np.argsort(-most, kind="stable")
        order = order[most[order] > 0]
        left = np.cumsum(most[order][::-1])[::-1]
        asked = np.zeros(self.n_words, np.int64)
        asked[terms] = times
        settled = np.zeros(len(self.ids), bool)
        least = lambda: max(1, int(best[0][k - 1])) if len(best[0]) >= k else 1
        for term, reach in zip(terms[order], left):
            if reach < least():
                break
            starts, summary, largest, edges = self.blocks(term)
            docs = self.postings[self.lists[term] : self.lists[term + 1]]
            bounds = np.add.reduceat(asked[summary] * largest, edges)
            by_bound = np.argsort(-bounds, kind="stable")
            for some in (by_bound[:FIRST_BLOCKS], by_bound[FIRST_BLOCKS:]):
                some = some[bounds[some] >= least()]
                places, _ = ranges(starts[some], np.minimum(starts[some] + BLOCK_DOCUMENTS, len(docs)))
                new = docs[places]
                new = new[~settled[new]]
                found = self.score(new, asked)
                good = found >= least()
                scores, ids = np.append(best[0], found[good]), np.append(best[1], self.ids[new[good]])
                first = np.lexsort((ids, -scores))[:k]
                best = scores[first], ids[first]
            # The documents left don't hold this word.
            settled[docs] = True
            asked[term] = 0
        return best


def shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, words: int) -> Iterator[Shard]:
    """Indexes of the rows of ``document_terms``."""
    for whole in batches:
        for at in range(0, whole.num_rows, SHARD_DOCUMENTS):
            batch = whole.slice(at, SHARD_DOCUMENTS)
            packed = batch.column(2).to_pylist()
            edges = np.append(0, np.cumsum([len(x) // 4 for x in packed]))
            terms = np.frombuffer(b"".join(packed), np.int32)
            counts = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int32).astype(np.int64)
            length = 75 + 25 * batch.column(1).to_numpy() * documents // words
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, np.diff(edges))))
            holds = np.diff(edges) > 0
            if holds.any():
                # Documents without any asked word hold no entries, so the edges of the others stay right.
                yield Shard(batch.column(0).to_numpy()[holds], np.append(0, edges[1:][holds]), terms, scores, len(weights))


def best_rows(found: DataFrame, k: int, *groups) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``."""
    window = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    k: int = 20,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters; A to Z
    count as lower case.  A word that ``df`` of ``N`` documents hold weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``.  It adds that weight times a share
    of a million that grows with its count in the document and shrinks with
    the document's length, once for each time that the query has it.
    Documents without any word don't count in ``N``.

    Equal scores go by ascending id, and documents that score nothing are not
    listed.  A null or empty query, or one without a known word, has no rows.
    Documents with the same id are listed each; those without an id count
    in the statistics but are not listed.  Repeated queries count once.
    Queries are answered in passes of about ``pass_bytes`` of their text.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(quoted(query_id)).alias("item_id"), F.col(quoted(query_text)).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count(F.lit(1)).alias("n")).first()
    passes = 1 + max((size["bytes"] or 0) // pass_bytes, size["n"] // PASS_QUERIES)
    results = spark.createDataFrame([], StructType([asked.schema["item_id"], *StructType.fromDDL("rank int, doc_id bigint, score bigint")]))
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        wanted = Queries(block["text"])
        if len(wanted.words):
            results = results.unionByName(_one_pass(docs, id_column, text, block["item_id"], wanted, k))
    return results


def _one_pass(docs: DataFrame, id_column: str, text: str, names: pa.ChunkedArray, wanted: Queries, k: int) -> DataFrame:
    described = stabilize(document_terms(docs, id_column, text, wanted.words))
    totals = described.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weights = word_weights(described, len(wanted.words), totals["documents"])

    def search(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted.terms)
        for shard in shards(batches, weights, totals["documents"], totals["words"]):
            best = [shard.search(terms, times, own, k) for terms, times, own in zip(wanted.terms, wanted.times, best)]
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(x) for x, _ in best])
        columns = [pa.array(query), *[pa.array(np.concatenate([x[i] for x in best])) for i in (1, 0)]]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    found = described.where("id IS NOT NULL").mapInArrow(search, "query int, doc_id bigint, score bigint")
    # Two steps, since the number of tasks that report results grows with the documents.
    found = best_rows(found, k, "query", F.pmod("doc_id", F.lit(64))).drop("rank")
    named = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(names), dtype=np.int32)), "item_id": names}))
    return best_rows(found, k, "query").join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


#: The same ranking stated for the tables ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
    SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counts GROUP BY ALL
), totals AS (
    SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, totals GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (100 - 25 + (25 * n * docs) // words)))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
