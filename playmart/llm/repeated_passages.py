"""Removing passages that an earlier document already has.

A passage is repeated if ``length`` bytes or more of it also stand in a
document with a smaller id.  The windows of that length are sorted by radix
passes, most significant digit first, and never compared beyond the
window; equal windows are exactly the repeated ones.

The first digit is the smallest hash among a window's grams.  Neighbouring
windows mostly share it, so a run of them takes part as one entry, about one
for sixteen bytes.  If an earlier document has the same run, all its
windows are settled.  Windows whose digit no other document has are done as
well.  Only the few that are left, at the edges of passages, go through the
second pass by themselves, where the digit is the hash of the whole window.

Before anything moves, a task keeps one entry of those that are equal in its
batch, so a passage that very many documents share stays small.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import quoted
from playmart.llm.hash_ranges import by_part, packed, packed_schema, parts_for
from playmart.llm.text_arrays import byte_sums, mix, powers, slices, text_bytes

GRAM = 24
RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept_sha256 string, kept binary"
PENDING = np.uint64(1)
NO_ID = -(1 << 63)


@dataclass
class Runs:
    """Runs of neighbouring windows with the same first digit."""

    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digits: np.ndarray
    codes: np.ndarray


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes, by its first byte."""
    down = powers(len(sums))[1]
    return mix((sums[length:] - sums[:-length]) * down[: max(0, len(sums) - length)])


def window_runs(sums: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """All windows of some documents in runs; ``ends`` are exclusive starts of windows."""
    gram = min(GRAM, length)
    least, width, span = window_hashes(sums, gram), 1, length - gram + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    # Windows that start in the last bytes of a document would run into the next one.
    firsts, lasts = offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    new = np.zeros(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    new[np.minimum(firsts, len(least))] = True
    new[np.minimum(lasts, len(least))] = True
    new[-1] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    docs = np.searchsorted(offsets, starts, "right") - 1
    inside = starts < lasts[docs]
    docs, starts, ends = docs[inside], starts[inside], ends[inside]
    down = powers(len(sums))[1]
    codes = mix((sums[ends + length - 1] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Runs(docs, starts, ends, least[starts], codes & ~PENDING)


def settled(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same value, for rows in any order."""
    order = np.lexsort((ids, values))
    new = np.ones(len(order), bool)
    new[1:] = values[order][1:] != values[order][:-1]
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ids
    out = np.empty(len(order), bool)
    out[order] = ids[order] > least
    return out


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """Packed rows of (hash of the id, id, value) as one row for each document: ``of`` and its values."""

    def gather(_, ids, values):
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.empty(0, int)
        ends = [*first[1:].tolist(), len(ids)]
        return pa.table({"of": ids[first], name: pa.array([values[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary())})

    return by_part(rows, (np.uint64, np.int64, np.uint64), f"of bigint, {name} binary", gather)


def _home(ids: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64))


def compressed(batches):
    """Texts as compressed bytes, for the way to their documents' marks."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [pack.compress(x) for x in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])


def uncompressed(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor()
    return pa.array([unpack.decompress(x) for x in column.to_pylist()], pa.large_binary())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 50, with_text: bool = True) -> DataFrame:
    """What is left of each document without the passages of earlier ones.

    Texts are UTF-8 bytes.  Every byte inside a run of ``length`` bytes that
    also stands in a document with a smaller id is removed; matches never
    cross documents, and are judged on the texts as they came.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed runs, in bytes,
    ends exclusive), ``kept_sha256`` and, if ``with_text``, ``kept``: the
    bytes left, which can begin or end inside a character.  A null text is
    empty.  A null id counts as the smallest.  Rows with equal ids never remove
    anything from each other.
    """
    known_id = F.coalesce(F.col(quoted(id_column)).cast("bigint"), F.lit(NO_ID))
    texts = docs.select(known_id.alias("doc_id"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    # Ids that Spark knows to be there let both joins below share one shuffle of the texts.
    carried = texts.mapInArrow(compressed, "doc_id bigint, text binary").withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    parts = parts_for((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 14)

    def shards(ids, column):
        raw, offsets = text_bytes(column)
        for i, j in slices(offsets):
            own = offsets[i : j + 1] - offsets[i]
            part = raw[offsets[i] : offsets[j]]
            yield ids[i:j], part, own, byte_sums(part) if len(part) >= length else None

    def first_pass(batches):
        """Entries of (digit, code, id, settled); settled ones only travel to their document."""
        for batch in batches:
            found = []
            for ids, _, own, sums in shards(batch.column(0).to_numpy(), batch.column(1)):
                if sums is not None:
                    runs = window_runs(sums, own, length)
                    found.append((runs.digits, runs.codes, ids[runs.docs]))
            if found:
                digits, codes, ids = (np.concatenate(x) for x in zip(*found))
                known = settled(codes, ids)
                yield packed(np.where(known, _home(ids), digits), [codes, ids, known], parts, np.uint32)

    def sort_runs(digits, codes, ids, known):
        """Runs an earlier document has, and those whose windows the second pass must tell apart."""
        out = [(ids[known], codes[known])]
        digits, codes, ids = digits[~known], codes[~known], ids[~known]
        order = np.lexsort((ids, codes, digits))
        digits, codes, ids = digits[order], codes[order], ids[order]
        if len(ids):
            new_digit = np.concatenate([[True], digits[1:] != digits[:-1]])
            new = new_digit | np.concatenate([[True], codes[1:] != codes[:-1]])
            later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
            first, group = np.flatnonzero(new_digit), np.cumsum(new_digit) - 1
            several = np.add.reduceat(new, first, dtype=np.int64) > 1
            several &= np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
            pending = ~later & several[group]
            out += [(ids[later], codes[later]), (ids[pending], codes[pending] | PENDING)]
        ids, codes = (np.concatenate(x) for x in zip(*out))
        return packed(_home(ids), [ids, codes], parts)

    entries = texts.mapInArrow(first_pass, packed_schema(3))
    runs = _by_document(by_part(entries, (np.uint32, np.uint64, np.int64, np.bool_), packed_schema(2), sort_runs), "runs")

    def second_pass(batches):
        """The windows of pending runs as entries of (hash, id, settled)."""
        for batch in batches:
            marks, at, found = batch.column(2).to_pylist(), 0, []
            for ids, _, own, sums in shards(batch.column(0).to_numpy(), uncompressed(batch.column(1))):
                if sums is not None:
                    own_runs, hashes = window_runs(sums, own, length), window_hashes(sums, length)
                    edges = np.searchsorted(own_runs.docs, np.arange(len(ids) + 1))
                    for d in range(len(ids)):
                        codes = np.frombuffer(marks[at + d], np.uint64)
                        codes = codes[codes & PENDING > 0] & ~PENDING
                        if len(codes):
                            a, b = edges[d], edges[d + 1]
                            wanted = np.flatnonzero(np.isin(own_runs.codes[a:b], codes)) + a
                            pieces = [hashes[s:e] for s, e in zip(own_runs.starts[wanted].tolist(), own_runs.ends[wanted].tolist())]
                            windows = np.unique(np.concatenate(pieces)) if pieces else hashes[:0]
                            found.append((windows, np.full(len(windows), ids[d])))
                at += len(ids)
            if found:
                hashes, ids = (np.concatenate(x) for x in zip(*found))
                known = settled(hashes, ids)
                yield packed(np.where(known, _home(ids), hashes), [np.where(known, hashes, 0), ids, known], parts)

    def sort_windows(hashes, own, ids, known):
        later = settled(np.where(known, own, hashes), ids) | known
        return packed(_home(ids[later]), [ids[later], np.where(known, own, hashes)[later]], parts)

    marked = carried.join(runs, F.col("doc_id") == F.col("of")).select("doc_id", "text", "runs")
    entries = marked.mapInArrow(second_pass, packed_schema(3))
    windows = _by_document(by_part(entries, (np.uint64, np.uint64, np.int64, np.bool_), packed_schema(2), sort_windows), "windows")

    def remove(batches):
        for batch in batches:
            run_marks, window_marks, at, rows = batch.column(2).to_pylist(), batch.column(3).to_pylist(), 0, []
            for ids, part, own, sums in shards(np.arange(batch.num_rows), uncompressed(batch.column(1))):
                gone = np.zeros(len(part) + 1, np.int32)
                if sums is not None and any(run_marks[at : at + len(ids)]):
                    own_runs, hashes = window_runs(sums, own, length), window_hashes(sums, length)
                    edges = np.searchsorted(own_runs.docs, np.arange(len(ids) + 1))
                    for d in range(len(ids)):
                        if run_marks[at + d]:
                            codes = np.frombuffer(run_marks[at + d], np.uint64)
                            a, b = edges[d], edges[d + 1]
                            whole = np.flatnonzero(np.isin(own_runs.codes[a:b], codes[codes & PENDING == 0])) + a
                            np.add.at(gone, own_runs.starts[whole], 1)
                            np.add.at(gone, own_runs.ends[whole] + length - 1, -1)
                        if window_marks[at + d]:
                            last = max(own[d], own[d + 1] - length + 1)
                            places = np.flatnonzero(np.isin(hashes[own[d] : last], np.frombuffer(window_marks[at + d], np.uint64))) + own[d]
                            np.add.at(gone, places, 1)
                            np.add.at(gone, places + length, -1)
                covered = np.cumsum(gone[:-1]) > 0
                for a, b in zip(own[:-1].tolist(), own[1:].tolist()):
                    turns = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)).reshape(-1, 2)
                    kept = part[a:b][~covered[a:b]].tobytes() if len(turns) else part[a:b].tobytes()
                    spans = [{"start": s, "end": e} for s, e in turns.tolist()]
                    rows.append((b - a, spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
                at += len(ids)
            sizes, spans, digests, kept = zip(*rows) if rows else ([], [], [], [])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept_sha256", "kept"],
            )

    return (
        carried.join(runs, F.col("doc_id") == F.col("of"), "left")
        .drop("of")
        .join(windows, F.col("doc_id") == F.col("of"), "left")
        .select("doc_id", "text", "runs", "windows")
        .mapInArrow(remove, RESULT)
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
