"""Near-duplicate groups from MinHash bands, odd sketches and whole shingle sets.

Each document is described by 144 MinHash samples of its word shingles.  They
serve twice:

* 36 bands of four samples find candidates.  Two sets that overlap by 80% of
  their union share no band with a chance of 6 in a billion.
* All samples are folded into an odd sketch: each flips one of 512 bits.  What
  two documents have in common cancels out in the XOR of their sketches, so the
  number of bits left tells how much differs, most precisely for close copies.

Bands join documents into coarse families without listing pairs.  Sketches
then split the families, and only texts that a sketch finds close to another
are read again to confirm links on their whole sets.  Members that are already
reached are not compared again, so a group of close copies takes about one
comparison for each member.

A family that is too large for one task is dealt into blocks, each with the same
pivot member.  Most of a large group is joined through the pivot, and only
what is left outside the largest part is compared with all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate, quoted
from playmart.llm.components import connected_components
from playmart.llm.hash_ranges import by_part, packed, packed_schema, parts_for
from playmart.llm.similarity_join import set_key, text_sets
from playmart.llm.text_arrays import mix, ngram_hashes, ranges, slices, text_bytes
from playmart.operators.identity import stabilize

BAND_SAMPLES, BANDS = 4, 36
SAMPLES = BAND_SAMPLES * BANDS
SKETCH_BITS = 512
#: How many standard deviations an estimate may be off before a link could be missed.
DEVIATIONS = 6
#: Shingles that are hashed at once, so that they stay in the processor's cache.
HASHED_AT_ONCE = 100_000
TASK_BYTES = 16_000_000

_draws = np.random.default_rng(144).integers(0, 1 << 32, (2, SAMPLES), np.uint32)
_masks, _factors = _draws[0], _draws[1] | np.uint32(1)

Near = Callable[[int, np.ndarray], np.ndarray]


def samples(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash samples of some sets that are not empty, one row for each set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    out = np.empty((len(sets), SAMPLES), np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat((flat ^ _masks[k]) * _factors[k], starts)
    return out


def odd_sketches(minima: np.ndarray) -> np.ndarray:
    """One bitmap for each row of samples.  A bit is set if an odd number of samples fall on it."""
    bits = mix(minima + (np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    places = np.arange(len(minima), dtype=np.int64)[:, None] * SKETCH_BITS + bits.astype(np.int64)
    odd = np.bincount(places.ravel(), minlength=len(minima) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).reshape(len(minima), -1)


def band_hashes(minima: np.ndarray) -> np.ndarray:
    """One hash for each band of samples.  Equal samples in different bands have different hashes."""
    bands = minima.reshape(len(minima), BANDS, BAND_SAMPLES).astype(np.uint64)
    bands[:, :, 0] += np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)
    return ngram_hashes(bands.reshape(-1), BAND_SAMPLES)[::BAND_SAMPLES].reshape(len(minima), BANDS)


def most_odd_bits(percent: int) -> int:
    """The most bits in which the sketches of two sets with this overlap can differ, but for rare accidents."""
    share = percent / 100
    differing = 2 * SAMPLES * (1 - share)
    left = math.exp(-2 * differing / SKETCH_BITS)
    from_samples = 2 * math.sqrt(SAMPLES * share * (1 - share)) * left
    from_bits = math.sqrt(SKETCH_BITS / 4 * (1 - left * left))
    return math.ceil(SKETCH_BITS / 2 * (1 - left) + DEVIATIONS * math.hypot(from_samples, from_bits))


def describe(docs: DataFrame, id_column: str, text: str, words: int) -> DataFrame:
    """Per document ``id``, a ``key`` of its shingle set, the set's ``size``, its ``sketch`` and its ``bands``."""

    def signatures(texts):
        out, waiting, total = [], [], 0

        def finish():
            if waiting:
                minima = samples([s for _, s in waiting])
                for (row, _), sketch, bands in zip(waiting, odd_sketches(minima), band_hashes(minima)):
                    row |= {"sketch": sketch.tobytes(), "bands": bands.tobytes()}
                waiting.clear()

        for own in text_sets(texts, words):
            out.append({"key": set_key(own), "size": len(own)})
            if len(own):
                waiting.append((out[-1], own))
                total += len(own)
            if total > HASHED_AT_ONCE:
                finish()
                total = 0
        finish()
        return out

    slim = docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text"))
    return annotate(slim, "text", ["id"], "struct<key bigint, size bigint, sketch binary, bands binary>", signatures).select("row.id", "found.*")


def coarse_families(described: DataFrame) -> DataFrame:
    """Sets (``key``) that shared bands connect, with their ``family``."""
    parts = parts_for(described.count() * BANDS)

    def to_first(buckets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries by bucket, and for each the smallest key of its bucket."""
        order = np.lexsort((keys, buckets))
        buckets, keys = buckets[order], keys[order]
        new = np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)]
        return buckets, keys, keys[np.flatnonzero(new)][np.cumsum(new) - 1]

    def distinct_links(keys: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.unique(np.stack([keys, firsts], 1)[keys != firsts], axis=0)

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                buckets = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
                keys = np.repeat(batch.column(0).to_numpy().view(np.uint64), BANDS)
                buckets, keys, firsts = to_first(buckets, keys)
                # A bucket leaves the batch with one key.  The others are tied to it by a bucket for the two.
                links = distinct_links(keys, firsts)
                own = mix(mix(links[:, 0]) + links[:, 1])
                one = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
                yield packed(np.concatenate([buckets[one], own, own]), [np.concatenate([firsts[one], links[:, 0], links[:, 1]])], parts)

    def link(buckets, keys):
        _, keys, firsts = to_first(buckets, keys)
        links = distinct_links(keys, firsts).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    dealt = described.where("size > 0").select("key", "bands").mapInArrow(pack, packed_schema(1))
    links = by_part(dealt, (np.uint64, np.uint64), "a bigint, b bigint", link)
    return connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("family"))


def near_by_sketch(data: list[bytes], percent: int) -> Near:
    """Whether the sketches of a member and some others allow for a link."""
    sketches, most = np.frombuffer(b"".join(data), np.uint64).reshape(len(data), -1), most_odd_bits(percent)
    return lambda x, others: np.bitwise_count(sketches[others] ^ sketches[x]).sum(1) <= most


def near_by_set(data: list[bytes], percent: int) -> Near:
    """Whether the whole sets of a member and some others overlap enough."""
    edges = np.cumsum([0, *[len(x) // 8 for x in data]])
    names, flat = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
    marked = np.zeros(len(names), np.int32)

    def near(x, others):
        own = flat[edges[x] : edges[x + 1]]
        marked[own] = 1
        places, starts = ranges(edges[others], edges[others + 1])
        both = np.add.reduceat(marked[flat[places]], starts)
        marked[own] = 0
        return both * 100 >= percent * (len(own) + edges[others + 1] - edges[others] - both)

    return near


def fitting(sizes: np.ndarray, size: int, percent: int) -> slice:
    """Which of the ascending ``sizes`` allow for the overlap."""
    return slice(int(np.searchsorted(sizes * 100, size * percent, "left")), int(np.searchsorted(sizes * percent, size * 100, "right")))


def linked_members(sizes: np.ndarray, near: Near, percent: int) -> np.ndarray:
    """For each member, by ascending size, the first member that links lead to."""
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        start, left = int(left[0]), left[1:]
        waiting = [start]
        while waiting and len(left):
            x = waiting.pop()
            some = fitting(sizes[left], sizes[x], percent)
            if some.start < some.stop:
                hit = near(x, left[some])
                new = left[some][hit]
                first[new] = start
                waiting += new.tolist()
                left = np.concatenate([left[: some.start], left[some][~hit], left[some.stop :]])
    return first


def split_families(members: DataFrame, compare: Callable[[list[bytes], int], Near], percent: int, task_bytes: int) -> DataFrame:
    """Sets (``key``) that links connect within their family, named by one of them (``family``).

    ``members`` has ``family``, ``key``, ``size`` and ``data``, which
    ``compare`` understands.  Sets without a link are left out.
    """
    members = stabilize(members)
    loads = members.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("data")).alias("bytes"), F.min("key").alias("pivot"))
    loads = stabilize(loads.where("n > 1").withColumn("blocks", F.ceil(F.col("bytes") / task_bytes).cast("int")))
    total = loads.agg(F.sum("bytes").alias("bytes"), F.max("blocks").alias("blocks")).first()
    bins = 1 + (total["bytes"] or 0) // task_bytes
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    dealt = members.join(loads, "family").withColumn("part", F.explode(F.when(F.col("key") == F.col("pivot"), every).otherwise(own)))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.xxhash64("family", "part"))

    def link(group: pa.Table) -> pa.Table:
        """Small families come together in one task, a block of a large one alone."""
        group = group.sort_by([("family", "ascending"), ("part", "ascending"), ("size", "ascending")])
        families, parts, keys, sizes = [group.column(c).to_numpy() for c in ("family", "part", "key", "size")]
        edges = np.flatnonzero(np.append(True, (families[1:] != families[:-1]) | (parts[1:] != parts[:-1])))
        firsts = np.arange(len(keys))
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)]):
            if b - a > 1:
                near = compare(group.column("data").slice(a, b - a).to_pylist(), percent)
                firsts[a:b] = a + linked_members(sizes[a:b], near, percent)
        linked = np.bincount(firsts, minlength=len(keys))[firsts] > 1
        return pa.table({"key": keys[linked], "family": keys[firsts[linked]], "large": group.column("blocks").to_numpy()[linked] > 1})

    columns = ["family", "part", "key", "size", "data", "blocks"]
    found = stabilize(dealt.select(task.alias("task"), *columns).groupBy("task").applyInArrow(link, "key bigint, family bigint, large boolean"))
    whole = found.where("NOT large").select("key", "family")
    if (total["blocks"] or 1) == 1:
        return whole
    links = found.where("large").select(F.col("key").alias("a"), F.col("family").alias("b"))
    links = links.union(_links_across_blocks(members, loads.where("blocks > 1"), links, compare, percent, task_bytes))
    return whole.union(connected_components(links).select("node", "component"))


def _links_across_blocks(members, loads, links, compare, percent, task_bytes) -> DataFrame:
    """Links of the members outside the largest connected part of their family with members of all blocks."""
    parts = connected_components(links)
    named = members.join(loads, "family").join(parts, F.col("key") == F.col("node"), "left").withColumn("of", F.coalesce("component", "key"))
    largest = named.groupBy("family", "of").count().groupBy("family").agg(F.max_by("of", F.struct("count", "of")).alias("largest"))
    named = stabilize(named.join(largest, "family").withColumn("outside", F.col("of") != F.col("largest")))
    outside = named.where("outside").groupBy("family").agg(F.ceil(F.sum(F.octet_length("data")) / task_bytes).cast("int").alias("chunks"))
    named = named.join(outside, "family")
    block, chunk = [F.pmod(F.xxhash64("key"), F.col(n)).cast("int") for n in ("blocks", "chunks")]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["family", "key", "size", "data", "of"]
    told = named.select(*columns, block.alias("block"), every("chunks").alias("chunk"), F.lit(False).alias("asks"))
    asks = named.where("outside").select(*columns, every("blocks").alias("block"), chunk.alias("chunk"), F.lit(True).alias("asks"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        keys, sizes, of, asks = [group.column(c).to_numpy(zero_copy_only=False) for c in ("key", "size", "of", "asks")]
        near = compare(group.column("data").to_pylist(), percent)
        out = []
        for x in np.flatnonzero(asks):
            some = fitting(sizes, sizes[x], percent)
            others = np.arange(some.start, some.stop)
            others = others[~asks[some] & (of[some] != of[x])]
            if len(others):
                linked = others[near(x, others)]
                # One link to each part is enough.
                out += [(int(keys[x]), int(keys[linked[k]])) for k in np.unique(of[linked], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return told.union(asks).groupBy("family", "block", "chunk").applyInArrow(link, "a bigint, b bigint")


def sketch_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words stand between ASCII white space, A to Z count as lower case, and
    shingles are runs of ``words`` words; a shorter text is one shingle.
    Documents link when their sets overlap by ``percent`` (80 or more) of
    their union, and ``component_id`` is the smallest id that links lead to.
    A text that is null or has no words is a group by itself.  Repeated rows
    come back repeated, as copies.  A document without an id can only be
    grouped with exact copies.
    """
    if percent < 80:
        raise ValueError("the bands are made for overlaps of 80 percent or more")
    described = stabilize(describe(docs, id_column, text, words))
    sets = described.where("size > 0").groupBy("key").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "size", "sketch")).alias("one"))
    sets = stabilize(sets.select("key", "one.id", "one.size", F.col("one.sketch").alias("data")))
    likely = split_families(coarse_families(described).join(sets, "key").select("family", "key", "size", "data"), near_by_sketch, percent, task_bytes)

    def whole_sets(batches):
        for batch in (whole.slice(i, j - i) for whole in batches for i, j in slices(text_bytes(whole.column(3))[1])):
            own = list(text_sets(batch.column(3), words))
            same = pa.array([set_key(s) == key for s, key in zip(own, batch.column(1).to_pylist())], pa.bool_())
            data = pa.array([s.tobytes() for s in own], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], data], names=["family", "key", "size", "data"]).filter(same)

    wanted = likely.join(sets.select("key", "id", "size"), "key").select("family", "key", "size", F.col("id").alias("of"))
    texts = docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), F.col(quoted(text)).cast("string").alias("text"))
    read_again = texts.join(wanted, F.col("id") == F.col("of")).select("family", "key", "size", "text")
    confirmed = read_again.mapInArrow(whole_sets, "family bigint, key bigint, size bigint, data binary")
    linked = stabilize(split_families(confirmed, near_by_set, percent, task_bytes).distinct().join(sets.select("key", "id"), "key"))

    least = linked.groupBy("family").agg(F.min("id").alias("component_id"))
    grouped = linked.join(least, "family").select("key", "component_id")
    alone = sets.join(grouped, "key", "left").select("key", F.coalesce("component_id", "id").alias("component_id"))
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return described.select("id", "key", "size").join(alone, "key", "left").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), own.alias("component_id"))
