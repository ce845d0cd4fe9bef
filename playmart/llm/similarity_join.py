"""Exact near-duplicate groups: a Jaccard join on word shingles.

Two documents link when their shingle sets overlap by at least
``percent`` of their union, and documents that links connect form a group.
The join never looks at all pairs and never lists all pairs of a group:

1. Documents with equal sets count as one from the start.
2. A document can have a partner only if at most a few of its shingles are
   its own.  A fixed quarter of the hash space shows which ones that holds
   for; in most corpora that leaves a small part of them.
3. The shingles of those are ordered from rare to common.  Partners must
   share one of their first few, their prefixes.  Documents with the same
   prefix and size are collapsed into one group, and groups of fitting sizes
   that share a prefix shingle form a family.
4. Families are expanded and their members verified on whole sets.  A
   member already reached is not compared again, so a family of close copies
   takes about one comparison for each member.

A family that is too large for one task is verified in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.annotate import annotate, quoted
from playmart.llm.components import connected_components
from playmart.llm.hash_ranges import by_part, packed, packed_schema, parts_for
from playmart.llm.narrow_joins import join_texts
from playmart.llm.text_arrays import SPACE_SEPARATED, mix, shingle_sets, slices, text_bytes, word_hashes
from playmart.llm.worker_memory import give_back_memory
from playmart.operators.identity import stabilize

FAMILY_SHINGLES = 4_000_000
#: Text bytes and shingle hashes that a task works on at once.
SLICE_BYTES, PART_SHINGLES = 125_000, 1_000_000
#: The share of the hash space that shows which documents can have a partner.
SHOWN = np.uint64(1 << 62)


def text_sets(texts: pa.Array, words: int):
    """The shingle sets of some texts."""
    raw, offsets = text_bytes(texts)
    for i, j in slices(offsets, SLICE_BYTES):
        hashes, _, _, bounds = word_hashes(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], SPACE_SEPARATED, True)
        yield from shingle_sets(hashes, bounds, words)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _missing(size: int | np.ndarray, percent: int):
    """How many shingles of a set of this size a partner may lack."""
    return size * (100 - percent) // 100


def _distinct_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (hash, owner) pairs, as places of their first rows, and how many owners each hash has."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes = hashes[new]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
    counts = np.diff(np.append(first, len(hashes)))
    return order[new], np.repeat(counts, counts)


def possible_partners(docs: DataFrame, sets: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Sets (``key``, ``size``, ``id``) of which enough shingles also occur in another set."""
    total = sets.agg(F.sum("size")).first()[0] or 0
    parts = parts_for(total // 4, PART_SHINGLES)

    def pack(batches):
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for own in text_sets(batch.column(0), words):
                if len(own):
                    seen.setdefault(set_key(own), own[: np.searchsorted(own, SHOWN)].copy())
            if seen:
                owners = np.repeat(np.array(list(seen), np.int64).view(np.uint64), [len(x) for x in seen.values()])
                rows = packed(np.concatenate(list(seen.values())), [owners], parts)
                del seen, owners
                give_back_memory()
                yield rows

    def count(hashes, owners):
        places, holders = _distinct_owners(hashes, owners)
        owners, alone = np.unique(owners[places[holders == 1]], return_counts=True)
        return packed(owners, [alone], parts)

    def add(owners, alone):
        keys, at = np.unique(owners, return_inverse=True)
        return pa.table({"key": keys.view(np.int64), "own": np.bincount(at, alone, len(keys)).astype(np.int64)})

    texts = docs.select(F.col(quoted(text)).cast("string").alias("text")).mapInArrow(pack, packed_schema(1))
    counts = by_part(texts, (np.uint64, np.uint64), packed_schema(1), count)
    alone = by_part(counts, (np.uint64, np.int64), "key bigint, own bigint", add)
    # A set that is too small to allow for any difference has equal sets as its only partners.
    least = -(-percent // (100 - percent))
    return sets.where(F.col("size") >= least).join(alone, "key", "left").where(
        F.coalesce("own", F.lit(0)) <= F.floor(F.col("size") * (100 - percent) / 100)
    ).drop("own")


def families(full: DataFrame, percent: int) -> DataFrame:
    """Sets (``key``, ``size``, ``shingles``) that may link, with the ``family`` in which all their partners are."""
    parts = parts_for(full.agg(F.sum("size")).first()[0] or 0, PART_SHINGLES)

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column(1).to_numpy()
                hashes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64)
                owners = batch.column(0).to_numpy().view(np.uint64)
                yield packed(hashes, [np.repeat(owners, sizes), np.repeat(sizes.astype(np.uint32), sizes)], parts)

    def shared(hashes, owners, sizes):
        """The shingles that several sets have, on their way back to these sets."""
        places, holders = _distinct_owners(hashes, owners)
        places, holders = places[holders > 1], holders[holders > 1]
        return packed(owners[places], [hashes[places], holders.astype(np.uint32), sizes[places]], parts)

    def prefixes(owners, hashes, holders, sizes):
        """The first shingles of each set, from rare to common, as far as another set has them."""
        order = np.lexsort((hashes, holders, owners))
        owners, hashes, sizes = owners[order], hashes[order], sizes[order]
        first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else np.empty(0, int)
        rows = []
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(owners)]):
            size = int(sizes[a])
            # The set's own shingles are the rarest, so they come first.
            length = _missing(size, percent) + 1 - (size - (b - a))
            if length > 0:
                prefix = hashes[a:b][:length]
                rows.append((int(owners[a].view(np.int64)), size, set_key(np.append(prefix, np.uint64(size))), prefix.view(np.int64)))
        types = {"key": pa.int64(), "size": pa.int64(), "prefix": pa.int64(), "tokens": pa.list_(pa.int64())}
        return pa.table({name: pa.array([r[i] for r in rows], t) for i, (name, t) in enumerate(types.items())})

    dealt = full.select("key", "size", "shingles").mapInArrow(pack, packed_schema(2))
    back = by_part(dealt, (np.uint64, np.uint64, np.uint32), packed_schema(3), shared)
    found = by_part(back, (np.uint64, np.uint64, np.uint32, np.uint32), "key bigint, size bigint, prefix bigint, tokens array<bigint>", prefixes)
    rows = stabilize(found)
    # One row for each group of sets with the same prefix and size, then one for each shingle and size.
    groups = rows.groupBy("prefix").agg(F.first("size").alias("size"), F.first("tokens").alias("tokens"))
    places = groups.select("prefix", "size", F.explode("tokens").alias("token"))
    sized = places.groupBy("token", "size").agg(F.min("prefix").alias("first"))
    before = Window.partitionBy("token").orderBy("size")
    chained = sized.withColumn("last_size", F.lag("size").over(before)).withColumn("last", F.lag("first").over(before))
    fits = F.col("last_size") * 100 >= F.col("size") * percent
    links = places.join(sized, ["token", "size"]).select(F.col("prefix").alias("a"), F.col("first").alias("b"))
    links = links.union(chained.where(fits).select("first", "last"))
    named = connected_components(links)
    return (
        rows.select("key", F.col("prefix").alias("node"))
        .join(named, "node", "left")
        .select("key", F.coalesce("component", "node").alias("family"))
        .join(full, "key")
    )


def linked_sets(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links would, as pairs of keys."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    keys, sizes = keys[order], np.array([len(sets[i]) for i in order], np.int64)
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [flat[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    marked = np.zeros(int(flat.max()) + 1, np.int32)
    left = np.arange(len(keys))  # not reached yet, by size
    left_flat, left_edges = flat, edges
    links = []
    while len(left):
        waiting = [int(left[0])]
        reached = np.zeros(len(left), bool)
        reached[0] = True
        while waiting:
            x = waiting.pop()
            a = int(np.searchsorted(sizes[left] * 100, sizes[x] * percent, "left"))
            b = int(np.searchsorted(sizes[left] * percent, sizes[x] * 100, "right"))
            if reached[a:b].all():
                continue
            marked[own[x]] = 1
            both = np.add.reduceat(marked[left_flat[left_edges[a] : left_edges[b]]], left_edges[a:b] - left_edges[a])
            marked[own[x]] = 0
            near = both * 100 >= percent * (sizes[left[a:b]] + sizes[x] - both)
            new = np.flatnonzero(near & ~reached[a:b]) + a
            reached[new] = True
            links += [(int(keys[x]), int(keys[y])) for y in left[new]]
            waiting += left[new].tolist()
            if reached.mean() > 0.5:
                left, reached = left[~reached], np.zeros(int((~reached).sum()), bool)
                if not len(left):
                    break
                left_flat = np.concatenate([own[i] for i in left])
                left_edges = np.concatenate([[0], np.cumsum(sizes[left])])
        else:
            left = left[~reached]
            if len(left):
                left_flat = np.concatenate([own[i] for i in left])
                left_edges = np.concatenate([[0], np.cumsum(sizes[left])])
    return links


def verified_links(members: DataFrame, percent: int, family_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each family, enough to connect all that belong together."""
    weights = members.groupBy("family").agg(F.sum("size").alias("all"), F.count(F.lit(1)).alias("n")).where("n > 1")
    weights = weights.select("family", F.ceil(2 * F.col("all") / family_shingles).cast("int").alias("twice")).select(
        "family", F.when(F.col("twice") <= 2, 1).otherwise(F.col("twice")).alias("blocks")
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, block).alias("one"), F.greatest(k, block).alias("two")))
    dealt = members.join(weights, "family").select("family", "key", "shingles", F.inline(others))

    def verify(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        links = linked_sets(group.column("key").to_numpy(), sets, percent)
        if group.nbytes > 1_000_000:
            give_back_memory()
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("family", "one", "two").applyInArrow(verify, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
    family_shingles: int = FAMILY_SHINGLES,
) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words stand between ASCII white space, A to Z count as lower case, and
    shingles are runs of ``words`` words; a shorter text is one shingle.
    ``component_id`` is the smallest id in the group.  A text that is null
    or has no words has no shingles and is a group by itself.  Ids are
    integers; rows with the same id count as copies if their texts are.
    """
    describe = lambda texts: [{"key": set_key(s), "size": len(s)} for s in text_sets(texts, words)]
    found = annotate(docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text")), "text", ["id"], "struct<key bigint, size bigint>", describe)
    all_docs = stabilize(found.select("row.id", "found.key", "found.size"))
    sets = all_docs.where("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"))

    possible = stabilize(possible_partners(docs, sets, text, words, percent).select("key", "size", F.col("id").alias("of")))
    texts = docs.select(F.col(quoted(id_column)).cast("bigint").alias("id"), F.col(quoted(text)).cast("string").alias("text"))

    def whole_sets(batches):
        for batch in (whole.slice(i, j - i) for whole in batches for i, j in slices(text_bytes(whole.column(2))[1], 4_000_000)):
            own = pa.array([s.tobytes() for s in text_sets(batch.column(2), words)], pa.binary())
            give_back_memory()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), own], names=["key", "size", "shingles"])

    matched = join_texts(texts, possible, F.col("id") == F.col("of")).select("key", "size", "text")
    full = matched.mapInArrow(whole_sets, "key bigint, size bigint, shingles binary").where(F.octet_length("shingles") == 8 * F.col("size"))
    full = stabilize(full)

    links = verified_links(families(full, percent), percent, family_shingles)
    named = connected_components(links)
    groups = named.join(sets, F.col("node") == F.col("key")).select("key", "id", "component")
    smallest = groups.groupBy("component").agg(F.min("id").alias("least"))
    renamed = groups.join(smallest, "component").select("key", "least")
    by_key = sets.select("key", "id").withColumnRenamed("id", "first").join(renamed, "key", "left").select("key", F.coalesce("least", "first").alias("group"))
    return all_docs.join(by_key, "key", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("group")).otherwise(F.col("id")).alias("component_id")
    )
