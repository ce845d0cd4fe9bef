"""Mixing the sources of a corpus to target weights.

Every source gets a share of the words by its weight, but no document may
be repeated more than ``most_repeats`` times; what a small source cannot
use goes to the others.  The documents of a source are dealt into blocks,
and a source's quota is a number of blocks.

A splitting tree hands the quotas to the output shards.  At each node the
blocks of all sources are split in two halves at random without
replacement, so the halves' counts follow a multivariate hypergeometric
distribution and add up exactly.  Each shard then owns its own run of every
source's permuted blocks, and only its own rows have to be shuffled.

The plan is made from the documents' sizes and hashes alone.  All a document
needs to know is the plan of its block, so texts move once, to their shards.
The number of shards follows the size of the corpus.

Everything is built from DataFrame and SQL functions.  Random choices are
hashes of the seed and the content, so a rerun or a repeated task makes the
same ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.annotate import quoted
from playmart.llm.narrow_joins import join_texts
from playmart.operators.identity import stabilize

#: The words that a shard of the output should hold, about 100 MB of text.
SHARD_WORDS = 16_000_000
#: The fewest blocks that a source is dealt into.
BLOCKS = 64

def _split_sql(seed: int) -> str:
    """SQL for the blocks of each source that go to the left half of a tree node.

    One block after the other goes left with the chance (places free on the
    left) / (blocks not yet dealt).
    """
    total = "aggregate(quotas, 0L, (n, q) -> n + q)"
    none = "cast(array() as array<bigint>)"
    one = f"""aggregate(if(quota > 0, sequence(1L, quota), {none}),
        named_struct('blocks', s.blocks, 'room', s.room, 'got', 0L),
        (t, k) -> named_struct(
            'blocks', t.blocks - 1,
            'room', t.room - if({_goes_left(seed)}, 1L, 0L),
            'got', t.got + if({_goes_left(seed)}, 1L, 0L)))"""
    return f"""aggregate(quotas,
        named_struct('blocks', {total}, 'room', {total} div 2, 'done', {none}),
        (s, quota) -> transform(array({one}), x -> named_struct(
            'blocks', x.blocks, 'room', x.room, 'done', concat(s.done, array(x.got))))[0],
        s -> s.done)"""


def _goes_left(seed: int) -> str:
    return f"pmod(xxhash64({seed}, node, size(s.done), k), 1000003L) * t.blocks < t.room * 1000003L"


def word_count(text: str):
    """SQL column: the number of words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Words to take from each source: ``source``, ``number``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point
    order, null last, weigh as in ``weights``, which repeats.  All targets
    add up to the size of the corpus.
    """
    # One row for each source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    rows = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    # From the source that fills up first: it is full if its share of what the fuller ones leave exceeds its limit.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("full", left * F.col("weight") >= F.col("most") * weights_left)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("most")).otherwise(open_words * F.col("weight") / open_weight)
    return rows.select("source", "number", "source_size", target.alias("target"))


def shard_runs(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's blocks to ``2 ** levels`` shards: ``number``, ``shard``, ``blocks`` and ``first``.

    ``quotas`` has ``number`` and ``blocks``.  A shard owns as many ``blocks``
    of a source in a row, from the ``first`` one on.
    """
    ordered = F.array_sort(F.collect_list(F.struct("number", "blocks")))
    tree = quotas.groupBy().agg(ordered.alias("all")).selectExpr("0L AS node", "transform(all, x -> x.blocks) AS quotas", "transform(all, x -> x.number) AS numbers")
    for level in range(levels):
        halves = tree.withColumn("left", F.expr(_split_sql(seed + level)))
        tree = halves.selectExpr(
            "numbers",
            "inline(array(named_struct('node', 2 * node, 'quotas', left), "
            "named_struct('node', 2 * node + 1, 'quotas', zip_with(quotas, left, (q, l) -> q - l))))",
        )
    dealt = tree.selectExpr("node AS shard", "inline(arrays_zip(numbers, quotas))").where("quotas > 0")
    earlier = Window.partitionBy("numbers").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    return dealt.select(F.col("numbers").alias("number"), "shard", F.col("quotas").alias("blocks"), (F.sum("quotas").over(earlier) - F.col("quotas")).alias("first"))


def block_plan(sized: DataFrame, weights: Sequence[int], most_repeats: int, blocks: int, levels: int, seed: int) -> DataFrame:
    """What the mix takes from each block of each source.

    ``sized`` has ``source``, ``size`` and ``key``, a hash of each document.
    Returns ``of`` (the source), ``in`` (the block), ``source_size``, ``target``,
    ``rounds`` (whole copies of all documents), ``until`` (the last place, in
    the random order of the block, of which one more copy is taken) and
    ``shards``, one for each copy.
    """
    placed = sized.withColumn("block", F.pmod("key", F.lit(blocks)))
    by_block = placed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(by_block.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, most_repeats)
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    every = Window.partitionBy("number")
    plan = stabilize(
        by_block.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("place", F.row_number().over(permuted) - 1)
        .withColumn("before", F.sum("block_size").over(permuted.rowsBetween(Window.unboundedPreceding, 0)) - F.col("block_size"))
        .withColumn("n_blocks", F.count(F.lit(1)).over(every))
        .withColumn("words", F.round("target").cast("bigint"))
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
        .withColumn("rest", F.col("words") - F.col("rounds") * F.col("source_size"))
        .withColumn("used", F.col("rounds") * F.col("n_blocks") + F.sum(F.when(F.col("before") < F.col("rest"), 1).otherwise(0)).over(every))
    )

    # One block of each source is taken in part.
    cut = plan.where("before < rest AND before + block_size > rest").select(F.col("source").alias("of"), F.col("block").alias("in"), (F.col("rest") - F.col("before")).alias("room"))
    documents = placed.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    documents = documents.groupBy("source", "block", "room", _order(seed).alias("order")).agg(F.sum("size").alias("size"))
    shuffled = Window.partitionBy("source", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("room") - (F.sum("size").over(shuffled) - F.col("size"))
    # A document that starts before the rest ends is taken once more, unless more than half of it lies behind that end.
    taken = documents.withColumn("left", left).where("left > 0 AND 2 * left >= size")
    until = taken.groupBy(F.col("source").alias("of"), F.col("block").alias("in")).agg(F.max("order").alias("partly"))

    runs = shard_runs(plan.select("number", F.col("used").alias("blocks")).distinct(), levels, seed)
    turns = runs.select("number", "shard", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("turn"))
    wanted = plan.select("number", "place", F.explode(F.sequence(F.lit(0).cast("bigint"), "rounds")).alias("round"), (F.col("round") * F.col("n_blocks") + F.col("place")).alias("turn"))
    shards = wanted.join(turns, ["number", "turn"]).groupBy("number", "place").agg(F.array_sort(F.collect_list(F.struct("round", "shard"))).alias("shards"))

    whole = F.when(F.col("before") + F.col("block_size") <= F.col("rest"), F.lit(2**63 - 1)).when(F.col("before") < F.col("rest"), F.col("partly"))
    return (
        plan.join(shards, ["number", "place"], "left")
        .join(until, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")), "left")
        .select(F.col("source").alias("of"), F.col("block").alias("in"), "source_size", "target", "rounds", whole.alias("until"), F.col("shards.shard").alias("shards"))
    )


def _order(seed: int):
    """The place of a document in the random order of its block."""
    return F.xxhash64(F.lit(seed + 1), "key")


def mix_sources(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    most_repeats: int = 3,
    blocks: int | None = None,
    levels: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Plan a mix of all documents.

    Returns for each document ``row`` (the columns in ``keep``), ``size`` in
    words, ``source``, ``source_size``, ``target`` (words to take from its
    source), ``taken`` (words taken from it, repeats counted) and ``copies``:
    the shard, the place and the number of words of each copy.  Copies are
    always whole: the document at which a source reaches its target gets a
    last copy if that lands nearer the target than leaving it out.  Documents
    without words have no copies.  A null source is a source of its own;
    repeated rows count as documents each and are taken alike.

    There are ``2 ** levels`` shards, by default as many as hold about
    ``SHARD_WORDS`` words each, and each source is dealt into ``blocks``.
    """
    row = F.struct(*[F.col(quoted(c)) for c in keep])
    sized = docs.select(row.alias("row"), F.col(quoted(source)).cast("string").alias("source"), word_count(quoted(text)).alias("size"))
    sized = sized.withColumn("key", F.xxhash64(F.lit(seed), "row"))
    if text in keep:
        known = stabilize(sized.select("source", "size", "key"))
    else:  # without texts the rows are small enough to be stored
        known = sized = stabilize(sized)
    if levels is None:
        levels = max(0, math.ceil(math.log2(max(1, known.agg(F.sum("size")).first()[0] or 0) / SHARD_WORDS)))
    blocks = blocks or max(BLOCKS, 2 << levels)

    plan = stabilize(block_plan(known, weights, most_repeats, blocks, levels, seed))
    joined = join_texts(sized, plan, F.col("source").eqNullSafe(F.col("of")) & (F.pmod("key", F.lit(blocks)) == F.col("in")))
    more = F.coalesce(_order(seed) <= F.col("until"), F.lit(False))
    times = F.when(F.col("size") > 0, F.col("rounds") + more.cast("bigint")).otherwise(0).cast("int")
    placed = joined.withColumn("times", times)
    copies = F.expr(f"transform(slice(shards, 1, times), (s, r) -> named_struct('shard', s, 'place', xxhash64({seed}, key, r), 'words', size))")
    copies = F.coalesce(copies, F.expr("cast(array() as array<struct<shard: bigint, place: bigint, words: bigint>>)"))
    return placed.select("row", "size", "source", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), copies.alias("copies"))


def mixed_rows(plan: DataFrame) -> DataFrame:
    """The mix itself: one row for each copy, with the kept columns, by shard and in shuffled order.

    ``plan`` comes from ``mix_sources``.  The order inside a shard is random
    and the same in every run.
    """
    copy = plan.select("row", F.inline("copies"))
    return copy.repartition("shard").sortWithinPartitions("shard", "place").select("row.*")
