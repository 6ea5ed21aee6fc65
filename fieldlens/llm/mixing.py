"""Mix sources to target weights with a hypergeometric splitting tree.

A source's documents fall into blocks by a hash, and its target becomes an
exact quota of blocks, taken in a permuted order.  A tree then splits all
quotas among the output shards: each node deals its blocks to its two halves
by a multivariate hypergeometric draw, so every shard gets the same number of
blocks and a random share of each source.  A shard's share of a source is a
range of its permuted blocks, disjoint from those of all other shards, and
shards are shuffled locally.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 100_000        # of the whole corpus to one block number
SHARD_WORDS = 2_000_000      # aimed at for one output shard


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated or
    left out as planned, in shuffled shards (one partition's neighbours).
    Settings are those of ``plan_mix``."""
    rows = docs.select(_key(docs).alias("key"), F.struct("*").alias("row"))
    plan = plan_mix(docs, **settings).filter(F.size("shards") > 0).groupBy("key").agg(
        F.first("shards").alias("shards"))
    placed = rows.join(plan, "key").select("row", "key", F.posexplode("shards").alias("copy", "shard"))
    return placed.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("key", "copy", F.lit(3))).select("row.*")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
             most: float = 2.0, seed: int = 11) -> DataFrame:
    """``docs(doc_id, source, text)`` -> ``doc_id, source, key, size,
    source_size, target, shards``, one row per input row.

    ``size`` counts the words of the text, 0 for a null one.  Sources in code
    point order, null last, get the weights in turn and share ``total`` times
    all words; a target ends at ``most`` times its source's words, and what is
    over goes to the others by weight.  ``shards`` has one entry for each copy
    in the mix.  Documents are taken whole, up to ``most`` times rounded up,
    and reruns take the same ones.  Rows equal in id and text share their fate.
    """
    sized = stored(docs.select("doc_id", "source", _key(docs).alias("key"),
                               F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
                   "sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    buckets = max(4, -(-words // BLOCK_WORDS))
    sized = sized.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(buckets)))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")   # null has a name too
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")).select(name, "*"), "blocks")
    targets = _targets(blocks, weights, total, most)
    drawn = stored(_drawn(blocks, targets, seed), "drawn-blocks")
    shards = 1 << max(0, int(total * words / SHARD_WORDS)).bit_length()
    placed = _placed(drawn, shards, seed)
    chosen = _partial(sized.select(name, "block", "key", "size"), drawn)
    fate = drawn.join(placed, ["name", "block"], "left").join(chosen, ["name", "block"], "left").select(
        "name", "block", "source_size", "target", "whole",
        F.coalesce("places", F.array().cast("array<int>")).alias("places"), "keys")
    in_part = F.coalesce(F.array_contains("keys", F.col("key")), F.lit(False))
    return sized.select("*", name).join(fate, ["name", "block"]).select(
        "doc_id", "source", "key", "size", "source_size", "target",
        F.when(in_part, F.col("places")).otherwise(F.slice("places", 1, F.col("whole"))).alias("shards"))


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _targets(blocks: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``name, source_size, target``; one row per source."""
    sources = blocks.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight.  What those before
    # a source leave over, by weight, tells whether it reaches its own.
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) * total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sources = sources.withColumn("level", level)
    free = F.max(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))).over(every)
    return sources.select("name", "source_size", F.least("cap", F.coalesce(
        F.col("weight") * free, "cap")).alias("target"))


def _drawn(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each block's place in its source's permuted order and its quota:
    ``whole`` copies of all its documents, and ``part`` words of one more."""
    order = Window.partitionBy("name").orderBy(F.xxhash64("name", "block", F.lit(seed)), "block")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("rounds") * F.col("source_size") - F.coalesce(
        F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.select("name", "block", "words").join(targets, "name") \
        .withColumn("rounds", rounds.cast("int")).withColumn("place", F.row_number().over(order).cast("long")) \
        .withColumn("left", left) \
        .withColumn("whole", F.col("rounds") + ((F.col("left") >= F.col("words")) & (F.col("words") > 0)).cast("int")) \
        .withColumn("part", F.when((F.col("left") > 0) & (F.col("left") < F.col("words")), F.col("left")))


def _placed(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """``name, block, places``: the shard of every copy of a block."""
    copies = F.col("whole") + F.col("part").isNotNull().cast("int")
    used = drawn.select("name", "block", F.explode(F.sequence(F.lit(0), copies)).alias("copy"), "place",
                        copies.alias("copies")).filter("copy < copies")
    # Full rounds come first, then the further blocks.  Blocks without words
    # have no copy there, so draws are numbered over the copies themselves.
    draw = F.row_number().over(Window.partitionBy("name").orderBy("copy", "place")).cast("long")
    used = used.select("name", "block", "copy", draw.alias("draw"))
    used = stored(used, "quotas")
    ranges = _split(used.groupBy("name").agg(F.count(F.lit(1)).alias("n")), shards, seed)
    return used.join(ranges, ["name", "draw"]).groupBy("name", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda c: c["shard"]).alias("places"))


def _split(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split ``quotas(name, n)`` among the shards: ``name, draw, shard``.

    A node is one row with the quotas of all sources.  Its blocks are dealt
    one by one: the next goes left with the chance that the left half's open
    places have among all, which is the hypergeometric draw.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("name", "n"))).alias("parts")) \
        .select(F.lit(0).alias("low"), "parts")
    width = shards
    while width > 1:
        width //= 2
        deal = f"""
            aggregate(parts, named_struct('need', total div 2, 'rest', total, 'out', cast(array() as array<bigint>)),
                (a, p) -> transform(array(aggregate(
                    if(p.n > 0, sequence(1L, p.n), cast(array() as array<bigint>)),
                    named_struct('k', 0L, 'need', a.need, 'rest', a.rest),
                    (d, j) -> if(pmod(xxhash64({seed}, {width}, low, p.name, j), 1073741824) / 1073741824D
                                 * d.rest < d.need,
                        named_struct('k', d.k + 1L, 'need', d.need - 1L, 'rest', d.rest - 1L),
                        named_struct('k', d.k, 'need', d.need, 'rest', d.rest - 1L)))),
                    d -> named_struct('need', d.need, 'rest', d.rest, 'out', concat(a.out, array(d.k))))[0],
                a -> a.out)"""
        nodes = nodes.withColumn("total", F.expr("aggregate(parts, 0L, (a, p) -> a + p.n)")) \
            .withColumn("left_n", F.expr(deal)).select(F.explode(F.expr(f"""array(
                named_struct('low', low, 'parts',
                    zip_with(parts, left_n, (p, k) -> named_struct('name', p.name, 'n', k))),
                named_struct('low', low + {width}, 'parts',
                    zip_with(parts, left_n, (p, k) -> named_struct('name', p.name, 'n', p.n - k))))""")).alias("node")) \
            .select("node.*")
    leaves = nodes.select(F.col("low").alias("shard"), F.explode("parts").alias("p")).select("shard", "p.*")
    order = Window.partitionBy("name").orderBy("shard")
    last = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return leaves.withColumn("last", last).filter("n > 0").select(
        "name", "shard", F.explode(F.sequence(F.col("last") - F.col("n") + 1, F.col("last"))).alias("draw"))


def _partial(sized: DataFrame, drawn: DataFrame) -> DataFrame:
    """Documents for the last, partly taken block of each source: the longest
    that still fits, again and again."""
    part = drawn.filter("part is not null").select("name", "block", "part")
    docs = sized.filter("size > 0").join(part, ["name", "block"]).groupBy("name", "block", "part", "key").agg(
        F.sum("size").alias("size"))
    fits = """aggregate(docs, named_struct('left', part, 'keys', cast(array() as array<bigint>)),
        (a, d) -> if(-d.size <= a.left,
                     named_struct('left', a.left + d.size, 'keys', concat(a.keys, array(d.key))), a), a -> a.keys)"""
    return docs.groupBy("name", "block", "part").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("size")).alias("size"), "key"))).alias("docs")).select(
        "name", "block", F.expr(fits).alias("keys"))
