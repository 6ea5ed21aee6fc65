"""Join texts that are at most two edits apart.

A text is cut into three segments.  Two edits can touch only two of them, so a
text at most two edits away still holds one, moved by no more characters than the
edits before and after it can move it.  Texts meet on hashes of these segments.
Each brings just a number and 64 bits that say which characters it holds an odd
number of times: an edit changes two of them at most.  Only pairs that can still be
near get their texts back, and the edits are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.session import stored

EDITS = 2
SEGMENTS = EDITS + 1


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """First position, from 1, and length of a segment; the last ones are longer."""
    short = F.floor(length / SEGMENTS)
    longer = length % SEGMENTS
    extra = F.greatest(F.lit(0), F.lit(number - 1) - (SEGMENTS - longer))
    return ((number - 1) * short + extra + 1).cast("int"), \
        (short + F.when(F.lit(number) > SEGMENTS - longer, 1).otherwise(0)).cast("int")


def similar_texts(rows: DataFrame, block: str, text: str, key: str) -> DataFrame:
    """``rows(block, text, key)`` -> ``a, b, edits``: each pair of keys, a before b,
    with equal ``block`` and texts at most two edits apart, once.

    An edit inserts, deletes or replaces one code point.  Keys must be unique and
    texts have three code points or more."""
    odd = F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int"))))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("id"), F.col(block).alias("block"),
                              F.col(text).alias("text"), F.col(key).alias("key"), odd.alias("odd")), "texts")
    pairs = _near_pairs(rows)
    for side in "ab":
        pairs = pairs.join(rows.select(*[F.col(c).alias(f"{c}_{side}") for c in ("id", "block", "text", "key")]), f"id_{side}")
    edits = F.levenshtein("text_a", "text_b", EDITS)
    return pairs.filter("block_a = block_b").withColumn("edits", edits).filter("edits >= 0").select(
        F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b"), "edits")


def _near_pairs(rows: DataFrame) -> DataFrame:
    """``rows(id, block, text, odd)`` -> ``id_a, id_b``: every pair of texts that are
    at most two edits apart, and some others.  No text is moved for this."""
    size = F.length("text")
    pieces, probes = [], []

    def entry(length: Column, number: int, start: Column, part: Column, longer: bool) -> Column:
        return F.struct(F.xxhash64("block", length, F.lit(number), F.substring("text", start, part)).alias("on"),
                        F.lit(longer).alias("longer"))

    for number in range(1, SEGMENTS + 1):
        start, length = _segment(size, number)
        pieces.append(entry(size, number, start, length, False))
        for shorter in range(EDITS + 1):             # by how much the other text is shorter
            other = size - shorter
            start, length = _segment(other, number)
            before, after = number - 1, SEGMENTS - number
            for moved in range(max(-before, shorter - after), min(before, shorter + after) + 1):
                probes.append(F.when((other >= SEGMENTS) & (start + moved >= 1),
                                     entry(other, number, start + moved, length, shorter > 0)))

    def spread(keys: list[Column], side: str) -> DataFrame:
        found = rows.select("id", "odd", F.explode(F.array_distinct(F.array(*keys))).alias("at")).filter("at is not null")
        return found.select("at.on", F.col("at.longer").alias(f"longer_{side}"),
                            F.col("id").alias(f"id_{side}"), F.col("odd").alias(f"odd_{side}"))

    met = spread(probes, "a").join(spread(pieces, "b").drop("longer_b"), "on")
    once = (F.col("longer_a") & (F.col("id_a") != F.col("id_b"))) | (F.col("id_a") < F.col("id_b"))
    near = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= 2 * EDITS
    return met.filter(once & near).select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).distinct()
