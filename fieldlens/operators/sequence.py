"""Skew-safe row numbering within groups, and global positions.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside
one task, so a group holding a large share of the rows (all blank parent
keys, one prolific surveyor) becomes a straggler or runs out of memory.

Here the rows are instead sorted globally by (group, order).  Range
partitioning splits a large group across many partitions.  The sorted
result is checkpointed so partition ids and in-partition offsets stay fixed
even if executors are lost.  ``monotonically_increasing_id`` then gives each
row its partition and offset, and a small table with one row per
(partition, group) gives each row the number of rows of its group in
earlier partitions.  That table has at most one row per group plus one per
partition boundary, so the window over it is tiny even for a hot group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators.joins import join_small
from fieldlens.session import checkpoint_root

_OFFSET_BITS = 33
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_within_groups(df: DataFrame, groups: list[Column], order: list[Column | str],
                         rank_col: str = "seq", size_col: str | None = None) -> DataFrame:
    """Add the 1-based rank of each row within its group by ``order``
    (``order`` must make rows of a group distinct, or ties are numbered in
    an arbitrary but consistent order) and, optionally, the group size.

    ``groups`` are column expressions (for example collated text); rows whose
    group expressions are all equal, null-safely, share a group.
    """
    gnames = [f"_g{i}" for i in range(len(groups))]
    keyed = df.select("*", *[g.alias(n) for g, n in zip(groups, gnames)])
    ordered = keyed.orderBy(*[F.col(n).asc_nulls_first() for n in gnames], *order)
    ordered = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", _OFFSET_BITS)) \
                     .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_OFFSET_MASK)))

    spans = ordered.groupBy("_pid", *gnames).agg(F.min("_idx").alias("_first"),
                                                 F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*gnames).orderBy("_pid")
    earlier = F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_before", F.coalesce(earlier, F.lit(0)))
    if size_col:
        spans = spans.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*gnames)))
    keep = ["_pid", *gnames, "_first", "_before"] + ([size_col] if size_col else [])
    spans = spans.select(*keep)

    cond = [ordered["_pid"] == spans["_pid"]] + [ordered[n].eqNullSafe(spans[n]) for n in gnames]
    if gnames:
        joined = ordered.join(spans, reduce(lambda a, b: a & b, cond), "inner")
    else:
        # Only one row per partition: a proven bound, so broadcast it.
        joined = join_small(ordered, spans, cond, "inner", small_rows=0)
    rank = (joined["_before"] + joined["_idx"] - joined["_first"] + 1).cast("bigint")
    out_cols = [ordered[c] for c in df.columns] + [rank.alias(rank_col)]
    if size_col:
        out_cols.append(spans[size_col].cast("bigint").alias(size_col))
    return joined.select(*out_cols)


def global_positions(df: DataFrame, order: list[Column | str], rank_col: str = "position") -> DataFrame:
    """1-based position of every row in the total order ``order``,
    without funnelling rows through a single partition."""
    return number_within_groups(df, [], order, rank_col=rank_col)
