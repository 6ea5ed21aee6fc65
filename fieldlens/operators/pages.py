"""Pages of a table in a fixed order, each at about the same cost.

The rows are sorted once, over all tasks, and stored with a number that rises
in that order and names the sorted range they lie in.  The size of each range
tells which numbers a page covers, and Parquet skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.sources.sinks import VersionedTable

_RANGE_BITS = 33          # monotonically_increasing_id keeps the place in a range below these
_AT, _RANGE = "_at", "_range"


class OrderedTable:
    """Rows stored in one total order, and the sizes of its sorted ranges."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = VersionedTable(spark, f"{path}/rows")
        self.ranges = VersionedTable(spark, f"{path}/ranges")

    def filled(self) -> bool:
        return self.ranges.latest() is not None

    def fill(self, rows: DataFrame, order: list[Column | str]) -> None:
        """Store ``rows`` by ``order``, which must leave no ties.  The table
        counts as filled once the ranges are stored, after the rows."""
        stored = self.rows.add(rows.orderBy(*order).withColumn(_AT, F.monotonically_increasing_id()))
        sizes = stored.groupBy(F.shiftright(_AT, _RANGE_BITS).alias(_RANGE)).agg(F.count(F.lit(1)).alias("n"))
        until = F.sum("n").over(Window.orderBy(_RANGE))          # one row for each range
        self.ranges.add(sizes.withColumn("before", until - F.col("n")))

    def page(self, offset: int, size: int, rank: str) -> DataFrame:
        """Rows offset+1 .. offset+size with their ``rank`` in the whole order."""
        touched = self.ranges.latest().filter(
            (F.col("before") < offset + size) & (F.col("before") + F.col("n") > offset))
        first, last = (touched.agg(f(F.struct(_RANGE, "before")).alias("r")).first()["r"] for f in (F.min, F.max))
        rows = self.rows.latest()
        if first is None:
            return rows.limit(0).withColumn(rank, F.lit(0).cast("bigint")).drop(_AT)
        low = (first[_RANGE] << _RANGE_BITS) + max(0, offset - first["before"])
        high = (last[_RANGE] << _RANGE_BITS) + offset + size - 1 - last["before"]
        found = rows.filter(F.col(_AT).between(low, high)).withColumn(_RANGE, F.shiftright(_AT, _RANGE_BITS))
        place = F.col(_AT).bitwiseAND(F.lit((1 << _RANGE_BITS) - 1))
        return found.join(touched, _RANGE).withColumn(rank, F.col("before") + place + 1).drop(_AT, _RANGE, "before", "n")
