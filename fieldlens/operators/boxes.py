"""Join shapes whose bounding boxes overlap, on a grid with cells of many sizes.

Each box has a level of its own: the smallest power of two that is at least as
long as its longer side.  On the grid of that level it touches at most four
cells.  Every box is entered in the grids of its own and all coarser levels in
use, and meets the boxes that have their own level there.  A box as large as a
country thus costs no more cells than a garden, and a cell brings together only
what is about as near as the larger shape is wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ["x_min", "y_min", "x_max", "y_max"]


def overlapping_boxes(boxes: DataFrame, key: str, payload: list[str], allowed: Column) -> DataFrame:
    """``boxes(key, x_min, y_min, x_max, y_max, *payload)`` -> ``a, b``: each pair
    of keys, a before b, whose boxes share some area, once.

    ``allowed`` is a condition on payload columns with the suffixes _a and _b; it
    must not depend on which is which.  Boxes without area take no part."""
    width = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    boxes = boxes.filter("x_min < x_max and y_min < y_max").select(
        key, *SIDES, *payload, F.ceil(F.log2(width)).cast("int").alias("level"))
    # At most one level for each exponent of a double.
    levels = sorted(r["level"] for r in boxes.select("level").distinct().collect())
    coarser = F.filter(F.array(*[F.lit(n) for n in levels]).cast("array<int>"), lambda n: n >= F.col("level"))

    def cell(value: Column, grid: str) -> Column:
        return F.floor(value / F.pow(F.lit(2.0), F.col(grid)))

    def entered(rows: DataFrame, grid: str) -> DataFrame:
        for axis in "xy":
            span = F.sequence(cell(F.col(f"{axis}_min"), grid), cell(F.col(f"{axis}_max"), grid))
            rows = rows.withColumn(f"cell_{axis}", F.explode(span))
        return rows

    def named(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("grid", "cell_x", "cell_y", *[F.col(c).alias(f"{c}_{side}") for c in (key, "level", *SIDES, *payload)])

    small = named(entered(boxes.withColumn("grid", F.explode(coarser)), "grid"), "a")
    large = named(entered(boxes.withColumn("grid", F.col("level")), "grid"), "b")
    pairs = small.join(large, ["grid", "cell_x", "cell_y"])
    left, bottom = F.greatest("x_min_a", "x_min_b"), F.greatest("y_min_a", "y_min_b")
    overlap = (left < F.least("x_max_a", "x_max_b")) & (bottom < F.least("y_max_a", "y_max_b"))
    # Of the cells in which two boxes meet, the one with their common corner counts.
    here = (cell(left, "grid") == F.col("cell_x")) & (cell(bottom, "grid") == F.col("cell_y"))
    once = (F.col("level_a") < F.col("level_b")) | (F.col(f"{key}_a") < F.col(f"{key}_b"))
    return pairs.filter(overlap & here & once & allowed).select(
        F.least(f"{key}_a", f"{key}_b").alias("a"), F.greatest(f"{key}_a", f"{key}_b").alias("b"))
