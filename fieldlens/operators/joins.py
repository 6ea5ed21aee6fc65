"""Joins with usually small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               small_rows: int | None = None) -> DataFrame:
    """Join with a side that is usually small.  Whether it is broadcast is
    Spark's choice, by its size in bytes."""
    return big.join(small, on, how)


def counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a small derived table and return it with its row count."""
    df = df.cache()
    return df, df.count()
