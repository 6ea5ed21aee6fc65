"""A stored table with one row per key, to which small changes are cheap.

Rows lie in buckets by a hash of their key.  A merge reads and rewrites only the
buckets that its rows fall into.  Every version is a list of the folders that hold
its buckets, written last: a merge that stops half-way changes nothing, and one
that is done again starts from the same version as before.  Reading opens one
folder a bucket, however many merges there were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = "attempt string, bucket int, folder string"


class BucketedTable:
    """The table at ``path``, keyed by the column ``key``.

    ``buckets`` must stay the same for a table: about its size divided by what one
    task handles well."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = 64):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path.rstrip("/"), key, schema, buckets

    def version(self, before: int | None = None) -> int | None:
        """The newest version, or the newest one before another."""
        try:
            notes = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.path}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        number = F.regexp_extract("path", "/version-([0-9]+)/", 1).cast("bigint").alias("number")
        found = notes.select(number)                 # lists the files, reads none
        return found.filter(F.lit(True) if before is None else F.col("number") < before).agg(F.max("number")).first()[0]

    def folders(self, version: int | None) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        if version is None:
            return {}
        rows = self.spark.read.schema(_VERSION).json(f"{self.path}/versions/version-{version}").collect()
        attempt = max((r["attempt"] for r in rows), default=None)        # repeated merges have equal rows
        return {r["bucket"]: r["folder"] for r in rows if r["attempt"] == attempt and r["folder"]}

    def read(self, folders: dict[int, str] | None = None) -> DataFrame:
        """The table, or what some folders hold."""
        folders = self.folders(self.version()) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
        """Make ``version`` (the next one unless given) from the one before it.

        ``combine`` turns stored and new rows of the same keys into one row per key.
        Returns how many buckets were written."""
        if version is None:
            version = (self.version() or 0) + 1
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        folders = self.folders(self.version(before=version))
        rows = rows.select(*self.spark.createDataFrame([], self.schema).columns).persist()
        touched = {r["bucket"] for r in rows.select(bucket).distinct().collect()}
        attempt = uuid.uuid4().hex
        if touched:
            stored = self.read({b: f for b, f in folders.items() if b in touched})
            merged = combine(stored.unionByName(rows)).select("*", bucket)
            data = f"{self.path}/data/{attempt}"
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)
            folders |= {b: f"{data}/bucket={b}" for b in touched}
        rows.unpersist()
        listed = [(attempt, b, f) for b, f in folders.items()] or [(attempt, None, None)]
        self.spark.createDataFrame(listed, _VERSION).coalesce(1).write.mode("append").json(
            f"{self.path}/versions/version-{version}")
        return len(touched)
