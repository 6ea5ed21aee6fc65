"""Landing tables: positional survey records and what each load means.

A landing table holds one row per CSV record of many loads.  Record 1 of a
load is its header record; ``csv_fieldN`` means "the column named by the
header record at position N", so the same header can sit at different
positions in different loads (the parent form changed over time).

``Landing`` derives a *load profile*: one row per load with its header
names, width, record count, short-record count, validity and whether it is
its file's current load.  Counts come from a hash aggregate per load and
first-null position (combined map-side); headers come from the header
records alone.  Both are kept for each file of the table, so when a file
lands only that file is read.  The profile is small (one row per file load)
and stored for each state of the files; whether a join broadcasts it is left
to Spark.

Header resolution (``answers``) turns header names into per-load positions
on the profile, then collects the few distinct positions each header takes
to the Spark driver.  The record scan then reads only the ``csv_fieldN``
columns that can hold a requested header, and picks the right one per load
with a ``CASE`` on the load's position: column pruning reaches Parquet.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators.joins import join_small
from fieldlens.session import scratch_path
from fieldlens.sources.buckets import BucketedTable

# Landing table name for each form of a file set.
FORM_TABLES = {"parent": "survey_parent", "plots": "survey_plots", "somrom": "survey_somrom"}
FILE_ROLES = {"parent": "P", "plots": "C", "somrom": "C"}
META = ["id", "fileset_id", "file_name", "load_id", "loaded_at", "record_no"]
LOAD_KEYS = ["load_id", "file_name", "fileset_id", "loaded_at"]
ORDER = ["loaded_at", "load_id", "record_no"]
SCOPES = ("current", "valid", "all")


def field_names(df: DataFrame) -> list[str]:
    """The csv_fieldN columns of a landing table in position order."""
    cols = [c for c in df.columns if c.startswith("csv_field") and c[9:].isdigit()]
    return sorted(cols, key=lambda c: int(c[9:]))


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


#: Where load profiles are stored, with their schemas, by table and state of its files.
_PROFILES: dict[tuple, tuple] = {}
_FOLDERS: dict[tuple, str | None] = {}
#: A shared folder that keeps what was read of each file for later sessions too.
PROFILE_FOLDER = "spark.fieldlens.profiles"
#: What tells one state of a file from another.
FILE = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
_FILE_LOADS = ("file string, load_id bigint, file_name string, fileset_id bigint, loaded_at timestamp,"
               " hist array<struct<first_null: int, n: bigint>>, hdr array<string>")


@dataclass
class Resolved:
    """Where each requested header lives: per-load positions and the set of
    positions that occur anywhere (collected from the small profile)."""
    positions: DataFrame
    occurring: dict[str, list[int]]
    loads: int


class Landing:
    """One landing table (one form) and its derived load profile."""

    def __init__(self, spark: SparkSession, path: str, form: str):
        self.spark = spark
        self.form = form
        self.path = path
        self.df = spark.read.parquet(path)
        self.fields = field_names(self.df)
        self._profile: DataFrame | None = None
        self._profile_rows: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str, form: str) -> "Landing":
        return cls(spark, table_path(base_dir, FORM_TABLES[form]), form)

    # ------------------------------------------------------------------ profile
    def files(self) -> DataFrame:
        """The table's files as they are now, one ``file`` text each; lists them
        without reading any."""
        listed = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path)
        return listed.select(F.to_json(F.struct(*FILE)).alias("file"))

    def state(self) -> tuple[int, int]:
        """What tells this state of the table's files from any other."""
        return tuple(self.files().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file"))).first())

    def _file_loads(self) -> DataFrame:
        """What each file holds of each load.  Reads only files not seen before."""
        kept = self.spark.conf.get(PROFILE_FOLDER, None)
        if kept:
            folder = f"{kept.rstrip('/')}/{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        else:
            key = (self.spark.sparkContext.applicationId, self.path)
            folder = _FOLDERS.setdefault(key, None) or scratch_path(self.spark, "file-profiles")
            _FOLDERS[key] = folder
        table = BucketedTable(self.spark, folder, "file", _FILE_LOADS, buckets=8)
        files = self.files()
        new = [r["file"] for r in files.join(table.read(), "file", "left_anti").collect()]
        if new:
            # Spark leaves out the other files when it plans the scan.
            paths = [json.loads(f)["file_path"] for f in new]
            landed = self.df.filter(F.col("_metadata.file_path").isin(paths)).select("*", F.struct(*FILE).alias("file"))
            # The text that names a file is made once a load, not for each of its records.
            held = load_parts(landed, self.fields, "file").withColumn("file", F.to_json("file"))
            table.merge(held.coalesce(table.buckets), lambda rows: rows.dropDuplicates(["file", *LOAD_KEYS]))
        return table.read().join(files, "file", "left_semi")

    def profile(self) -> DataFrame:
        """One row per load: load keys, form, width, headers (array of the
        header record's fields 1..width), records, short_records, valid,
        is_current, status.  Stored once for each state of the table's files,
        so every job reuses it until files land, change or go."""
        if self._profile is None:
            key = (self.spark.sparkContext.applicationId, self.path, self.form, *self.state())
            if key not in _PROFILES:
                plan = mark_current(summaries_of(self._file_loads(), self.form))
                path = scratch_path(self.spark, "load-profile")
                plan.write.parquet(path)
                _PROFILES[key] = path, plan.schema
            path, schema = _PROFILES[key]
            self._profile = self.spark.read.schema(schema).parquet(path)
        return self._profile

    def profile_rows(self) -> int:
        if self._profile_rows is None:
            self._profile_rows = self.profile().count()
        return self._profile_rows

    def loads(self, scope: str = "current") -> DataFrame:
        prof = self.profile()
        if scope == "current":
            return prof.filter("is_current")
        if scope == "valid":
            return prof.filter("valid")
        if scope == "all":
            return prof
        raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")

    # --------------------------------------------------------------- resolution
    def resolve(self, headers: list[str], scope: str = "current") -> Resolved:
        """Per-load position of each header (first exact match, null if the
        load lacks it) and the distinct positions each header takes."""
        loads = self.loads(scope)
        pos_cols = [F.nullif(F.array_position("headers", F.lit(h)), F.lit(0)).cast("int")
                    .alias(f"_p{i}") for i, h in enumerate(headers)]
        positions = loads.select("load_id", *pos_cols)
        summary = positions.agg(F.count(F.lit(1)).alias("n"),
                                *[F.collect_set(f"_p{i}").alias(f"_s{i}")
                                  for i in range(len(headers))]).first()
        occurring = {h: sorted(summary[f"_s{i}"]) for i, h in enumerate(headers)}
        return Resolved(positions, occurring, int(summary["n"]))

    def records(self, scope: str = "current", include_header: bool = False) -> DataFrame:
        """Records of the loads in scope (all landing columns)."""
        loads = self.loads(scope).select("load_id")
        df = self.df if include_header else self.df.filter(F.col("record_no") > 1)
        return join_small(df, loads, "load_id", "left_semi", self.profile_rows())

    def answers(self, headers: list[str] | dict[str, str], scope: str = "current",
                extra: list[str] | None = None) -> DataFrame:
        """Records with record_no > 1 of the loads in scope, one column per
        requested header holding that record's answer (null when its load
        lacks the header).  ``headers`` maps output names to header texts, or
        lists header texts used as names.  ``extra`` adds landing columns."""
        mapping = dict(headers) if isinstance(headers, dict) else {h: h for h in headers}
        names, texts = list(mapping), list(mapping.values())
        res = self.resolve(texts, scope)
        by_text = res.occurring
        needed = sorted({p for ps in by_text.values() for p in ps})
        keep = [c for c in META if c != "id"] + [c for c in (extra or []) if c not in META]
        recs = self.df.filter(F.col("record_no") > 1).select(
            *keep, *[self.fields[p - 1] for p in needed])
        joined = join_small(recs, res.positions, "load_id", "inner", res.loads)
        outs = []
        for i, (name, text) in enumerate(zip(names, texts)):
            outs.append(pick_field(F.col(f"_p{i}"), by_text[text], self.fields).alias(name))
        return joined.select(*keep, *outs)


def load_summaries(df: DataFrame, fields: list[str], form: str) -> DataFrame:
    """One row per load of ``df``: load keys, form, width, headers (fields
    1..width of the header record), records, short_records and valid."""
    return summaries_of(load_parts(df, fields), form)


def load_parts(df: DataFrame, fields: list[str], *parts: str) -> DataFrame:
    """For each load, or for each load in each of ``parts``: how many records have
    their first null where (``hist``), and the header record (``hdr``) if it is there."""
    n = len(fields)
    first_null = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(i + 1))
                              for i, f in enumerate(fields)], F.lit(n + 1))
    header = F.col("record_no") == 1
    # Per load and first-null position: a hash aggregate combined map-side,
    # so the shuffle carries at most width+2 rows per load whatever its size.
    # Only header records fill hdr, so one scan finds both.
    shapes = (df.select(*parts, *LOAD_KEYS, F.when(~header, first_null).alias("first_null"),
                        F.when(header, F.array(*fields)).alias("hdr"))
              .groupBy(*parts, *LOAD_KEYS, "first_null", "hdr").agg(F.count(F.lit(1)).alias("n")))
    return shapes.groupBy(*parts, *LOAD_KEYS).agg(
        F.collect_list(F.when(F.col("first_null").isNotNull(),
                              F.struct("first_null", "n"))).alias("hist"),
        F.max("hdr").alias("hdr"))


def summaries_of(parts: DataFrame, form: str) -> DataFrame:
    """One row per load from what ``load_parts`` found."""
    loads = parts.groupBy(*LOAD_KEYS).agg(F.flatten(F.collect_list("hist")).alias("hist"), F.max("hdr").alias("hdr"))
    width = F.coalesce(F.size(F.filter("hdr", lambda x: x.isNotNull())), F.lit(0))
    loads = loads.select(
        *LOAD_KEYS,
        F.lit(form).alias("form"),
        width.cast("int").alias("width"),
        F.coalesce(F.slice("hdr", 1, F.greatest(width, F.lit(1))),
                   F.array().cast("array<string>")).alias("headers"),
        F.aggregate("hist", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]).alias("records"),
        F.col("hist"),
    )
    loads = loads.withColumn("short_records", F.aggregate(
        F.filter("hist", lambda x: x["first_null"] <= F.col("width")),
        F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"])).drop("hist")
    loads = loads.withColumn("headers", F.when(F.col("width") > 0, F.col("headers"))
                             .otherwise(F.array().cast("array<string>")))
    return loads.withColumn("valid", F.col("short_records") == 0)


def mark_current(loads: DataFrame) -> DataFrame:
    """Add is_current (newest valid load of its file by loaded_at, then
    load_id) and status (rejected, current or superseded)."""
    newest = Window.partitionBy("file_name").orderBy(
        F.col("valid").desc(), F.col("loaded_at").desc(), F.col("load_id").desc())
    loads = loads.withColumn("is_current", F.col("valid") & (F.row_number().over(newest) == 1))
    status = (F.when(~F.col("valid"), "rejected")
              .when(F.col("is_current"), "current").otherwise("superseded"))
    return loads.withColumn("status", status)


def pick_field(position: Column, candidates: list[int], fields: list[str]) -> Column:
    """The csv_fieldN column at ``position``, over the positions that occur."""
    expr = None
    for p in candidates:
        expr = (F.when(position == p, F.col(fields[p - 1])) if expr is None
                else expr.when(position == p, F.col(fields[p - 1])))
    return expr if expr is not None else F.lit(None).cast("string")


class Survey:
    """The three landing tables of a survey, opened lazily from one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._forms: dict[str, Landing] = {}

    def __getitem__(self, form: str) -> Landing:
        if form not in self._forms:
            self._forms[form] = Landing.open(self.spark, self.base_dir, form)
        return self._forms[form]

    @property
    def parent(self) -> Landing:
        return self["parent"]

    @property
    def plots(self) -> Landing:
        return self["plots"]

    @property
    def somrom(self) -> Landing:
        return self["somrom"]

    def profiles(self) -> DataFrame:
        """Load profiles of all three forms, stacked."""
        out = None
        for form in FORM_TABLES:
            p = self[form].profile()
            out = p if out is None else out.unionByName(p)
        return out
