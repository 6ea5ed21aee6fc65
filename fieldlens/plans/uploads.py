"""Uploaded documents: ingest, history, per-owner summaries, repeated
uploads and CSV parsing of uploaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import csvparse
from fieldlens.plans.loading import _out
from fieldlens.sources.landing import table_path
from fieldlens.sources.sinks import append_events, if_present, save, stamp_defaults

DOCUMENT_COLUMNS = ["id", "file_name", "file_path", "uploaded_by_uid", "date_added", "status"]


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "uploaded_documents"))


def ingest_documents(arrivals: DataFrame, path: str) -> DataFrame:
    """Append arriving uploads with content to the document table at
    ``path``: status defaults to 'uploaded', the insert time to now, and
    the byte size is recorded.  Returns the appended rows as stored."""
    docs = arrivals.filter(F.col("document").isNotNull())
    docs = stamp_defaults(docs, {"status": "uploaded"}, at_column="date_added")
    docs = docs.withColumn("size", F.octet_length("document").cast("bigint"))
    docs.write.mode("append").parquet(path)
    return docs


def upload_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store uploaded files with name, path, owner, time, status and size,
    skipping files without content (empty files are kept).  A document table
    kept in ``out_dir`` gains only the uploads whose id it lacks."""
    path = _out(spark, out_dir, "documents")
    arrivals = uploads(spark, base_dir)
    known = if_present(lambda: spark.read.parquet(path).select("id"))
    ingest_documents(arrivals if known is None else arrivals.join(known, "id", "left_anti"), path)
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS, "size")


def upload_history(spark: SparkSession, base_dir: str,
                   owner: str = "a212307e-48bc-405a-a46d-96442ba6128b") -> DataFrame:
    """One owner's uploads with names, times and statuses, without bytes."""
    return uploads(spark, base_dir).filter(F.col("uploaded_by_uid") == owner).select(
        "id", "file_name", "date_added", "status")


def upload_owner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploading user: uploads, distinct names, bytes, first and last
    upload time, and the user's name."""
    docs = uploads(spark, base_dir)
    g = docs.groupBy("uploaded_by_uid").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("file_name").alias("file_names"),
        F.sum(F.coalesce(F.octet_length("document"), F.lit(0))).cast("bigint").alias("bytes"),
        F.min("date_added").alias("first_added"), F.max("date_added").alias("last_added"))
    users = spark.read.parquet(table_path(base_dir, "app_users")).groupBy("uid").agg(
        F.min_by("user_name", "id").alias("user_name"))
    out = g.join(users, g["uploaded_by_uid"] == users["uid"], "left")
    return out.select("uploaded_by_uid", "user_name", "uploads", "file_names", "bytes",
                      "first_added", "last_added")


def duplicate_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files sent more than once by the same owner with the same name and
    identical bytes.  Groups on a SHA-256 digest and length of the bytes, so
    the shuffle carries digests, not documents."""
    docs = uploads(spark, base_dir).filter(F.col("document").isNotNull())
    g = docs.groupBy("uploaded_by_uid", "file_name", F.sha2("document", 256).alias("_d"),
                     F.octet_length("document").alias("_n")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("date_added", "id")).alias("_first"),
        F.min("date_added").alias("first_added"), F.max("date_added").alias("last_added"))
    return g.filter(F.col("copies") >= 2).select(
        "uploaded_by_uid", "file_name", "copies", F.col("_first.id").alias("first_id"),
        "first_added", "last_added")


def parse_csv_documents(docs: DataFrame) -> DataFrame:
    """Parse uploaded CSV documents (``id``, ``document``) in Arrow batches;
    each document is parsed whole by one task, documents in parallel."""
    csvparse.ship()
    return docs.select("id", "document").mapInPandas(csvparse.parse_batches, csvparse.PARSED_SCHEMA)


def upload_csv_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse uploaded .csv documents into text answers; a document with a
    record of the wrong width (or invalid UTF-8) gives no rows.  Writes a
    per-document load report and logs a start event per document."""
    docs = uploads(spark, base_dir)
    docs = docs.filter(F.lower("file_name").endswith(".csv") & F.col("document").isNotNull()
                       & (F.octet_length("document") > 0))
    parsed = parse_csv_documents(docs).cache()
    report = parsed.filter(F.col("kind") == "doc").select(
        F.col("document_id"), "status", "records")
    save(report, _out(spark, out_dir, "csv_load_report"))
    events = docs.select(F.col("date_added").cast("timestamp").alias("event_time"),
                         F.lit("CSVLoader").alias("event_source"),
                         F.lit("Start loading document").alias("event_message"),
                         F.col("file_path").alias("event_detail"))
    append_events(events, _out(spark, out_dir, "event_log"))
    return parsed.filter(F.col("kind") == "cell").select(
        "document_id", "record_no", "position", "header", "value")
