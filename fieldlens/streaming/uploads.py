"""Streams over the inbox of uploaded files (see ``sources/inbox.py``).

Each job takes what has arrived, stops, and resumes from its state folder on the
next run.  See ``streaming/jobs.py`` for the streams over landed survey loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import csvparse
from fieldlens.operators.entities import first_per_key
from fieldlens.session import checkpoint_root, scratch_path
from fieldlens.sources.buckets import BucketedTable
from fieldlens.sources.inbox import arriving_uploads, upload_contents
from fieldlens.streaming.landing import StreamState

#: Uploads that a batch takes.  They are small files, while each batch has a cost of its own.
BATCH_UPLOADS = 10_000
UPLOAD_ORDER = ["date_added", "id"]
UPLOAD_COLUMNS = ["id", "file_path", "uploaded_by_uid", "date_added", "size"]
#: Answers that the stored submissions hold, by column.
SUBMISSION_ANSWERS = {"submission_key": "KEY", "farmer_name": "farmer_name", "gender": "gender",
                      "yield_daily": "PGS_total_yield_daily"}
SUBMISSIONS = ("submission_key string, date_added timestamp_ntz, document_id bigint, record_no int, farmer_name string,"
               " gender string, yield_daily string, documents array<bigint>")


def _take(spark: SparkSession, state: StreamState, inbox: str, max_files_per_trigger: int, take) -> None:
    """Give every upload that has arrived to ``take``, in batches, once."""
    checkpoint_root(spark)
    query = (arriving_uploads(spark, inbox, max_files_per_trigger).writeStream.foreachBatch(take)
             .option("checkpointLocation", state.checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def first_uploads(uploads: DataFrame) -> DataFrame:
    """The earliest upload of each path."""
    return first_per_key(uploads, [F.col("file_path").alias("_path")], UPLOAD_ORDER, UPLOAD_COLUMNS)


def upload_stream(spark: SparkSession, inbox: str, state_root: str | None = None,
                  max_files_per_trigger: int = BATCH_UPLOADS) -> DataFrame:
    """Register uploaded files as they arrive; each path counts once, as it was
    first sent, across restarts.  The state has its own folder, apart from batch
    uploads, and holds each batch's first upload per path."""
    state = StreamState(spark, state_root or scratch_path(spark, "upload-stream"))
    _take(spark, state, inbox, max_files_per_trigger,
          lambda batch, number: state.write("documents", number, first_uploads(batch)) and None)
    return first_uploads(state.read("documents")).select(*UPLOAD_COLUMNS)


def latest_submissions(rows: DataFrame) -> DataFrame:
    """One row per submission key: the record from the latest upload, in a file
    the last one, and all documents that hold the key."""
    order = ["date_added", "document_id", "record_no"]
    others = [c for c in SUBMISSION_ANSWERS if c != "submission_key"]
    found = rows.groupBy("submission_key").agg(
        F.max(F.struct(*order, *others)).alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("documents")))).alias("documents"))
    return found.select("submission_key", "latest.*", "documents")


def upload_submission_merge(spark: SparkSession, inbox: str, state_root: str | None = None,
                            max_files_per_trigger: int = BATCH_UPLOADS) -> DataFrame:
    """Merge the records of uploaded CSV files into one stored table of submissions.

    Files must be UTF-8, have records as wide as their header and a column ``KEY``;
    others are rejected, which ``upload_reports`` tells.  ``arrivals`` counts the
    documents that hold a key.  Uploads may be taken in any order and more than once,
    and the stream may stop anywhere: the table comes out the same."""
    state = StreamState(spark, state_root or scratch_path(spark, "upload-merge"))
    submissions = BucketedTable(spark, f"{state.root}/submissions", "submission_key", SUBMISSIONS)
    csvparse.ship()
    parse = csvparse.answer_batches(list(SUBMISSION_ANSWERS.values()), "KEY")

    def merge(batch: DataFrame, number: int) -> None:
        notes = batch.filter(F.lower("file_name").endswith(".csv") & (F.col("size") > 0)).dropDuplicates(["id"])
        parsed = state.write("parsed", number, upload_contents(notes, inbox).mapInPandas(parse, csvparse.ANSWER_SCHEMA)
                             .join(notes.select(F.col("id").alias("document_id"), "file_path", "date_added"), "document_id"))
        answers = [F.get("answers", F.lit(i)).alias(name) for i, name in enumerate(SUBMISSION_ANSWERS)]
        records = parsed.filter("status is null").select(
            "date_added", "document_id", "record_no", *answers, F.array("document_id").alias("documents"))
        submissions.merge(latest_submissions(records.filter("submission_key <> ''")), latest_submissions, version=number)

    _take(spark, state, inbox, max_files_per_trigger, merge)
    return submissions.read().select("submission_key", "document_id", "record_no", "farmer_name", "gender", "yield_daily",
                                     F.size("documents").cast("bigint").alias("arrivals"))


def upload_reports(spark: SparkSession, state_root: str) -> DataFrame:
    """What became of each CSV file that ``upload_submission_merge`` took: its
    ``status`` (loaded, rejected, or no key) and number of records."""
    parsed = StreamState(spark, state_root).read("parsed").filter("status is not null")
    return parsed.select("document_id", "file_path", "status", F.col("record_no").alias("records")).distinct()
