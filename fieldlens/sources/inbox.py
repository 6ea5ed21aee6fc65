"""The inbox of uploaded files.

An upload is two files: its content, under ``files/``, and then a small JSON note
under ``notes/`` that says what it is called, who sent it and when.  A stream
follows the notes, so it never sees a file that is still being written, and takes
empty files and names that begin with ``_`` or ``.`` like all others.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

NOTE = "id bigint, file_name string, file_path string, uploaded_by_uid string, date_added timestamp_ntz, size bigint"


def _storage(inbox: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds an inbox, and its folder there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", inbox) if ":" in inbox else f"file://{inbox}")


def save_upload(inbox: str, note: dict, content: bytes) -> None:
    """Put an uploaded file into the inbox, a folder on any storage that pyarrow
    reaches.  ``note`` has the fields of ``NOTE`` but for the size; its id must be
    new to the inbox."""
    storage, root = _storage(inbox)
    note = {**note, "date_added": note["date_added"].isoformat(), "size": len(content)}
    for folder in ("files", "notes"):
        storage.create_dir(f"{root}/{folder}")
    with storage.open_output_stream(f"{root}/files/{note['id']}") as file:
        file.write(content)
    with storage.open_output_stream(f"{root}/notes/_{note['id']}") as file:
        file.write(json.dumps(note).encode())
    storage.move(f"{root}/notes/_{note['id']}", f"{root}/notes/{note['id']}.json")     # now the stream sees it


def arriving_uploads(spark: SparkSession, inbox: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of the notes of uploads, each taken once."""
    return spark.readStream.schema(NOTE).option("maxFilesPerTrigger", max_files_per_trigger).json(f"{inbox}/notes")


def upload_contents(notes: DataFrame, inbox: str) -> DataFrame:
    """``id, content`` of a batch of uploads that are not empty.  The notes are dealt
    to all tasks, and each task reads the files of its own."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def read(batches):
        storage, root = _storage(inbox)
        for batch in batches:
            for upload in batch.column("id"):
                with storage.open_input_stream(f"{root}/files/{upload}") as file:
                    yield pa.record_batch({"id": pa.array([upload.as_py()], pa.int64()),
                                           "content": pa.array([file.read()], pa.binary())})

    tasks = 4 * notes.sparkSession.sparkContext.defaultParallelism
    return notes.filter("size > 0").select("id").repartition(tasks, "id").mapInArrow(read, "id bigint, content binary")
