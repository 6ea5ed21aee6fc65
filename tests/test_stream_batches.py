"""Streams take what waits in few batches, however many files it lies in."""

import datetime as dt
import os

from fieldlens.sources.inbox import save_upload
from fieldlens.streaming import uploads


def test_waiting_uploads_are_taken_together(spark, tmp_path):
    """Made-up uploads of one record each."""
    for i in range(120):
        save_upload(f"{tmp_path}/inbox", {"id": i, "file_name": "a.csv", "file_path": f"u/{i}/a.csv", "uploaded_by_uid": "u",
                                          "date_added": dt.datetime(2024, 1, 1, 0, 0, i % 60)}, f"KEY\nk{i}\n".encode())
    found = uploads.upload_submission_merge(spark, f"{tmp_path}/inbox", f"{tmp_path}/state")
    assert sorted((r["submission_key"], r["arrivals"]) for r in found.collect()) == sorted((f"k{i}", 1) for i in range(120))
    assert os.listdir(f"{tmp_path}/state/parsed") == ["batch_id=0"]
