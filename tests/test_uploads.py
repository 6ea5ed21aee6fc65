"""The inbox of uploaded files: made-up uploads, stops at every write, restarts."""

import datetime as dt
import random

import pytest

from fieldlens.sources.buckets import BucketedTable
from fieldlens.sources.inbox import save_upload
from fieldlens.streaming import uploads

HEADER = "KEY,farmer_name,gender,PGS_total_yield_daily\r\n"
FILES = [("a.csv", HEADER + "k1,Noi,male,5\r\nk2,Lek,,\r\nk1,Noi,male,6\r\n"), ("_b.CSV", "﻿gender,KEY\nfemale,k2\nx,\n"),
         ("a.csv", HEADER + "k1,Noi,male,5\r\nk2,Lek,,\r\nk1,Noi,male,6\r\n"), ("short.csv", HEADER + "k1,Noi\r\n"),
         ("nokey.csv", "key,gender\nk9,male\n"), ("bad.csv", b"KEY\n\xff\n"), ("empty.csv", ""), ("notes.txt", HEADER + "k8,,,\n"),
         ("late.csv", HEADER + 'k3,"Dee, ""D""\nJr",female,7\r\n')]
EXPECTED = [("k1", 2, 4, "Noi", "male", "6", 2), ("k2", 2, 3, "Lek", "", "", 3), ("k3", 8, 2, 'Dee, "D"\nJr', "female", "7", 1)]


def put(inbox, numbers):
    for i in numbers:
        name, content = FILES[i]
        note = {"id": i, "file_name": name, "file_path": f"uploads/u/{name}", "uploaded_by_uid": "u",
                "date_added": dt.datetime(2024, 1, 1, 0, 0, i)}
        save_upload(inbox, note, content if isinstance(content, bytes) else content.encode())


def test_each_path_is_registered_once(spark, tmp_path):
    inbox, state = f"{tmp_path}/inbox", f"{tmp_path}/state"
    for numbers in ([2, 3, 1], [0, 6], []):
        put(inbox, numbers)
        found = uploads.upload_stream(spark, inbox, state, max_files_per_trigger=2)
    assert sorted((r["id"], r["file_path"], r["size"]) for r in found.collect()) == [
        (0, "uploads/u/a.csv", len(FILES[0][1])), (1, "uploads/u/_b.CSV", len(FILES[1][1].encode())), (3, "uploads/u/short.csv", len(FILES[3][1])),
        (6, "uploads/u/empty.csv", 0)]


class Stopped(Exception):
    pass


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "key", "key string, n bigint", buckets=16)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "key string, n bigint")

    def largest(found):
        return found.groupBy("key").max("n").toDF("key", "n")

    assert table.read().count() == 0
    assert table.merge(rows, largest) == 16
    before = table.folders(table.version())
    assert table.merge(spark.createDataFrame([("k7", 1000)], "key string, n bigint"), largest) == 1
    after = table.folders(table.version())
    assert sum(before[b] != after[b] for b in before) == 1
    assert table.merge(rows.limit(0), largest) == 0 and table.version() == 3
    assert {r["key"]: r["n"] for r in table.read().collect()} == {f"k{i}": 1000 if i == 7 else i for i in range(200)}
