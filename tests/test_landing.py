"""Load validity, current loads, header resolution and catalogue names on a
small landing table built here (made-up keys and answers)."""

import datetime as dt

import pytest
from fieldlens.sources import landing as landing_module
from fieldlens.sources.landing import Landing
from tests.small_survey import PARENT_LOADS
from tests.small_survey import landing as landed

T = [dt.datetime(2023, 1, d) for d in range(1, 6)]
SCHEMA = ("id bigint, fileset_id bigint, file_name string, load_id bigint, loaded_at timestamp, "
          "record_no int, csv_field1 string, csv_field2 string, csv_field3 string, csv_field4 string")
ROWS = [
    # file a.csv, load 1: older layout
    (1, 1, "a.csv", 1, T[0], 1, "KEY", "gender", "x", "y"),
    (2, 1, "a.csv", 1, T[0], 2, "k1", "male", "a", "b"),
    (3, 1, "a.csv", 1, T[0], 3, "k2", "", "c", "d"),
    # file a.csv, load 2: newer layout with consent, valid -> current
    (4, 1, "a.csv", 2, T[1], 1, "KEY", "consent", "gender", "x"),
    (5, 1, "a.csv", 2, T[1], 2, "k1", "yes", "female", "z"),
    (6, 1, "a.csv", 2, T[1], 3, "k1", "yes", "female", "z"),
    # file a.csv, load 3: newest but a record is cut short -> rejected
    (7, 1, "a.csv", 3, T[2], 1, "KEY", "gender", "x", None),
    (8, 1, "a.csv", 3, T[2], 2, "k9", None, None, None),
    # file b.csv: width 2, nulls past the width are fine; repeated headers
    (9, 2, "b.csv", 4, T[3], 1, "KEY", "gender", None, None),
    (10, 2, "b.csv", 4, T[3], 2, "k5", "male", None, None),
    (11, 2, "c.csv", 5, T[4], 1, "KEY", "x", "x", "X"),
    (12, 2, "c.csv", 5, T[4], 2, "k6", "", " ", "v"),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing") / "survey_parent.parquet")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    return Landing(spark, path, "parent")


def test_profile_status(landing):
    prof = {r["load_id"]: r for r in landing.profile().collect()}
    assert {k: v["status"] for k, v in prof.items()} == {
        1: "superseded", 2: "current", 3: "rejected", 4: "current", 5: "current"}
    assert {k: v["width"] for k, v in prof.items()} == {1: 4, 2: 4, 3: 3, 4: 2, 5: 4}
    assert prof[3]["short_records"] == 1
    assert prof[2]["records"] == 2


def test_answers_follow_each_load_layout(landing):
    rows = landing.answers(["KEY", "gender", "consent"]).orderBy("load_id", "record_no").collect()
    got = [(r["load_id"], r["record_no"], r["KEY"], r["gender"], r["consent"]) for r in rows]
    assert got == [(2, 2, "k1", "female", "yes"), (2, 3, "k1", "female", "yes"),
                   (4, 2, "k5", "male", None), (5, 2, "k6", None, None)]


def test_answer_scan_reads_only_candidate_columns(landing):
    plan = landing.answers(["gender"])._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "record_no" in line]
    assert scan and "csv_field1" not in scan[0] and "csv_field4" not in scan[0]


def test_only_files_that_landed_are_profiled(spark, tmp_path, monkeypatch):
    """A load may be spread over files; a later file adds to what is known."""
    def land(loads):
        landed(spark, loads, 14).coalesce(1).write.mode("append").parquet(f"{tmp_path}/survey_parent.parquet")

    read = []
    real = landing_module.load_parts
    monkeypatch.setattr(landing_module, "load_parts", lambda df, *a: read.append(df.count()) or real(df, *a))
    fileset, name, load, at, records = PARENT_LOADS[0]
    land([(fileset, name, load, at, records[:2])])
    assert [r["records"] for r in Landing.open(spark, str(tmp_path), "parent").profile().collect()] == [1]
    later = landed(spark, [(fileset, name, load, at, records)], 14).filter("record_no > 2").coalesce(1)
    later.write.mode("append").parquet(f"{tmp_path}/survey_parent.parquet")
    land(PARENT_LOADS[1:2])
    found = Landing.open(spark, str(tmp_path), "parent").profile().collect()
    assert sorted((r["load_id"], r["records"], r["width"], r["status"]) for r in found) == [
        (1, 2, 13, "superseded"), (2, 3, 13, "current")]
    Landing.open(spark, str(tmp_path), "parent").profile()
    assert read == [2, 1 + len(PARENT_LOADS[1][4])]


def test_records_and_headers_are_read_in_one_scan(landing):
    found = landing_module.load_parts(landing.df, landing.fields)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
