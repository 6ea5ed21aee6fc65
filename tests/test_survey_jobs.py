"""Catalogue, rule, people, upload and report jobs on a made-up survey,
against rows worked out by hand."""

import datetime as dt

import pytest
from fieldlens.plans import  people, reports, uploads
from fieldlens.sources.layouts import V2_HEADERS
from tests.small_survey import DAY, GARDEN_LOADS, K4, PLOT_LOADS, V2, landing, write_survey
from tests.test_small_survey import same

YIELD = "PGS_total_yield_daily"
BOY = K4[:5] + ["2020-07-03"] + K4[6:]


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    """The survey with made-up questions, older rule definitions and uploads."""
    folder = str(tmp_path_factory.mktemp("survey"))
    write_survey(spark, folder)

    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    place = {h: V2_HEADERS["parent"].index(h) + 1 for h in ("gender", YIELD)}
    write("questions", "id bigint, question_src_id int, question_text string, question_description string",
          [(1, 10, "Gender?", None), (2, 11, "Yield?", None)])
    write("question_map", "id bigint, rule_definition_id int, data_map_group_id int, questions_id int, "
                          "data_source_id int, data_column_position int",
          [(1, None, 1, 1, 1, place["gender"]), (2, 1, 1, 2, 1, place[YIELD]), (3, 2, 1, 9, 1, place[YIELD]),
           (4, 3, 1, 1, 0, 1), (5, None, 1, 1, 1, 9999), (6, 4, 1, 9, 1, place[YIELD])])
    write("rule_definitions", "id bigint, rule_description string, rule string, rule_filter string, rule_group string",
          [(1, "refused", "avg", "consent = 'no'", None), (2, "reports", "COUNT", "", "Input_Surveyor_ID"),
           (3, "unknown source", "SUM", None, None), (4, "unknown aggregate", "MEDIAN", None, None)])
    write("uploaded_documents", "id bigint, file_name string, file_path string, document binary, "
                                "uploaded_by_uid string, date_added timestamp_ntz, status string",
          [(1, "a.csv", "/u/1", b"x,y\n1,2\n", "u1", DAY[0], None), (2, "_b.txt", "/u/2", b"", "u1", DAY[1], "checked"),
           (3, "a.csv", "/u/3", None, "u2", DAY[2], None), (4, "a.csv", "/u/4", b"x,y\n1,2\n", "u1", DAY[3], None)])
    write("app_users", "id bigint, uid string, role_id int, user_name string", [(1, "u1", 1, "Ann")])
    return folder


@pytest.fixture(scope="module")
def disputed(spark, tmp_path_factory):
    """One person with two genders, a child of three, and repeated headers."""
    folder = str(tmp_path_factory.mktemp("disputed"))
    records = [V2 + ["Gender", "KEY"], K4 + ["", "other"], K4[:10] + ["male"] + K4[11:] + ["", "other"],
               K4[:10] + [""] + K4[11:] + ["", "other"], BOY + ["", "other"]]
    for table, loads, width in (("survey_parent", [(1, "p.csv", 1, DAY[0], records)], 16),
                                ("survey_plots", PLOT_LOADS, 5), ("survey_somrom", GARDEN_LOADS, 3)):
        landing(spark, loads, width).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_uploads(spark, survey, tmp_path):
    stored = [(1, "a.csv", "/u/1", "u1", DAY[0], "uploaded", 8), (2, "_b.txt", "/u/2", "u1", DAY[1], "checked", 0),
              (4, "a.csv", "/u/4", "u1", DAY[3], "uploaded", 8)]
    for _ in range(2):  # a second run finds nothing new
        same(uploads.upload_ingest(spark, survey, str(tmp_path)), stored)
    same(uploads.upload_history(spark, survey, "u1"),
         [(1, "a.csv", DAY[0], None), (2, "_b.txt", DAY[1], "checked"), (4, "a.csv", DAY[3], None)])
    same(uploads.upload_owner_summary(spark, survey),
         [("u1", "Ann", 3, 2, 16, DAY[0], DAY[3]), ("u2", None, 1, 1, 0, DAY[2], DAY[2])])
    same(uploads.duplicate_upload_report(spark, survey), [("u1", "a.csv", 2, 1, DAY[0], DAY[3])])
