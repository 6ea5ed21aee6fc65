"""Survey jobs on a made-up survey, against rows worked out by hand."""

import pytest

from fieldlens.plans import audits, people, reports
from tests.small_survey import write_survey

WEST_TO_EAST_DEGREE_KM = 111.19492664455873


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("survey"))
    write_survey(spark, folder)
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def same(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=repr)


def test_people(spark, survey):
    same(people.distinct_individuals(spark, survey), [("k1", 2, 2), ("k4", 4, 2), ("k5", 4, 4)],
         "submission_key", "load_id", "record_no")
    same(people.farm_identity_clusters(spark, survey),
         [("k1", "k1", 3), ("k2", "k1", 3), ("k4", "k1", 3), ("k3", "k3", 1), ("k5", "k5", 1)])


def test_reports(spark, survey):
    same(reports.duplicate_submission_report(spark, survey), [("k4", 2, 1, True)])
    same(reports.submissions_per_surveyor(spark, survey), [("S1", 2, 1, 1), ("S2", 4, 2, 1)])
    same(reports.yield_plot_series(spark, survey), [(1, "F1", 11), (2, "F2", 12), (3, "F2", 20), (4, "F2", 20)])


def test_audits(spark, survey):
    (step,) = audits.device_travel_check(spark, survey).collect()
    assert tuple(step)[:5] == (2, 3, "D1", "k1", 3600.0)
    assert step["distance_km"] == step["speed_kmh"] == pytest.approx(WEST_TO_EAST_DEGREE_KM)
    same(audits.household_yield_rollup(spark, survey),
         [("k1", 3, 3, 31.0, 12.5), ("k3", 1, 0, None, None), ("k5", 1, 0, None, None)])
    same(audits.surveyor_quality_scorecard(spark, survey), [
        ("S1", "birth_date", 2, 0.0, 0.0, 0.0), ("S1", "yield", 2, 0.0, 0.5, 0.0),
        ("S1", "coordinates", 2, 0.5, 0.0, 0.0), ("S1", "all", 6, 1 / 6, 1 / 6, 0.0),
        ("S2", "birth_date", 4, 0.25, 0.25, 0.0), ("S2", "yield", 4, 0.25, 0.0, 0.25),
        ("S2", "coordinates", 1, 0.0, 0.0, 1.0), ("S2", "all", 9, 2 / 9, 1 / 9, 2 / 9)])
    same(audits.resend_change_audit(spark, survey),
         [("parent", 2, 1, "k1", "changed", "PGS_total_yield_daily", "10", "11"),
          ("parent", 2, 1, "k3", "added", None, None, None)])
