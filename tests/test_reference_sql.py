"""Queries against DuckDB statements of what they return, at sf0.01."""

import math

import duckdb
import pytest

from fieldlens.plans import  reports
from fieldlens.plans.reference_sql import ORACLES

TABLES = ["survey_parent", "survey_plots", "survey_somrom", "app_users", "user_roles",
          "role_permissions", "permission_items", "questions"]
QUERIES = {
    "submissions_per_surveyor": reports.submissions_per_surveyor,
    "plot_area_by_crop": reports.plot_area_by_crop,
    "plot_yield_by_tenure": reports.plot_yield_by_tenure,
    "submission_page": reports.submission_page,
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, sf001, name):
    df = QUERIES[name](spark, sf001)
    got = _rows(df.collect())
    rel = duck.execute(ORACLES[name])
    expected = _rows(rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected
