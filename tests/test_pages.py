"""Pages of an ordered table, and of submissions as files land."""

import random

from fieldlens.operators.pages import OrderedTable
from fieldlens.plans import reports
from tests.small_survey import PARENT_LOADS, landing


def test_pages_cover_the_order_once(spark, tmp_path):
    values = random.Random(1).sample(range(10_000), 1000)
    table = OrderedTable(spark, str(tmp_path))
    assert not table.filled()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")      # several ranges
    table.fill(spark.createDataFrame([(v,) for v in values], "v int").repartition(5), ["v"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert table.filled() and table.ranges.latest().count() > 1
    expected = list(enumerate(sorted(values), 1))
    for offset, size in [(0, 10), (0, 1000), (240, 20), (100, 700), (990, 50), (999, 1), (1000, 5), (5000, 5)]:
        got = sorted((r["rank"], r["v"]) for r in table.page(offset, size, "rank").collect())
        assert got == expected[offset:offset + size]


def test_submission_pages_are_sorted_once_for_each_state_of_the_files(spark, tmp_path):
    survey, kept = tmp_path / "survey", str(tmp_path / "kept")

    def land(loads):
        landing(spark, loads, 14).write.mode("append").parquet(f"{survey}/survey_parent.parquet")

    def page(offset, size):
        rows = reports.submission_page(spark, str(survey), offset, size, kept).orderBy("rank").collect()
        return [(r["rank"], r["load_id"], r["record_no"], r["submission_key"]) for r in rows]

    land(PARENT_LOADS[:1])
    assert page(0, 5) == [(1, 1, 2, "k1"), (2, 1, 3, "k2")]
    land(PARENT_LOADS[1:])
    assert page(1, 3) == [(2, 2, 3, "k2"), (3, 2, 4, "k3"), (4, 4, 2, "k4")]
    assert page(4, 9) == [(5, 4, 3, "k4"), (6, 4, 4, "k5")]
    assert page(6, 9) == []
    orders = {f.parent.parent for f in (tmp_path / "kept").rglob("version-*") if f.parent.name == "rows"}
    assert len(orders) == 2
