"""Overlapping plots and similar names against brute force on made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.functions.outlines import shared_area
from fieldlens.operators.boxes import overlapping_boxes
from fieldlens.operators import spelling
from fieldlens.operators.spelling import similar_texts
from fieldlens.plans.matching import mapped_area_check, overlapping_plot_claims, plot_outlines, probable_repeat_farmers
from tests.small_survey import DAY, landing

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]


def area(*outlines):
    return shared_area(*[np.array(o, float) for o in outlines])


@pytest.mark.parametrize("outlines, expected", [
    ([SQUARE], 16), ([SQUARE[::-1]], 16), ([SQUARE[2:] + SQUARE[:2]], 16),
    ([[(0, 0), (4, 4), (4, 0), (0, 4)]], 8),                                          # a bow tie
    ([SQUARE + SQUARE], 0),                                                           # around twice is outside
    ([[(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]], 10),                                 # concave
    ([[(0, 0), (2, 2), (4, 4)]], 0), ([SQUARE, SQUARE], 16),
    ([SQUARE, [(2, 2), (6, 2), (6, 6), (2, 6)]], 4), ([SQUARE, [(4, 0), (8, 0), (8, 4)]], 0),
    ([[(0, 0), (4, 4), (4, 0), (0, 4)], [(0, 0), (2, 0), (2, 4), (0, 4)]], 4)])
def test_areas(outlines, expected):
    assert area(*outlines) == pytest.approx(expected, abs=1e-12)


def inside(outline, x, y):
    """Even-odd rule for many points."""
    odd = np.zeros(len(x), bool)
    for (x1, y1), (x2, y2) in zip(outline, outline[1:] + outline[:1]):
        if y1 != y2:
            odd ^= ((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)
    return odd


def test_areas_of_tangled_outlines_equal_counted_points():
    rng = np.random.default_rng(1)
    x, y = (v.ravel() for v in np.meshgrid((np.arange(1000) + .5) / 1000, (np.arange(1000) + .5) / 1000))
    for _ in range(8):
        a, b = ([tuple(p) for p in rng.random((rng.integers(3, 12), 2)).tolist()] for _ in range(2))
        assert area(a) == pytest.approx(inside(a, x, y).mean(), abs=3e-3)
        assert area(a, b) == pytest.approx((inside(a, x, y) & inside(b, x, y)).mean(), abs=3e-3)


def test_each_pair_of_overlapping_boxes_comes_once(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):                             # sizes from gardens to countries, many on cell borders
        w, h = (2 ** rng.uniform(-8, 3) if i % 3 else 2.0 ** rng.randint(-6, 2) for _ in range(2))
        x, y = (rng.uniform(-4, 4) if i % 3 else rng.randint(-16, 16) / 4 for _ in range(2))
        rows.append((i, x, y, x + w, y + h, i % 7))
    frame = spark.createDataFrame(rows, "id int, x_min double, y_min double, x_max double, y_max double, owner int")
    found = [tuple(r) for r in overlapping_boxes(frame, "id", ["owner"], F.col("owner_a") != F.col("owner_b")).collect()]
    expected = {(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[5] != b[5]
                and max(a[1], b[1]) < min(a[3], b[3]) and max(a[2], b[2]) < min(a[4], b[4])}
    assert len(found) == len(set(found)) and set(found) == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"abc", "ab c", "aaa", "aaaa", "aaaaa", "aaaaaa", "สมชาย ดี", "สมชย ดี", "😀bc", "abcdefghij"}
    while len(words) < 350:
        word = list(rng.choice(sorted(words)))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "😀", "ก"])
        if len(word) >= 3:
            words.add("".join(word))
    rows = [(i, i % 10 == 0, w) for i, w in enumerate(sorted(words))]
    found = similar_texts(spark.createDataFrame(rows, "id int, day boolean, name string"), "day", "name", "id").collect()
    expected = {(a[0], b[0], edits(a[2], b[2])) for a, b in itertools.combinations(rows, 2)
                if a[1] == b[1] and edits(a[2], b[2]) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_texts_meet_by_number_alone(spark, monkeypatch):
    """Each text takes part under many segments, so it must not be copied for each."""
    met = []
    near_pairs = spelling._near_pairs
    monkeypatch.setattr(spelling, "_near_pairs", lambda rows: met.append(near_pairs(rows)) or met[0])
    rows = [(0, 1, "abcdefgh"), (1, 1, "abcdefxy"), (2, 1, "abcstuvw"), (3, 2, "abcdefgh")]
    found = similar_texts(spark.createDataFrame(rows, "id int, day int, name string"), "day", "name", "id").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2)]
    assert [f.dataType.typeName() for f in met[0].schema] == ["long", "long"] and met[0].count() == 1


@pytest.fixture
def survey(spark, tmp_path):
    def shape(x, y, side=0.002):
        return ";".join(f"{14 + y + b * side:.5f} {100 + x + a * side:.5f} 12 5" for a, b in [(0, 0), (1, 0), (1, 1), (0, 1)])

    plots = [["plot_shape", "PARENT_KEY", "KEY"],
             [shape(0, 0), "k1", "a"], [shape(.001, 0) + ";", "k2", "b"], [shape(.001, 0), "k1", "c"],
             [shape(0, .00199), "k3", "only touches a little"], [shape(.0005, .0005, .001), "", "no parent"],
             [shape(.0005, .0005, .001), "", "no parent either"], ["14 100;14.1 100.1", "k4", "line"],
             [shape(0, 0) + ";x", "k5", "unreadable"], [shape(0, 80), "k6", "beyond the pole"], ["", "k7", "blank"]]
    people = [["_age", "farmer_name", "farmer_surname"], ["1980-1-2", "Somchai", "Dee"], ["1980-01-02", "Somchai", "Dee"],
              ["1980-01-02", "somchai", "dee"], ["1980-01-02", "Somchay", "Deee"], ["1980-01-03", "Somchai", "Dee"],
              ["abc", "Somchai", "Dee"], ["1980-01-02", "", "Dee"]]
    landing(spark, [(1, "p-plot.csv", 1, DAY[0], plots)], 3).write.parquet(f"{tmp_path}/survey_plots.parquet")
    landing(spark, [(1, "p.csv", 2, DAY[0], people)], 3).write.parquet(f"{tmp_path}/survey_parent.parquet")
    return str(tmp_path)


def test_areas_are_computed_once(spark, survey, capsys):
    for plots, steps in ((plot_outlines(spark, survey), 1), (overlapping_plot_claims(spark, survey), 1)):
        capsys.readouterr()
        plots.explain("simple")
        assert capsys.readouterr().out.count("ArrowEvalPython") == steps


def test_land_claimed_twice(spark, survey):
    found = {(r["plot_key_a"], r["plot_key_b"]): round(r["overlap_share"], 6) for r in overlapping_plot_claims(spark, survey).collect()}
    assert found == {("a", "b"): .5, ("b", "c"): 1, ("a", "no parent"): 1, ("a", "no parent either"): 1,
                     ("b", "no parent"): .5, ("b", "no parent either"): .5, ("c", "no parent"): .5,
                     ("c", "no parent either"): .5, ("no parent", "no parent either"): 1}


def test_people_entered_twice(spark, survey):
    found = {tuple(r)[1:] for r in probable_repeat_farmers(spark, survey).collect()}
    assert found == {("Somchai", "Dee", "somchai", "dee", 0), ("Somchai", "Dee", "Somchay", "Deee", 2),
                     ("Somchay", "Deee", "somchai", "dee", 2)}


def test_declared_areas_against_outlines(spark, tmp_path):
    corners = ["14 100 3 1", "14 100.001", "14.001 100.001 0 0", "14.001 100"]
    square = ";".join(corners)
    metres = 6_371_000 * np.pi / 180 / 1000                           # a thousandth of a degree
    rai = metres ** 2 * np.cos(np.radians(14.0005)) / 1600
    cases = [(square, "15", "ok"), (";".join(corners[::-1]) + ";", "7.5", "ok"), (";".join(corners[2:] + corners[:2]), "1", "ok"),
             (square, "-15", "no_declared_area"), (square, "0", "no_declared_area"), (square, "", "no_declared_area"),
             (square, "15 rai", "no_declared_area"), ("", "15", "no_outline"), (None, "15", "no_outline"),
             (";".join(corners[:2]), "15", "bad_outline"), (square + ";x", "15", "bad_outline"),
             (square + ";91 100", "15", "bad_outline"), (";".join(corners[:2] * 2), "15", "bad_outline")]
    records = [["PARENT_KEY", "plot_area_rai", "KEY", "plot_shape"]] + [["", d, "k", s] for s, d, _ in cases]
    plots = landing(spark, [(1, "p.csv", 1, DAY[0], records)], 4)
    plots.withColumn("csv_field4", F.coalesce("csv_field4", F.lit(""))).write.parquet(f"{tmp_path}/survey_plots.parquet")
    got = sorted(mapped_area_check(spark, str(tmp_path)).collect(), key=lambda r: r["record_no"])
    assert [r["status"] for r in got] == [status for _, _, status in cases]
    for row, (_, declared, status) in zip(got, cases):
        mapped = rai if status in ("ok", "no_declared_area") else None
        assert row["mapped_rai"] == (mapped and pytest.approx(mapped))
        assert row["declared_rai"] == (None if status == "no_declared_area" else float(declared))
        assert row["ratio"] == (pytest.approx(float(declared) / rai) if status == "ok" else None)
