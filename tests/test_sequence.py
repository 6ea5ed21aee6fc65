"""Skew-safe numbering against a plain-Python numbering, with a hot group
holding a third of the rows and data spread over many partitions."""

import random

from pyspark.sql import functions as F

from fieldlens.operators.sequence import global_positions, number_within_groups


def test_number_within_groups_matches_python(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randrange(200)}")
        rows.append((i, g, rnd.randrange(50), i))
    df = spark.createDataFrame(rows, "id int, g string, t int, tie int").repartition(7)
    out = number_within_groups(df, [F.col("g")], [F.col("t"), F.col("tie")], "seq", "size")
    got = {r["id"]: (r["seq"], r["size"]) for r in out.collect()}
    expected = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[2], r[3]))
        for n, r in enumerate(members, start=1):
            expected[r[0]] = (n, len(members))
    assert got == expected


def test_global_positions_are_gapless(spark):
    df = spark.createDataFrame([(i % 17, f"l{i}") for i in range(500)], "v int, l string")
    out = global_positions(df.repartition(5), [F.col("v"), F.col("l")]).collect()
    ordered = sorted(out, key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, 501))
    keys = [(r["v"], r["l"]) for r in ordered]
    assert keys == sorted(keys)
