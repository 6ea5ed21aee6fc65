"""Components over chains, stars and shared attribute values."""

import random

from pyspark.sql import functions as F

from fieldlens.operators.graph import connected_components, link_components


def _labels(df):
    return {r["node"]: r["label"] for r in df.collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(700))
    random.Random(4).shuffle(order)
    pairs = list(zip(order, order[1:])) + [(1000, 1001), (5, 5), (None, 3), (2000, 2000)]
    got = _labels(link_components(spark.createDataFrame(pairs, "a long, b long")))
    assert got == {**{n: 0 for n in order}, 1000: 1000, 1001: 1000}


def test_no_edges(spark):
    assert _labels(link_components(spark.createDataFrame([], "a long, b long"))) == {}


def test_chain_of_shared_attributes(spark):
    """Each key shares a farm with the next one and a person with the one before."""
    n = 301
    ids = [f"k{i:04d}" for i in range(n)]
    farms = spark.createDataFrame([(k, f"f{i // 2}") for i, k in enumerate(ids)], "node string, farm string")
    people = spark.createDataFrame([(k, f"p{(i + 1) // 2}") for i, k in enumerate(ids)],
                                   "node string, person string")
    nodes = farms.select("node").union(spark.createDataFrame([("alone",)], "node string"))
    got = _labels(connected_components(nodes, [(farms, ["farm"]), (people, ["person"])]))
    assert got == {**{k: "k0000" for k in ids}, "alone": "alone"}


def test_common_value_links_all(spark):
    nodes = spark.range(5000).select(F.col("id").alias("node"), F.lit(1).alias("farm"))
    got = _labels(connected_components(nodes.select("node"), [(nodes, ["farm"])]))
    assert len(got) == 5000 and set(got.values()) == {0}
