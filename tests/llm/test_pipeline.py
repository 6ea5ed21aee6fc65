"""The corpus pipeline's stages on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
ODD = [None, "", " \n\t", "!!!", "a", "é", "the cat sat on the mat and slept there", "x" * 100_000]


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows_clashing_columns_and_no_rows(make_docs, spark, name):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "one two"), (3, "!!!"), (4, None)]
    docs = make_docs(rows).withColumns({c: F.lit(1) for c in ("row", "found", "size", "score", "component_id")})
    out = STAGES[name](spark, docs, "")
    out.collect()
    if name != "packing":
        assert out.columns == docs.columns
    assert STAGES[name](spark, make_docs([]), "").isEmpty()


def test_clean_texts_in_related_languages_stay(spark):
    rng = random.Random(6)
    shared, *own = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)] for _ in range(6)]
    rows = [(10 * i + j, " ".join(rng.choices(shared, k=60) + rng.choices(words, k=40)), f"l{i}")
            for i, words in enumerate(own) for j in range(10)]      # made-up languages that share words
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert STAGES["language"](spark, docs, "").count() == len(rows)


def test_one_document_of_a_group_stays(make_docs, spark):
    words = [f"word{i}" for i in range(60)]
    near = " ".join(words[:-1] + ["changed"])
    docs = make_docs([(9, " ".join(words)), (4, near), (4, near), (7, " ".join(words)), (1, "quite another text"),
                      (2, None), (3, None), (None, "no id")])
    kept = STAGES["near duplicates"](spark, docs, "").select("doc_id").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "2", "3", "4", "None"]
