"""What the learned operators achieve on documents that they did not learn from."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import queries
from fieldlens.llm.tables import table


def ranked_right(pairs):
    """The chance that a row labelled 1 scores above one labelled 0."""
    ones, zeros = ([s for s, label in pairs if label == x] for x in (1, 0))
    assert ones and zeros
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_language(spark, sf001):
    known = table(spark, sf001, "documents").filter("lang is not null").select("doc_id", "lang").distinct()
    found = queries.language_id(spark, sf001).filter("held_out and lang_pred <> 'und'").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("query, label, held_out", [(queries.toxicity, "toxic", "held_out"),
                                                    (queries.quality, "quality", "true")])
def test_scores_rank_labelled_texts(spark, data_root, query, label, held_out):
    """On the largest folder: the small ones have few toxic texts to learn from."""
    folder = f"{data_root}/sf0.1"
    labels = table(spark, folder, "labels").filter(f"{label} is not null").select("doc_id", label)
    found = query(spark, folder).filter(held_out).join(labels, "doc_id").select("score", label)
    assert ranked_right([tuple(r) for r in found.collect()]) > 0.9


def test_word_baseline_equals_its_definition(spark, sf001):
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]

    rows = {r["doc_id"]: r for r in queries.lm_scoring(spark, sf001).collect()}
    texts = {r["doc_id"]: r["text"] for r in table(spark, sf001, "documents").select("doc_id", "text").collect()}
    counts = Counter(t for d, r in rows.items() if not r["held_out"] for t in tokens(texts[d]))
    total = sum(counts.values())
    for d, r in rows.items():
        own = tokens(texts[d])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)


def test_byte_model_beats_the_baseline_on_most_texts(spark, data_root):
    """The model needs more than a thousand texts to learn from."""
    held_out = queries.lm_scoring(spark, f"{data_root}/sf0.1").filter("held_out")
    assert held_out.agg(F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()[0] > 0.6
