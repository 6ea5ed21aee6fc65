"""The text and vector operators on small made-up rows, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldlens.llm import ppm
from fieldlens.llm.language import identify_language
from fieldlens.llm.licenses import scan_licenses
from fieldlens.llm.mixing import mix_sources, plan_mix
from fieldlens.llm.neighbours import nearest
from fieldlens.llm.packing import pack_documents
from fieldlens.llm.quality import score_quality
from fieldlens.llm.scoring import score_texts
from fieldlens.llm.topk import exact_top
from fieldlens.llm.toxicity import score_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t", "!!!", "a", "A", "é", "x" * 300_000, "the cat sat on the mat " * 9, "the cat sat on the mat " * 9]
OPERATORS = {
    "language": lambda d: identify_language(d, d),
    "licenses": scan_licenses,
    "mixing": plan_mix,
    "packing": lambda d: pack_documents(d, TOKENIZER),
    "quality": score_quality,
    "scoring": lambda d: score_texts(d, F.lit(True)),
    "toxicity": lambda d: score_toxicity(d, d, d.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(make_docs, name):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "one two"), (3, "!!!")]
    docs = make_docs(rows).withColumn("size", F.lit("x")).withColumn("key", F.lit(1)).withColumn("score", F.lit(2))
    assert OPERATORS[name](docs).select("doc_id").distinct().count() == len(ODD) + 1
    assert OPERATORS[name](make_docs([])).count() == 0


def test_license_places(make_docs):
    texts = ["Released under the MIT License. Under the MIT license!", "apache license, version 2.0", "cc by", None]
    got = {r["doc_id"]: r for r in scan_licenses(make_docs(texts)).collect()}
    assert [(got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"])
            for i in range(4)] == [(9, 2, 1, 5, "mit"), (5, 1, 0, 0, "apache-2"), (2, 0, None, None, ""),
                                   (0, 0, None, None, "")]


def test_byte_model_keeps_what_it_saw_once_in_a_large_corpus(make_docs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=20_000)) for _ in range(25)]
    texts += ["the quixotic zwieback vendor", "", "zwieback vendor, quixotic"]
    got = score_texts(make_docs(texts), F.col("doc_id") < 27).collect()

    def joined(some):
        data = [np.frombuffer(t.encode(), np.uint8) for t in some]
        return np.concatenate(data), np.cumsum([0, *map(len, data)])

    trie = ppm.ByteTrie(ppm.levels_of(*ppm.count_grams(*joined(texts[:27]))))
    expected = trie.score(*joined(texts))
    assert [r["score"] for r in sorted(got, key=lambda r: r["doc_id"])] == pytest.approx(expected.tolist(), rel=1e-5)


def test_packing_round_trip(make_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Stop.", "don't", "naïve", "42nd", "the", "<|endoftext|>", "a,b"])
                      for _ in range(rng.randint(0, 3000))) for _ in range(30)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack_documents(make_docs(texts), TOKENIZER, with_ids=True).collect()
    ids, room = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        part = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(part) == r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        assert len(ids.setdefault(r["doc_id"], [])) == r["start"]
        ids[r["doc_id"]] += part
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for places in room.values():
        places.sort()
        assert all(o == sum(n for _, n in places[:i]) for i, (o, _) in enumerate(places))
        assert sum(n for _, n in places) <= 2048


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), "w " * rng.randint(0, 90)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = plan_mix(docs).collect()
    for source in ["a", "b", "c", "d", None]:
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["size"] * len(r["shards"]) for r in own) - own[0]["target"]) <= 2
        assert own[0]["target"] <= 2 * own[0]["source_size"] == 2 * sum(r["size"] for r in own)
    copies = {r["doc_id"]: len(r["shards"]) for r in plan}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} \
        == {d: n for d, n in copies.items() if n}


def test_mix_takes_every_drawn_block_of_sources_with_blank_texts(spark):
    rows = [(10 * s + i, f"s{s:02}", "w" if i < 5 else None) for s in range(60) for i in range(8)]
    plan = plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    taken, target = {}, {r["source"]: r["target"] for r in plan}
    for r in plan:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * len(r["shards"])
    assert all(target[s] - 1 < taken[s] <= target[s] + 1e-6 for s in target)


def test_more_than_64_languages(spark):
    rng = random.Random(5)
    rows = []
    for language in range(70):               # made up: each has its own few words
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
        rows += [(3 * language + i, " ".join(rng.choices(words, k=80)), f"l{language}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, docs).collect()}
    assert found == {i: lang for i, _, lang in rows}


@pytest.mark.parametrize("search, whole", [(exact_top, True), (nearest, False)])
def test_vector_search_equals_brute_force(spark, search, whole):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)]                       # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    repeated = [rows[0]] * 3 + [rows[7]] * 30 + [(i, [99.0] * 8) for i in (20, 21)]
    vectors = spark.createDataFrame(rows + odd + repeated, "vec_id long, vector array<double>")
    for name in ("is_query", "size", "row", "tile", "score"):
        vectors = vectors.withColumn(name, F.lit("x"))
    matrix = np.array([v for _, v in rows])
    matrix = np.floor(matrix * 64) if whole else matrix
    expected = []
    for i in range(0, len(rows), 20):
        score = (matrix * matrix[i]).sum(axis=1)
        score[i] = -np.inf
        expected += [(i, r + 1, int(j)) for r, j in enumerate(np.lexsort((np.arange(len(rows)), -score))[:20])]
    got = search(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == expected
    assert search(vectors.limit(0), F.lit(True)).isEmpty()


def test_packed_ids_equal_the_tokenizers(make_docs):
    rng = random.Random(8)
    parts = ["a", "İ", "TAKSİ", "Word", ".", ",", "'s", "<", "ß", "é", "1", "$$", "\n", " ", " ", "<|endoftext|>", "ﬁ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in pack_documents(make_docs(texts), TOKENIZER, with_ids=True).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, texts[row["doc_id"]]
