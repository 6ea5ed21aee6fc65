"""What the classifiers learn from."""

from pyspark.sql import functions as F

from fieldlens.llm.fitting import SAMPLE_CHARS, sample_texts
from fieldlens.llm.language import identify_language


def test_a_language_with_only_long_texts_is_learned(make_docs):
    english = "the quick brown fox jumps over the lazy dog and then sleeps in the sun "
    german = "der schnelle braune Fuchs springt über den faulen Hund und schläft dann in der Sonne "
    docs = make_docs([(i, english * 3) for i in range(20)] + [(100 + i, german * 600) for i in range(5)]) \
        .withColumn("lang", F.when(F.col("doc_id") < 100, "en").otherwise("de"))
    found = identify_language(make_docs([(1, "über den Hund und der Sonne"), (2, "over the dog and the sun")]), docs)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "de", 2: "en"}


def test_samples_cover_long_texts_and_take_one_text_an_id(make_docs):
    docs = make_docs([(1, "a" * 60_000 + "b" * 60_000 + "c")] + [(2, f"text {i}") for i in range(50)] + [(3, None), (4, "")])
    texts, labels = sample_texts(docs, docs.select("doc_id", F.col("doc_id").alias("label")).distinct(), 10)
    assert labels == [1, 2, 4] and texts[1].startswith("text ") and texts[2] == ""
    assert texts[0][0] == "a" and texts[0][-1] == "c" and abs(texts[0].count("a") - texts[0].count("b")) < SAMPLE_CHARS / 9
    assert len(texts[0]) < 1.01 * SAMPLE_CHARS
