"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.jaccard import jaccard_groups
from fieldlens.llm.language import language_of
from fieldlens.llm.mixing import mix_sources
from fieldlens.llm.packing import pack_documents
from fieldlens.llm.quality import quality_of
from fieldlens.llm.tables import table
from fieldlens.session import stored


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in one language: not those without letters, nor those
    where no language has half of the recognised n-grams.  An n-gram may count
    for several languages, so related ones do not take from each other."""
    found = docs.select(F.struct("*").alias("row"), language_of(docs)("text").alias("found"))
    return found.filter("found.lang_pred <> 'und' and (found.known = 0 or found.share >= 0.5)").select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the quality scorer keeps."""
    found = docs.select(F.struct("*").alias("row"), quality_of(docs)("text").alias("found"))
    return found.filter("found.keep").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of
    its runs of five words, and one of repeated rows."""
    repeated = jaccard_groups(docs, words=5, threshold="0.8").filter("doc_id <> component_id").select("doc_id")
    return docs.join(repeated.distinct(), "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", near_duplicates),
    ("mixing", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
