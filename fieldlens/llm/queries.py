"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.fitting import fold
from fieldlens.llm.jaccard import jaccard_groups
from fieldlens.llm.language import identify_language
from fieldlens.llm.licenses import scan_licenses
from fieldlens.llm.manifest import build_manifest, prove, record_digest
from fieldlens.llm.mixing import plan_mix
from fieldlens.llm.neighbours import nearest
from fieldlens.llm.packing import pack_documents
from fieldlens.llm.pieces import decode_ids, encode_texts
from fieldlens.llm.quality import score_quality
from fieldlens.llm.scoring import score_texts
from fieldlens.llm.tables import table
from fieldlens.llm.topk import exact_top
from fieldlens.llm.toxicity import score_toxicity
from fieldlens.llm.whitening import whiten


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").filter(fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, docs, labels).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = table(spark, base_dir, "documents")
    found = identify_language(docs, docs.filter(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return jaccard_groups(table(spark, base_dir, "documents"), words=4, threshold="0.85")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(table(spark, base_dir, "documents"))


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristic labellers alone."""
    return score_quality(table(spark, base_dir, "documents"))


def mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document;
    sources weigh 5, 2 and 1 in turn."""
    plan = plan_mix(table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"))


def packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def lm_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the ids is held out."""
    return score_texts(table(spark, base_dir, "documents"), fold(7) != 2).withColumn("held_out", fold(7) == 2)


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def exact_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best integer inner products for every twentieth vector."""
    return exact_top(_vectors(spark, base_dir), F.col("vec_id") % 20 == 0)


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_vectors(spark, base_dir), F.col("vec_id") % 20 == 0)


def whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the 16 directions in which the vectors vary most."""
    found, model = whiten(_vectors(spark, base_dir), components=16)
    fitted = [(i, float(e / model.trace)) for i, e in enumerate(model.values, 1)] if model else []
    shares = F.array(*[F.lit(share) for _, share in fitted]).cast("array<double>")
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, "at").alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document against the manifest of all, a third of them after
    their text was turned to lower case."""
    docs = table(spark, base_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "lang", record_digest(*map(F.col, fields), F.col("text")).alias("leaf"),
                       record_digest(*map(F.col, fields), lowered).alias("today"))
    proofs = prove(build_manifest(rows, "lang", ["doc_id"], ["doc_id", "today"]), "today")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"),
                         "folded_root", "verified")


def sentence_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back, as digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode_ids(encode_texts(table(spark, base_dir, "documents"), model), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
