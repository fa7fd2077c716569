"""Ready-to-run corpus queries: functions of a session and a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.materialize import shared_folder
from tillwise.llm import byte_bpe, content_lines, jaccard, lm_scoring, mixing, repeats, sharding, simhash, topk

SHARDS = 40
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its measures and by the share of content lines."""
    docs = _table(spark, folder, "documents")
    return content_lines.score_documents(docs, content_lines.train(docs, _table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, and place within it, of every document, with shards of near equal bytes."""
    maps = f"{shared_folder(spark)}/shard-maps-{uuid.uuid4().hex}"
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS, maps)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return byte_bpe.token_digests(_table(spark, folder, "documents"), ranks)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier ones, and a digest of the rest."""
    return repeats.repeat_digests(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_texts(_table(spark, folder, "documents"), held_out)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.filter("id % 50 = 0"), 5)
