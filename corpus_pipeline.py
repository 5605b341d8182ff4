"""Prepares a text corpus for training: poor texts, copies, benchmark texts and secrets go; what is left becomes token ids."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, near_copies, quality_rules, secret_ledger
from tillroll.session import materialize, scratch_path
from tillroll.sources.tables import Tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the basic limits or that a rule learned from the labelled ones rejects."""
    rules = quality_rules.learn_from(docs, Tables(spark, sf_dir)["labels"])
    counted = docs.select(*COLUMNS, quality_rules.text_counts(F.col("text")).alias("counts"))
    return counted.where(~quality_rules.failed_basics() & quality_rules.rejected_by(rules).isNull()).select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of every group of near copies."""
    groups = near_copies.group_near_copies(docs)
    return docs.select(*COLUMNS).join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = decontaminate.find_benchmark(docs, Tables(spark, sf_dir)["benchmark"])
    return docs.select(*COLUMNS).join(found.where(decontaminate.contaminated()).select("doc_id"), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by a mark; all documents stay."""
    ledger = materialize(secret_ledger.scan_unseen(docs))
    spans = secret_ledger.findings(docs, ledger).where(F.size("spans") > 0)
    text = F.when(F.col("spans").isNotNull(), secret_ledger.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    clean = docs.select(*COLUMNS).join(spans, "doc_id", "left").withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    encoded = byte_bpe.encode(docs, ranks).select("doc_id", "ids")
    # Decoding follows the join, so that no task needs two Python processes at a time.
    both = encoded.join(texts.hint("merge"), "doc_id").withColumn("tokens", F.col("ids"))
    decoded = byte_bpe.decode(both, ranks, keep=["tokens", "digest"])
    return decoded.select("doc_id", F.col("tokens").alias("ids"), F.size("tokens").cast("long").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("secrets", redact_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = Tables(spark, sf_dir)["documents"]
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
