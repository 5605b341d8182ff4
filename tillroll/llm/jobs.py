"""Corpus jobs: each reads its tables under one base folder, calls one operator and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    chunk_dedup,
    content_sort,
    context_tree,
    decontaminate,
    license_matches,
    manifest,
    near_copies,
    personal_data,
    quality_rules,
    secret_ledger,
    web_bundles,
    whitening,
)
from tillroll.session import materialize
from tillroll.sources.tables import Tables


def token_digests(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes.

    ``ranks_path`` defaults to the many-language rank file in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(Tables(spark, base_dir)["documents"], ranks)
    counted = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    decoded = byte_bpe.decode(counted, ranks, keep=["n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses of every document: places where a license phrase stands, and the labels of phrases and covered notices."""
    found = license_matches.find_licenses(Tables(spark, base_dir)["documents"])
    base = F.array_sort(F.array_distinct("phrases.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "spans.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep, by two basic limits and the learned rules."""
    tables = Tables(spark, base_dir)
    rules = quality_rules.learn_from(tables["documents"], tables["labels"])
    counted = tables["documents"].select("doc_id", quality_rules.text_counts(F.col("text")).alias("counts"))
    failed = quality_rules.failed_basics()
    return counted.select(
        "doc_id",
        *(f"counts.{c}" for c in quality_rules.COUNTS[:5]),
        failed.alias("base_failed"),
        (~failed & quality_rules.rejected_by(rules).isNull()).alias("kept"),
        quality_rules.rejected_by(rules).alias("rule"),
    )


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document beside that of word frequencies alone.

    Six sevenths of the documents, by a checksum of their ids, train both models;
    the others are held out. A text is its lower-case words and its end.
    """
    docs = Tables(spark, base_dir)["documents"]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    words = materialize(context_tree.count_words(docs, "text", ~held_out))
    total, distinct = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scored = materialize(context_tree.score_words(words, context_tree.learn_tree(words)))
    scored = materialize(context_tree.mix_whole_words(scored, total).withColumn("base", F.log10((F.col("count") + 1) / F.lit(float(total + distinct + 1)))))
    return context_tree.score_texts(docs, scored).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark words in every document, the items they come from, and whether they are enough to taint it."""
    tables = Tables(spark, base_dir)
    found = decontaminate.find_benchmark(tables["documents"], tables["benchmark"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds, and all spans as kind:start:end."""
    docs = Tables(spark, base_dir)["documents"]
    ledger = materialize(secret_ledger.scan_unseen(docs))
    basic = [r.kind for r in secret_ledger.RULES[:3]]
    of_kinds = lambda kinds: F.filter("spans", lambda s: s.kind.isin(kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return secret_ledger.findings(docs, ledger).select(
        "doc_id",
        *(F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(written(of_kinds(basic)), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one that stays."""
    found = near_copies.group_near_copies(Tables(spark, base_dir)["documents"])
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns match, and all spans."""
    found = personal_data.find_personal_data(Tables(spark, base_dir)["documents"])
    matched = F.filter("spans", lambda s: s.matched)
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.matched & (s.kind == kind))).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.written(matched), 256).alias("base_sha256"),
        personal_data.written(F.col("spans")).alias("spans"),
    )


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a passage that another document has too, and the byte spans to cut so that one copy stays."""
    return chunk_dedup.repeated_passages(Tables(spark, base_dir)["documents"])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and the page that holds it."""
    records = web_bundles.choose_revisits(Tables(spark, base_dir)["pages"])
    bundles = materialize(web_bundles.write_bundles(records))
    return web_bundles.read_bundles(bundles, with_payload=False).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, ignoring the case of A-Z, and whether it is the one that stays."""
    return content_sort.group_copies(Tables(spark, base_dir)["documents"])


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    return whitening.whiten(Tables(spark, base_dir)["embeddings"])


def row_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's proof in a hash tree over the table, checked against rows with a changed length.

    Where 7 divides the checksum of an id, the check sees ``n_chars`` one too high, so
    that row must fail; every other one must verify.
    """
    docs = Tables(spark, base_dir)["documents"]
    leaf = lambda length: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").alias("id"),
        leaf(F.col("n_chars")).alias("digest"),
        F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed"),
    )
    folded = manifest.fold(F.coalesce("changed", "digest"), F.col("path"))
    return manifest.prove(materialize(leaves)).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )
