"""The operators applied to whole tables: each function takes the session and the folder with the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstat.llm import (
    decontaminate,
    licences,
    lines,
    manifest,
    packing,
    pages,
    passages,
    private_data,
    quality,
    quality_classifier,
    resampling,
    simhash,
    toxicity,
)
from courtstat.llm.text import NO_ID
from courtstat.sources.tables import read_table


def _id(key: str) -> Column:
    return F.when(F.col(key) != NO_ID, F.col(key))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents is held out from training, to measure accuracy on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return toxicity.toxicity(docs, labels).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "flagged",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, score and verdict of the quality rules for every document."""
    found = quality.quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(_id("doc_key").alias("doc_id"), *counts, "base_failed", "kept", "score")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.licences(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def private_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document: counts, the spans found by fixed rules as a digest, all spans."""
    found = private_data.private_spans(read_table(spark, data_dir, "documents"))
    ruled = private_data.KINDS[:-1]
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == private_data.KINDS.index(kind))).cast("long")
    by_rule = F.filter("spans", lambda s: s["kind"] < len(ruled))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in ruled),
        F.sha2(private_data.listed(by_rule), 256).alias("base_sha256"),
        private_data.listed(F.col("spans")).alias("spans"),
        of("secret").alias("n_secret"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    found = lines.drop_seen_lines(read_table(spark, data_dir, "documents"))
    return found.select(_id("doc_key").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and where the passage starts."""
    found = decontaminate.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(_id("doc_key").alias("doc_id"), _id("item_key").alias("item_id"), "score", "doc_start", "item_start")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens, with a digest of each piece's ids."""
    found = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's hash, its proof and the roots above it, and whether the proof holds.

    As a trial of the check, the length of every seventh document or so is changed after
    the manifest was made; its proof must then fail.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    hashed = lambda n_chars: manifest.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    found = F.when(changed, hashed(F.col("n_chars") + 1))
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), hashed(F.col("n_chars")).alias("leaf"), F.struct("doc_id", found.alias("found")).alias("item")
    )
    proofs = manifest.manifest(leaves).select(
        "item.doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("item.found", "leaf"), F.col("path")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of 5% of the documents, those that read most like the benchmark, with every document's weight and score."""
    return resampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the documents is held out from training, to measure accuracy on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return quality_classifier.quality_scores(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"),
    )
