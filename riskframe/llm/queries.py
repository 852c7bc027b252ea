"""Corpus jobs over the tables of one folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    byte_bpe,
    class_lm,
    exact_dedup,
    minhash,
    packing,
    quality,
    secrets,
    simhash,
    substring_dedup,
    token_counts,
    warc,
)
from riskframe.session import materialize, work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and the place of every finding."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("known", secrets.of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(F.col("known")), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("found")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the newest (largest) id of a group stays."""
    groups = exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"), keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model and a word-frequency model of the training part."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return class_lm.score_texts(_table(spark, data_dir, "documents"), held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed limits and learned rules."""
    counts = materialize(quality.text_counts(_table(spark, data_dir, "documents")))
    rules = quality.fit_quality_rules(counts, _table(spark, data_dir, "labels"))
    failed = quality.hard_failures()
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.decision_list(rules)).alias("kept"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text they decode to."""
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page as a WARC record and reports the records as read back."""
    pages = _table(spark, data_dir, "pages")
    path = work_path(spark, "llm", f"archive-{uuid.uuid4().hex}")
    warc.write_archive(pages, path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as parts of passages of 35 words found elsewhere too."""
    cleaned = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), width=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that share at least 85% of their five-word shingles."""
    return minhash.near_duplicate_sets(_table(spark, data_dir, "documents"), width=5, percent=85)
