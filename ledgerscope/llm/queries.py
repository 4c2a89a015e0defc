"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import embedding_duplicates, license_scan, mixing, near_duplicates, packing, personal_data, quality, repeated_passages, secret_scan, sharding, web_archive
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.sources.files import qualified
from ledgerscope.sources.tables import read_table


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    return quality.assess(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes of every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of words."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page after a round trip through web archives and their index."""
    folder = qualified(spark, f"{shared_folder(spark).rstrip('/')}/archives/{uuid.uuid4().hex}")
    return web_archive.read_archives(web_archive.write_archives(read_table(spark, tables_dir, "pages"), folder))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier one has."""
    kept = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "repeats")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24, its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
    )
    dealt = sharding.assign(docs, [1.0] * 24, size="size")
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", sharding.shard_of(F.col("doc_id"), [1.0] * 25).alias("grown_shard"))
