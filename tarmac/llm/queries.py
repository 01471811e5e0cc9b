"""The operators applied to a folder of Parquet tables, with texts reduced to digests where asked."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, language, lines, mixing, near_duplicates, pages, privacy, quality,
                        sharding, substrings, tokens)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in 40 shards of near-equal bytes."""
    return sharding.shards_of(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    return lines.drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return pages.extracted(_table(spark, folder, "pages"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))
    model = language.fitted(docs.filter(~held_out))
    return language.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document is in, from shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), length=4)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the longest overlap."""
    return decontamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data, and of words that reveal it, in every document."""
    return privacy.summary(privacy.personal_data(_table(spark, folder, "documents")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return substrings.drop_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in tokens of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return tokens.counted(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
