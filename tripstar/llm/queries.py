"""Ready-made jobs over a folder of tables: `documents`, `pages`, `embeddings`, `benchmark` and `labels`.

Each takes the session and the folder. Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import (
    decontaminate, license_scan, near_copies, packing, page_text, pattern_packing, quality, shards, simplex_clusters,
    token_store, top_k, toxicity,
)
from tripstar.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), length=2048)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good, given its text, site and section."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC and read back where each document lies, with a checksum."""
    path = scratch_path(spark, "token-files")
    token_store.write_token_table(_table(spark, folder, "documents"), _tokenizer(), path)
    return token_store.token_index(spark, path)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade of toxic language."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 16 that each document's key leads to, and where it goes with a seventeenth."""
    placed = shards.assign_shards(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, also slightly changed."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of 16 that each embedding vector belongs to, and how far its centroid is."""
    return simplex_clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def padless_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens that need next to no padding."""
    return pattern_packing.pack_by_patterns(_table(spark, folder, "documents"), _tokenizer())
