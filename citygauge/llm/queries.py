"""The text operators applied to the tables of a folder, each over the whole table.

Every function takes ``(spark, root)``, where ``root`` holds ``documents.parquet``
and its companions, and returns one row for each document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_settings, run_folder
from . import (decontamination, exact_duplicates, html_text, near_duplicates, packing, quality_model, quality_rules,
               resampling, sharding, toxicity, wavelet_files)
from .encoding import vocabulary


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_settings(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), vocabulary(), end_id=2, tokens=1024)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as read back from compressed token files: first token, number of tokens, checksum."""
    docs = _table(spark, root, "documents")
    files = wavelet_files.write_token_files(docs, run_folder(spark, "wavelet"), vocabulary(), end_id=0)
    return wavelet_files.checksums(files)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document to its training shard and report where it lies."""
    names = [f"train-{n:03d}" for n in range(64)]
    written = sharding.write_shards(_table(spark, root, "documents"), run_folder(spark, "shards"), names)
    return written.select("doc_id", "shard")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, with its number of characters."""
    texts = html_text.extract_text(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies inside passages of benchmark items, and of which items."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the fixed rules and the outlier test."""
    return quality_rules.quality_verdicts(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, root, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "evidence")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a scorer that learns from overlapping heuristics."""
    return quality_model.quality_scores(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts, with a checksum of every text."""
    docs = _table(spark, root, "documents")
    summed = docs.select("doc_id", "text", F.sha2(exact_duplicates.normalised("text"), 256).alias("text_sha256"))
    found = exact_duplicates.exact_duplicates(summed)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble the benchmark's."""
    drawn = resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10,
                                features=resampling.Features(words=1, buckets=10_000), min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
