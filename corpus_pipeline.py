"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, and all of them; each
is written to the shared folder and read back, so a lost executor never repeats
an earlier stage. The stages pass on the columns of the documents table, and the
last one returns the pieces of the remaining documents, token ids included, with
their places in training sequences; ``packing.sequences`` joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygauge.llm import decontamination, near_duplicates, packing, quality_model, quality_rules
from citygauge.llm.encoding import vocabulary
from citygauge.llm.support import stage
from citygauge.session import apply_settings


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the weakly trained classifier rejects."""
    apply_settings(spark)
    return quality_model.good_quality(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the fixed rules or lie far from their language and source."""
    apply_settings(spark)
    return quality_rules.acceptable(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    apply_settings(spark)
    return near_duplicates.one_of_each(docs, shingle_words=3, max_bits=2)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain ten words in a row of a benchmark item."""
    apply_settings(spark)
    return decontamination.uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window_words=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and place them in sequences of 1024 tokens."""
    apply_settings(spark)
    return packing.pack(packing.token_pieces(docs, vocabulary(), end_id=2, tokens=1024))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
