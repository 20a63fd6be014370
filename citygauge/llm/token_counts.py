"""Document lengths in flat token files that have no index.

A flat file is a plain run of fixed-width ids in which one id ends each
document. Files are cut into blocks that are searched side by side; a document
may cross any number of blocks, so a prefix scan over the blocks of a file tells
each block where its first document began and how many documents came before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .files import read_file
from .support import map_batches, stage

BLOCK_TOKENS = 1 << 22


def flat_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, length) of all files below ``folder`` whose name fits ``pattern``; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(folder).select("path", "length"))


def document_token_counts(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens, ended) for every document of the flat ``files`` (path, length in bytes).

    ``document`` counts from 0 within its file and ``start`` is its first token
    there. ``n_tokens`` leaves out the end id, so an empty document has 0. Tokens
    after the last end id are a document with ``ended`` false. Ids are
    little-endian and unsigned, ``width`` bytes each; a file that is no multiple
    of that raises an error. Empty files have no documents.
    """
    def batches(source):
        for batch in source:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']} does not hold ids of {width} bytes")
                start = row["block"] * block_tokens
                size = min(block_tokens, row["length"] // width - start)
                ids = np.frombuffer(read_file(row["path"], start * width, size * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]]), pa.array([start + size]),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))],
                    ["path", "block", "stop", "ends"])

    tokens = F.ceil(F.col("length") / F.lit(width))
    last = F.floor((tokens - 1) / block_tokens)
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = stage(map_batches(blocks.repartition(max(1, blocks.count()), "path", "block"), batches,
                              "path string, block long, stop long, ends array<long>"), "separators")

    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("opened"))
    # Each end is paired with the one before it while they are still in one array, so that no row carries the array.
    pairs = F.transform("ends", lambda end, n: F.struct(
        n.alias("nth"), (F.get("ends", n - 1) + 1).alias("start"), end.alias("end")))
    ended = found.select("path", "block", F.inline(pairs)).join(carried, ["path", "block"])
    ended = ended.select("path", (F.col("before") + F.col("nth")).alias("document"),
                         F.coalesce("start", "opened").alias("start"), "end")
    open_end = found.groupBy("path").agg(
        F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"),
        F.max("stop").alias("end")).where("end > start")
    both = ended.withColumn("ended", F.lit(True)).unionByName(open_end.withColumn("ended", F.lit(False)))
    return both.select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")
