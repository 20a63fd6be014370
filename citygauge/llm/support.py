"""Staged tables and Arrow mappers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder, ship_package


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The plan is cut there: a lost executor costs a re-read, not a recomputation,
    and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_bound(rows: int, total: int) -> int:
    """The signed 64-bit number below which ``rows`` of ``total`` evenly spread hashes lie."""
    return 2**64 * rows // total - 2**63


def draw(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``columns``.

    Every task chooses for itself, so no more than the drawn rows are ever moved.
    """
    total = df.count()
    return df if total <= rows else df.where(F.xxhash64(*columns) < hash_bound(rows, total))


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with "row key", 128 bits from ``columns``: equal for rows that agree in all of them, nulls included.

    A verdict that depends on these columns alone can be joined back to its rows by
    this key, whether or not their ids are known and unique.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return docs.withColumn("row key", F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")))


def leave_out(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose "row key" is not in the only column of ``rejected``, without that key."""
    keys = rejected.toDF("rejected key").distinct()
    return keyed.join(keys, F.col("row key") == F.col("rejected key"), "left_anti").drop("row key")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
