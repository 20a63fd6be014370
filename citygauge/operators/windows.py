"""Window helpers that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task. These
helpers split a key's timeline into day buckets: the per-bucket work runs in
(key, day) partitions, and only one small row per (key, day) travels through a
per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygauge.functions.expr import MICROS_PER_DAY, MICROS_PER_MINUTE


def running_count(df: DataFrame, key: str, ts: str, tiebreak: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows of the same ``key`` up to this one by (``ts``, ``tiebreak``)."""
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("bigint")
    bucketed = df.withColumn("__day", day)
    earlier_days = (bucketed.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__n"))
                    .withColumn("__before", F.coalesce(
                        F.sum("__n").over(Window.partitionBy(key).orderBy("__day")
                                          .rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    .select(key, "__day", "__before"))
    within = Window.partitionBy(key, "__day").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.withColumn("__within", F.count(F.lit(1)).over(within))
            .join(earlier_days, [key, "__day"])
            .withColumn(out, (F.col("__before") + F.col("__within")).cast("bigint"))
            .drop("__day", "__before", "__within"))


def dense_rank_small_domain(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Global dense rank of ``value`` when its distinct values are few (a bounded score).

    Ranks the distinct values (a handful of rows) and joins the rank back, so no
    single task sorts the whole input as an unpartitioned window would.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranks = (df.select(value).distinct()
             .withColumn(out, F.dense_rank().over(Window.orderBy(order))))
    return df.join(F.broadcast(ranks), value)


def sequence_blocks(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, block_rows: int = 100_000,
                    before: int = 47, after: int = 1) -> DataFrame:
    """Number each key's rows in (ts, tiebreak) order and cut the sequence into blocks with halos.

    Adds ``__pos`` (1-based position within the key), ``__cum_n``/``__cum_s``
    (count and sum of ``value`` up to this row), ``__block`` and ``__halo``.
    Positions come from per-(key, minute) counts with running totals plus a
    row number inside each (key, minute), so no task holds a whole key. Each
    block also receives copies (``__halo`` true) of the ``before`` rows that
    precede it and the ``after`` rows that follow it, so row frames reaching
    that far can be evaluated per (key, block) and the copies dropped after.
    """
    # Halos come from the neighbouring blocks only, so a block must be longer than either halo.
    block_rows = max(block_rows, before + 1, after + 1)
    minute = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")
    rows = df.withColumn("__b", minute)
    offsets = (rows.groupBy(key, "__b")
               .agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s"))
               .select(key, "__b",
                       F.coalesce(F.sum("__n").over(Window.partitionBy(key).orderBy("__b")
                                                    .rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias("__off_n"),
                       F.coalesce(F.sum("__s").over(Window.partitionBy(key).orderBy("__b")
                                                    .rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias("__off_s")))
    local = Window.partitionBy(key, "__b").orderBy(ts, tiebreak)
    numbered = (rows.withColumn("__local", F.row_number().over(local))
                .withColumn("__local_s", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0)))
                .join(offsets, [key, "__b"])
                .withColumn("__pos", (F.col("__off_n") + F.col("__local")).cast("bigint"))
                .withColumn("__cum_n", F.col("__pos"))
                .withColumn("__cum_s", F.col("__off_s") + F.col("__local_s"))
                .drop("__b", "__local", "__local_s", "__off_n", "__off_s"))
    index = F.col("__pos") - 1
    block = F.floor(index / F.lit(block_rows)).cast("bigint")
    def copy(to: Column, halo: bool) -> Column:
        return F.struct(to.alias("__block"), F.lit(halo).alias("__halo"))

    # Each row goes to its own block, and to a neighbouring one if that reaches it.
    copies = F.array(copy(block, False), F.when(index % block_rows >= block_rows - before, copy(block + 1, True)),
                     F.when(index % block_rows < after, copy(block - 1, True)))
    return numbered.select("*", F.inline(F.array_compact(copies)))
