"""Stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is prime. The shards take turns, each claiming its next free slot, so they hold
equal parts, and adding or removing one shard moves few slots besides its own.
A row's key is hashed to a slot; the small table is broadcast, so placing a row
takes one look-up.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that holds each slot. ``slots`` is prime."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, and at most as many as slots")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``shard``, the name of the shard that their key belongs to.

    Equal keys share a shard; null keys count as equal. An existing column
    ``shard`` is replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame([(slot, shards[shard]) for slot, shard in enumerate(slot_table(shards, slots))],
                                  "`placement slot` long, `placement shard` string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    # The table has ``slots`` rows, whatever the data.
    placed = rows.join(F.broadcast(table), slot == F.col("placement slot"), "left").drop("placement slot")
    return placed.withColumn("shard", F.col("placement shard")).drop("placement shard")


def write_shards(rows: DataFrame, folder: str, shards: list[str], key: str = "doc_id", slots: int = SLOTS,
                 rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``rows`` to one subfolder ``shard=...`` of ``folder`` for each shard, and return them from there.

    A shard that one key fills with many rows is written by several tasks.
    """
    placed = place(rows, shards, key, slots)
    (placed.hint("rebalance", F.col("shard")).write.option("maxRecordsPerFile", rows_per_file)
     .partitionBy("shard").parquet(folder))
    spark: SparkSession = rows.sparkSession
    return spark.read.schema(placed.schema).parquet(folder)
