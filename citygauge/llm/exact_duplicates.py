"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Each step only looks at texts that the one before could not tell apart:

1. Texts whose length no other text has are unique.
2. Of the others, those whose first characters and length no other text has are unique.
3. Only the rest are hashed in full, and only their hashes are shuffled and grouped.

What steps 1 and 2 found shared is passed on as a table of marks: keys are
spread over a fixed number of slots, and a slot is marked if several rows fall
in it. The table has the same greatest size for any corpus, so it is broadcast
and no text leaves its task. Different keys in one slot only cause some needless
hashing; they never make texts equal.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .support import stage

PREFIX_CHARACTERS = 64
# Slots of a mark table. 64 of them share a row, so a table has at most 2**20 rows of 16 bytes.
SLOTS = 2**26
# A group that holds more than this part of all rows is joined by broadcast. There are fewer than 1000 such groups.
HEAVY = 1000


def normalised(text: Column | str) -> Column:
    """The text with A-Z in lower case and all else unchanged; null reads as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _marks(keys: DataFrame) -> DataFrame:
    """Slots in which several rows of the single column ``key`` fall, as (word, marks) with 64 slots a word."""
    shared = keys.groupBy(_slot(F.col("key")).alias("slot")).count().where(F.col("count") > 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    return shared.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("marks"))


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _with_mark(rows: DataFrame, key: Column, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: whether the slot of ``key`` is marked."""
    slot = _slot(key)
    place = F.call_function("shiftright", F.coalesce(F.col("marks"), F.lit(0).cast("long")), (slot % 64).cast("int"))
    joined = rows.join(F.broadcast(marks), F.col("word") == F.floor(slot / 64), "left")
    return joined.select(*rows.columns, (place.bitwiseAND(F.lit(1)) == 1).alias(name))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     carry: list[str] | None = None) -> DataFrame:
    """Which rows have equal texts: the columns ``carry``, then keep_id, group_size and kept.

    Texts are equal if they are identical after lower-casing A-Z; null reads as
    empty. Of equal texts one row is kept, that with the largest ``doc_id``: a
    row without id only if none has one, and any one of rows that share the
    largest. keep_id is that row's id. ``carry`` defaults to all columns but the
    text; carried columns named like a result give way to it. An empty table
    gives an empty table.
    """
    carry = [c for c in docs.columns if c != text] if carry is None else carry
    carry = [c for c in carry if c not in ("keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"),
                       F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    length = F.octet_length("text")
    beginning = F.xxhash64(length, normalised(F.substring("text", 1, PREFIX_CHARACTERS)))

    lengths = stage(_marks(rows.select(length.alias("key"))), "shared-lengths")
    same_length = _with_mark(rows, length, lengths, "same length")
    beginnings = stage(_marks(same_length.where("`same length`").select(beginning.alias("key"))), "shared-beginnings")
    same_start = _with_mark(same_length, beginning, beginnings, "same start")
    digest = F.when(F.col("same length") & F.col("same start"), F.sha2(normalised("text"), 256))
    hashed = stage(same_start.select("document", "id", digest.alias("digest"),
                                     F.monotonically_increasing_id().alias("row")), "hashed-texts")

    groups = stage(hashed.where("digest is not null").groupBy("digest")
                   .agg(F.count("*").alias("size"), F.max(F.struct("id", "row")).alias("best"))
                   .where("size > 1"), "equal-texts")
    heavy = groups.where(F.col("size") * HEAVY > hashed.count())
    light = groups.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    found = hashed.join(F.broadcast(heavy), "digest", "left")
    settled = found.where("digest is null or size is not null")
    rest = found.where("digest is not null and size is null").drop("size", "best").join(light, "digest", "left")
    both = settled.unionByName(rest)
    return both.select("document.*",
                       F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
                       F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
                       F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"))
