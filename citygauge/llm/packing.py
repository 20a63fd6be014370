"""Packing tokenised documents into training sequences: vector best-fit decreasing.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). All three demands of a piece follow from its length,
so the packing is planned on the number of pieces of each length: runs of
sequences with the same content are filled together. The plan is as large as the
number of distinct lengths, whatever the number of documents, and equals packing
the pieces one by one, longest first. Each piece then finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import encoder
from .support import map_batches, stage

ROWS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class Sequence:
    """Capacities of a sequence; without the last two, tokens alone bind."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    # How much each residual counts in the choice of a sequence. Tokens lead;
    # the others decide between sequences with as many free tokens.
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "residual_norm"  # or "dot_product"

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, tokens: int, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and ``end_id``, cut to at most ``tokens``.

    Only the first piece of a cut document may be shorter. ``ids`` holds
    little-endian unsigned 32-bit ids. A null or empty text is ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def batches(source):
        encode = encoder(vocabulary).ids
        for whole in source:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = encode(content) + end
                    total = len(ids) // 4
                    cut = total - (total - 1) // tokens * tokens
                    edges = [0, *range(cut, total + 1, tokens)]
                    rows += [(key, n, a, b - a, ids[4 * a:4 * b])
                             for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return map_batches(docs.select(F.col(doc_id).cast("long"), F.col(text)), batches,
                       "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], sequence: Sequence) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as (length, first, last, sequence_id, per_sequence, offset).

    The pieces of this length with ranks first..last go, ``per_sequence`` at a
    time, to consecutive sequences from ``sequence_id`` on, after ``offset`` tokens.
    """
    limits = sequence.limits
    weight = np.array(sequence.weights) / limits
    # Runs of sequences with equal content: first id, how many, and what is left of each capacity.
    first, many, left = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3), np.int64)
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        rank, rest = 0, counts[length]
        while rest:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                if sequence.rule == "dot_product":
                    score = -((left[fits] * weight) @ (need * weight))
                else:
                    score = (((left[fits] - need) * weight) ** 2).sum(1)
                run = fits[np.argmin(score)]
            else:
                each = int((limits // need).min())
                new = -(-rest // each)
                run = len(first)
                first, many = np.append(first, opened), np.append(many, new)
                left = np.vstack([left, limits])
                opened += new
            each = min(int((left[run] // need).min()), rest)
            taken = min(int(many[run]), rest // each)
            offset = int(limits[0] - left[run, 0])
            places.append((length, rank, rank + taken * each - 1, int(first[run]), each, offset))
            if taken < many[run]:
                first, many = np.append(first, first[run] + taken), np.append(many, many[run] - taken)
                left = np.vstack([left, left[run]])
                many[run] = taken
            left[run] -= need * each
            rank, rest = rank + taken * each, rest - taken * each
    return places


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, their position among the pieces of equal length.

    Ranks are counted within buckets of each length, so a length that very many
    pieces share is dealt to many tasks.
    """
    buckets = pieces.count() // ROWS_PER_BUCKET + 1
    known = [c for c, kind in pieces.dtypes if not kind.startswith("map")]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(*known), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("bucket")) - F.col("size")
    sizes = sizes.select("length", "bucket", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*known))
    return (dealt.withColumn("inside", inside).join(sizes, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("inside") - 1).drop("bucket", "inside", "before"))


def pack(pieces: DataFrame, sequence: Sequence = Sequence()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``pieces`` has a column ``length`` of at least 1 and at most the capacity;
    other columns are carried along. Repeated rows are packed each on their own.
    Sequences have no gaps. An empty table gives an empty table.
    """
    pieces = stage(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most a few rows for each distinct length, so this table is small whatever the corpus.
    places = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, sequence),
        "place_length long, first long, last long, first_sequence long, per_sequence long, place_offset long")
    nth = F.col("rank") - F.col("first")
    return (_ranked(pieces)
            .join(F.broadcast(places), (F.col("length") == F.col("place_length"))
                  & F.col("rank").between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("per_sequence")))
            .withColumn("offset", F.col("place_offset") + nth % F.col("per_sequence") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the token ids of each sequence, from packed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
