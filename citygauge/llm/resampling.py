"""Draw the documents that look most like a target corpus: importance resampling on hashed word features.

Every run of up to ``words`` consecutive words falls in one of ``buckets``
buckets. How much more common a bucket is in the target than in the documents
gives its gain, the gains of a document's features add up to its weight, and
Gumbel noise from a hash of its id turns the highest weights into a weighted
draw without replacement.

Features are taken from a whole batch of texts at once. The texts are joined by
a separator, one pass of a regular expression finds all words, and a sorted
search of their places among the beginnings of the texts tells which text holds
them, so that runs across two texts can be masked before they are counted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .support import map_batches, stage

# Digits, letters and all that is not ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
# Texts are joined up to this size. A longer text is joined to none.
JOINED_BYTES = 2 << 20


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``words`` consecutive words, spread over ``buckets`` buckets."""

    words: int = 2
    buckets: int = 10_000


def _joinable(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as lower-cased bytes, in lists of bounded total size; null reads as empty."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        raw = (text.as_py() or b"").lower()
        if held and size + len(raw) > JOINED_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def batch_features(texts: list[bytes], features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of lower-cased ``texts``, the text it lies in, and the words of each text."""
    begins = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in texts[:-1]])
    found = [(m[0], m.start()) for m in WORD.finditer(SEPARATOR.join(texts))]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    words, places = zip(*found, strict=True)
    owner = np.searchsorted(begins, np.array(places), "right") - 1
    hashes = list(map(zlib.crc32, words))
    buckets, owners = [], []
    for width in range(1, min(features.words, len(words)) + 1):
        if width > 1:
            # The checksum of a longer run goes on from that of the run without its last word.
            hashes = [zlib.crc32(b" " + word, h) for h, word in zip(hashes, words[width - 1:], strict=False)]
        inside = owner[:len(hashes)] == owner[width - 1:]
        buckets.append((np.array(hashes, np.int64) % features.buckets)[inside])
        owners.append(owner[:len(hashes)][inside])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, features: Features, text: str = "text") -> DataFrame:
    """(bucket, n): how many features of all texts fall in each bucket that has any."""
    def count(batches):
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for texts in _joinable(batch.column(0)):
                total += np.bincount(batch_features(texts, features)[0], minlength=features.buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    parts = map_batches(docs.select(F.col(f"`{text}`").cast("string")), count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """A whole number for each bucket: 1000 times the logarithm of its share in ``target`` over that in ``docs``.

    One is added to every count, so buckets that either side lacks have a gain too.
    """
    def counts(side: DataFrame) -> np.ndarray:
        # At most one row for each bucket.
        found = np.zeros(features.buckets, np.int64)
        for row in bucket_counts(side, features, text).collect():
            found[row["bucket"]] = row["n"]
        return found

    s, t = counts(docs), counts(target)
    every_s, every_t = float(s.sum() + features.buckets), float(t.sum() + features.buckets)
    return np.array([math.floor(1000 * math.log((a + 1) * every_s / ((b + 1) * every_t)))
                     for a, b in zip(t.tolist(), s.tolist(), strict=True)], np.int64)


def feature_weights(docs: DataFrame, gains: np.ndarray, features: Features, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; weight adds up the gains of the text's features."""
    def weigh(batches):
        for batch in batches:
            rows = []
            for texts in _joinable(batch.column(1)):
                buckets, owner, words = batch_features(texts, features)
                # Sums of whole numbers below 2**53 are exact.
                weight = np.bincount(owner, gains[buckets], len(texts)).astype(np.int64)
                rows.append(np.stack([words, np.bincount(owner, minlength=len(texts)), weight]))
            figures = np.concatenate(rows, 1) if rows else np.empty((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`").cast("string")), weigh,
                       "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, key: Column) -> Column:
    """Noise of the standard Gumbel distribution in thousandths, fixed by ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def with_rank(rows: DataFrame, first: int, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place in ``order`` from 1 on, for the ``first`` rows; null for the others.

    Tasks hold ranges of the order. A row's rank is its place in its range after
    the rows of all earlier ranges, so no task sorts the whole table.
    """
    dealt = stage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    # One row for each range.
    sizes = dealt.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    ranked = dealt.join(F.broadcast(before), "range").withColumn("rank", place.cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= first, F.col("rank"))).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int, features: Features = Features(), min_words: int = 20,
             seed: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the texts with ``min_words`` words or more, those most like ``target`` with more chance.

    Returns (doc_id, n_words, n_features, weight, score, rank) of every row. rank
    counts the drawn rows from the highest score on and is null for all others;
    equal scores go by ascending id. Null and empty texts have no words and
    weight 0. Rows without id all have the same noise. Repeated rows are drawn
    each on its own. An empty target is no error: all that counts then is how
    rare a text's features are.
    """
    gains = bucket_gains(docs, target, features, text)
    scored = stage(feature_weights(docs, gains, features, text, doc_id)
                   .withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))), "scored")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return with_rank(scored.where(enough), drawn, F.desc("score"), F.asc("doc_id")).unionByName(others)
