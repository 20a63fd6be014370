"""Documents that contain passages of benchmark items: a prefix-filtered set join.

Every item is cut into windows of consecutive words. A document holds a window
only if it holds all of the window's word shingles, so it is enough to join on
one of them, the window's necessary prefix; the one that is rarest in the corpus
gives the fewest candidates. A candidate's place in the document follows from
the shingle's place in the window. It is checked against the document's length
and then word by word.

The benchmark side is broadcast in blocks of bounded size, so documents are
never shuffled; more items mean more blocks, not larger ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .support import leave_out, stage, with_row_key

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows in one broadcast; each takes a few hundred bytes.
BLOCK_WINDOWS = 100_000
# Words of a document that are compared together; each of their places carries them along.
STRETCH_WORDS = 256


def words(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and non-ASCII characters, with only A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _shingles(column: Column, width: int) -> Column:
    """Hash of the ``width`` words from each position on."""
    last = F.greatest(F.size(column) - width + 1, F.lit(0))
    return F.transform(F.slice(column, F.lit(1), last),
                       lambda word, at: F.xxhash64(word, *[F.get(column, at + n) for n in range(1, width)]))


def item_windows(items: DataFrame, window_words: int, shingle_words: int, text: str, item_id: str) -> DataFrame:
    """(item_id, window, width): every run of ``window_words`` words of each item; a shorter item is one window.

    ``width`` is the number of words in a shingle of this window.
    """
    split = items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (split.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.slice("words", F.col("at"), F.lit(window_words)).alias("window")).distinct()
            .withColumn("width", F.least(F.size("window"), F.lit(shingle_words))))


def _rarest(split: DataFrame, windows: DataFrame, width: int, blocks: int) -> DataFrame:
    """(item_id, window, shingle, offset): each window with its rarest shingle, counted over all documents."""
    parts = windows.select("item_id", "window", F.posexplode(_shingles(F.col("window"), width)).alias("offset", "shingle"))
    wanted = stage(parts.select("shingle").distinct(), "benchmark-shingles")
    occurring = split.select(F.explode(_shingles(F.col("words"), width)).alias("shingle"))
    counts = None
    for block in range(blocks):
        part = wanted.where(F.pmod("shingle", F.lit(blocks)) == block)
        found = occurring.join(F.broadcast(part), "shingle", "left_semi").groupBy("shingle").count()
        counts = found if counts is None else counts.union(found)
    ranked = parts.join(counts, "shingle", "left").groupBy("item_id", "window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("best"))
    return ranked.select("item_id", "window", "best.shingle", "best.offset")


def _stretches(split: DataFrame, margin: int) -> DataFrame:
    """(row, doc_id, n_words, base, skipped, near): each document in stretches that begin at word ``base``.

    ``near`` holds a stretch's words and up to ``margin`` more on each side,
    ``skipped`` being the number of words before it. A text of twice the length
    thus gives twice the work. A document without words is one empty stretch.
    """
    size = F.size("words")
    bases = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(STRETCH_WORDS))

    def cut(base: Column) -> Column:
        skipped = F.greatest(base - margin, F.lit(0))
        return F.struct(base.alias("base"), skipped.alias("skipped"),
                        F.slice("words", skipped + 1, base + STRETCH_WORDS + margin - skipped).alias("near"))

    return split.select("row", "doc_id", size.alias("n_words"), F.inline(F.transform(bases, cut)))


def occurrences(docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 2, text: str = "text",
                doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(row, doc_id, start, length, item_id): every place where a window of an item occurs in a document.

    Each document also has one row of length 0 whose ``start`` is its number of
    words, so documents without an occurrence are present. ``row`` tells repeated
    documents apart.
    """
    windows = stage(item_windows(items, window_words, shingle_words, item_text, item_id), "benchmark-windows")
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                        words(F.col(text)).alias("words"))
    sizes = {r["width"]: r["count"] for r in windows.groupBy("width").count().collect()}
    stretches = _stretches(split, window_words)
    found = None
    for width in sorted({*sizes, shingle_words}):
        blocks = sizes.get(width, 0) // BLOCK_WINDOWS + 1
        prefixes = stage(_rarest(split, windows.where(F.col("width") == width), width, blocks), "benchmark-prefixes")
        for block in range(blocks):
            part = prefixes.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
            shingles = F.slice(_shingles(F.col("near"), width), F.col("base") - F.col("skipped") + 1, STRETCH_WORDS)
            if found is None:
                # The mark at the end of each document; it matches the one entry without an offset.
                mark = part.sparkSession.range(1).select(
                    F.lit(None).cast("string").alias("item_id"), F.array().cast("array<string>").alias("window"),
                    F.lit(None).cast("long").alias("shingle"), F.lit(None).cast("int").alias("offset"))
                ends = F.col("base") + STRETCH_WORDS >= F.col("n_words")
                part, shingles = part.unionByName(mark), F.concat(shingles, F.array_repeat(
                    F.lit(None).cast("long"), F.when(ends, 1).otherwise(0)))
            placed = stretches.select("row", "doc_id", "n_words", "base", "skipped", "near",
                                      F.posexplode(shingles).alias("at", "found"))
            start, length = F.col("base") + F.col("at") - F.col("offset"), F.size("window")
            inside = (start >= 0) & (start + length <= F.col("n_words"))
            same = F.slice("near", F.greatest(start - F.col("skipped") + 1, F.lit(1)), length) == F.col("window")
            hits = placed.join(F.broadcast(part), F.col("found").eqNullSafe(F.col("shingle"))
                               & (F.col("offset").isNull() | (inside & same)))
            hits = hits.select("row", "doc_id", F.when(F.col("offset").isNull(), F.col("n_words")).otherwise(start)
                               .alias("start"), length.alias("length"), "item_id")
            found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, **columns: str) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids): words of each row of ``docs`` that lie inside an item's window, and the items.

    ``item_ids`` is sorted as strings. Null and empty texts have no words and no
    hits; items without words match nothing, and items without an id count as
    hits but are not listed. Repeated rows each get a row. Other columns of either
    table are not used, whatever their names.
    """
    found = stage(occurrences(docs, items, window_words, **columns), "benchmark-hits")
    end = F.col("start") + F.col("length")
    before = F.max(end * F.when(F.col("length") > 0, 1).otherwise(0)).over(
        Window.partitionBy("row").orderBy("start", "length", "item_id").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    return found.withColumn("fresh", fresh).groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("length") == 0, F.col("start"))).cast("long").alias("n_words"),
        F.sum("fresh").cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids")).drop("row")


def uncontaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` without any window of an item, each judged by its own text, columns unchanged."""
    keyed = with_row_key(docs, "doc_id", "text")
    return leave_out(keyed, contamination(keyed, items, window_words, doc_id="row key").where("n_hit > 0").select("doc_id"))
