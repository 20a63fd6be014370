"""Near-duplicate documents by SimHash, linked through tables of distances to pivot fingerprints.

1. Every text gets a 64-bit SimHash fingerprint of its word shingles.
2. Every distinct fingerprint gets its Hamming distances to fixed pivots. A
   family of pivots differs from the base pivot only inside one block of bits,
   so the distances of a family, less the base distance, depend on that block
   alone. Two fingerprints within ``max_bits`` agree on all but ``max_bits``
   blocks; joining on the distances of every choice of the other blocks
   therefore loses no pair.
3. Among fingerprints that share such a key, a pair whose distances to any pivot
   differ by more than ``max_bits`` is discarded (triangle inequality); the
   others are verified bit by bit.
4. Verified links are contracted to connected components.

Fingerprints that share a key can differ only inside ``max_bits`` blocks, and
equal fingerprints are one row, so a large group of copies makes no large join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .support import leave_out, map_batches, stage, with_row_key

SEED = 42
# Words are hashed in slices, so that a very long text needs little memory.
SLICE_WORDS = 200_000
AGREEING_BLOCKS = 4
PIVOTS_PER_BLOCK = 6


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and words are split at ASCII white space. Fewer words
    than a shingle are one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, SLICE_WORDS):
        part = words[start:min(start + SLICE_WORDS, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", doc_id: str = "doc_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint) and the columns ``keep``, the fingerprint as a signed long; a null text has no words."""
    carried = [f"`{name}`" for name in keep]
    kept_schema = "".join(f", `{name}` {kind}" for name, kind in docs.select(*carried).dtypes)

    def batches(source):
        for batch in source:
            prints = [simhash(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", *keep])

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *carried),
                       batches, f"doc_id long, fingerprint long{kept_schema}")


class PivotTable:
    """Distances to pivots that come in families, one for each block of bits."""

    def __init__(self, max_bits: int):
        rng = np.random.default_rng(SEED)
        self.max_bits = max_bits
        blocks = np.array_split(np.arange(64), AGREEING_BLOCKS + max_bits)
        base = rng.integers(0, 2**64, dtype=np.uint64)
        self.pivots = [base]
        self.family = []
        for bits in blocks:
            self.family.append(slice(len(self.pivots), len(self.pivots) + PIVOTS_PER_BLOCK))
            for _ in range(PIVOTS_PER_BLOCK):
                flipped = rng.choice(bits, (len(bits) + 1) // 2, replace=False)
                self.pivots.append(base ^ np.bitwise_or.reduce(np.uint64(1) << flipped.astype(np.uint64)))
        self.pivots = np.array(self.pivots, np.uint64)
        self.choices = list(combinations(range(len(blocks)), AGREEING_BLOCKS))
        self.mixers = rng.integers(1, 2**63, len(self.pivots), dtype=np.uint64) | np.uint64(1)

    def distances(self, prints: np.ndarray) -> np.ndarray:
        return np.bitwise_count(prints.view(np.uint64)[:, None] ^ self.pivots).astype(np.int8)

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """One key for each choice of agreeing blocks; equal family distances give equal keys."""
        away = self.distances(prints)
        inside = (away - away[:, :1]).astype(np.int64).view(np.uint64) * self.mixers
        block = np.stack([inside[:, f].sum(1) for f in self.family], 1)
        salted = [block[:, list(c)].sum(1) + np.uint64(n) * self.mixers[0] for n, c in enumerate(self.choices)]
        return np.stack(salted, 1).view(np.int64)

    def near(self, prints: np.ndarray, away: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b) of positions are within ``max_bits``; ``away`` holds the distances."""
        keep = np.flatnonzero(np.abs(away[a] - away[b]).max(1) <= self.max_bits)
        exact = np.bitwise_count(prints[a[keep]].view(np.uint64) ^ prints[b[keep]].view(np.uint64)) <= self.max_bits
        return keep[exact]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link the same, lowest label."""
    while True:
        low = np.minimum(label[a], label[b])
        if (low == label[a]).all() and (low == label[b]).all():
            return
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label[:] = label[label]


def _run_links(key: np.ndarray, prints: np.ndarray, table: PivotTable) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, lowest member) among the rows that share a key; rows are sorted by key.

    Pairs are compared one step further apart each time and merged at once, so
    memory stays proportional to the rows.
    """
    label = np.arange(len(key))
    again = np.append(key[1:] == key[:-1], False)
    shared = np.flatnonzero(again | np.append(False, again[:-1]))
    away = np.zeros((len(key), len(table.pivots)), np.int8) if len(shared) else None
    if len(shared):
        away[shared] = table.distances(prints[shared])
    at, step = np.flatnonzero(again), 1
    while True:
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        for part in np.array_split(at, len(at) // 200_000 + 1):
            near = part[table.near(prints, away, part, part + step)]
            _merge(label, near, near + step)
        step += 1
    moved = np.flatnonzero(label != np.arange(len(key)))
    return moved, label[moved]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): nodes of distinct fingerprints that lie within ``max_bits``, enough to connect every such pair.

    ``prints`` has one row (fingerprint, node) for each distinct fingerprint.
    """
    table = PivotTable(max_bits)
    width = len(table.choices)

    def keyed(source):
        for batch in source:
            values, nodes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.keys(values).ravel()), pa.array(np.repeat(values, width)),
                 pa.array(np.repeat(nodes, width))], ["key", "fingerprint", "node"])

    def linked(source):
        rest = [np.empty(0, np.int64)] * 3
        for batch in source:
            columns = [np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)])
                       for i, old in enumerate(rest)]
            if not len(columns[0]):
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last key may go on in the next batch
            yield found([c[:cut] for c in columns])
            rest = [c[cut:] for c in columns]
        yield found(rest)

    def found(columns):
        moved, low = _run_links(columns[0], columns[1], table)
        return pa.RecordBatch.from_arrays([pa.array(columns[2][moved]), pa.array(columns[2][low])], ["a", "b"])

    keys = map_batches(prints.select("fingerprint", "node"), keyed, "key long, fingerprint long, node long")
    return map_batches(keys.repartition("key").sortWithinPartitions("key"), linked, "a long, b long")


def _first_of_groups(prints: DataFrame, first: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(fingerprint, group) of every distinct fingerprint, and (group, first) with the least ``first`` of its rows.

    Fingerprints are linked whether or not their documents have ids.
    """
    nodes = stage(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    components = connected_components(links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    grouped = nodes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "first")
    return grouped.select("fingerprint", "group"), grouped.groupBy("group").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Null, empty and blank texts share fingerprint 0. Repeated
    rows each get a row. Rows without doc_id link others as any row does;
    ``component_id`` is null if no document of the component has an id.
    """
    prints = stage(fingerprints(docs, shingle_words, text, doc_id), "fingerprints")
    groups, first = _first_of_groups(prints, F.col("doc_id"), max_bits)
    labelled = groups.join(first, "group").select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(labelled, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, columns unchanged.

    It is the row with the smallest doc_id; rows without doc_id come last.
    """
    keyed = with_row_key(docs, "doc_id", "text")
    prints = stage(fingerprints(keyed, shingle_words, keep=("row key",)), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id"), F.col("row key").alias("key"))
    first = _first_of_groups(prints, order, max_bits)[1].select(F.col("first.key").alias("first key"))
    rows = prints.groupBy("row key").count()
    others = rows.join(first, F.col("row key") == F.col("first key"), "left_anti").select("row key")
    repeated = stage(rows.where("count > 1").select("row key"), "repeated-rows")
    # Rows that agree in id and text are reduced to one; only these are grouped.
    once = leave_out(keyed.join(repeated, "row key", "left_semi").dropDuplicates(["row key"]), others)
    return leave_out(keyed, others.union(repeated)).unionByName(once)
