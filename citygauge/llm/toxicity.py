"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over word stems. The stems
are those that labelled examples show to be tied to toxic texts; other words say
what a text is about, not whether it is toxic. The examples lie in an inverted
index cut into blocks, with the largest weight of each term in each block: a
search visits blocks in order of the best cosine they can hold and stops when no
further block can enter the result, so neighbours are exact. Their votes, weighted by
distance, are mapped to probabilities measured on the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .support import draw, map_batches, stage

STEM_LENGTHS = (4, 6, 8)
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Settings:
    """Bounds of what is learnt and how neighbours vote."""

    max_examples: int = 20_000  # labelled texts to learn from, drawn evenly
    max_terms: int = 5_000  # stems with the strongest tie to the label
    min_association: float = 24.0  # likelihood ratio of a stem and the label; chance alone exceeds it once in a million
    min_texts: int = 3  # toxic examples that a stem occurs in
    neighbours: int = 25
    block: int = 256  # examples in a block of the index


def stems(text: str | None) -> Counter:
    """How often the text has words that begin with each 4, 6 or 8 letters; shorter words count whole."""
    words = Counter(WORD.findall((text or "").lower()))
    found: Counter = Counter()
    for word, times in words.items():
        for stem in {word[:n] for n in STEM_LENGTHS}:
            found[stem] += times
    return found


def _associated(examples: DataFrame, settings: Settings) -> list[str]:
    """Stems that are more frequent in toxic examples than chance allows."""
    def batches(source):
        for batch in source:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[toxic].update(stems(text.as_py()).keys())
            names = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([counts[y][n] for n in names], pa.int64()) for y in (1, 0))],
                ["term", "toxic", "clean"])

    totals = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(t or 0) for t in totals)
    if not toxic or not clean:
        return []
    counted = map_batches(examples.select("text", "toxic"), batches, "term string, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").cast("double").alias("a"), F.sum("clean").cast("double").alias("b"))
    a, b, everyone = F.col("a"), F.col("b"), toxic + clean
    statistic = F.lit(0.0)
    for seen, expected in ((a, (a + b) * toxic), (b, (a + b) * clean),
                           (toxic - a, (everyone - a - b) * toxic), (clean - b, (everyone - a - b) * clean)):
        statistic += F.when(seen > 0, 2 * seen * F.log(seen * everyone / expected)).otherwise(0.0)
    strong = counted.where((a >= settings.min_texts) & (a * clean > b * toxic)).withColumn("tie", statistic)
    return [r["term"] for r in strong.where(F.col("tie") >= settings.min_association)
            .orderBy(F.desc("tie"), "term").limit(settings.max_terms).collect()]


def _vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, terms, counts): the listed stems of every whole text, by position in ``terms``."""
    number = {term: n for n, term in enumerate(terms)}

    def batches(source):
        for batch in source:
            rows = []
            for text in batch.column(1):
                words = Counter(WORD.findall((text.as_py() or "").lower()))
                found: Counter = Counter()
                for word, times in words.items():
                    for stem in {word[:n] for n in STEM_LENGTHS}:
                        if stem in number:
                            found[number[stem]] += times
                rows.append(sorted(found.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([[r[i] for r in row] for row in rows], pa.list_(pa.int32())) for i in (0, 1))],
                ["doc_id", "terms", "counts"])

    return map_batches(docs.select("doc_id", "text"), batches, "doc_id long, terms array<int>, counts array<int>")


class BlockMaxIndex:
    """Unit vectors of labelled examples, searched exactly by cosine. Examples with equal vectors are one entry."""

    def __init__(self, vectors: list[tuple], labels: list[int], doc_ids: list[int], rarity: np.ndarray, block: int):
        self.rarity, self.block = rarity, block
        equal: dict[tuple, list[int]] = {}
        for i, vector in enumerate(vectors):
            terms, weights = self.weigh(*vector)
            equal.setdefault((tuple(terms.tolist()), tuple(weights.round(9).tolist())), []).append(i)
        # Entries with the same leading terms share blocks, which keeps the blocks' bounds tight.
        entries = sorted(equal, key=lambda e: (-max(e[1]), [e[0][n] for n in np.argsort(-np.array(e[1]), kind="stable")], e))
        self.entry = np.zeros(len(vectors), np.int64)
        for row, e in enumerate(entries):
            self.entry[equal[e]] = row
        self.sizes = np.bincount(self.entry, minlength=len(entries))
        self.toxic = np.bincount(self.entry, np.array(labels, float), len(entries))
        shown = [min(equal[e], key=doc_ids.__getitem__) for e in entries]
        self.examples = [(doc_ids[i], labels[i]) for i in shown]
        terms = np.array([t for e in entries for t in e[0]], np.int64)
        weights = np.array([w for e in entries for w in e[1]])
        rows = np.repeat(np.arange(len(entries)), [len(e[0]) for e in entries])
        self.blocks = -(-len(entries) // block)
        inverted = np.lexsort((terms, rows // block))  # within each block by term
        self.terms, self.rows, self.weights = terms[inverted], rows[inverted] % block, weights[inverted]
        self.edges = np.searchsorted(rows[inverted] // block, np.arange(self.blocks + 1))
        self.maxima = np.zeros((len(rarity), self.blocks))
        np.maximum.at(self.maxima, (terms, rows // block), weights)

    def weigh(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their TF-IDF weights, scaled to length 1."""
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * self.rarity[terms]
        return terms, weights / (np.sqrt((weights**2).sum()) or 1.0)

    def nearest(self, terms, counts, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the ``k`` nearest examples that share a term, nearest first.

        Of several entries with the cosine of the last place, those in the first blocks
        searched stay. That order is one of vectors, so ids make no difference. One example
        of entry ``without`` is left out.
        """
        terms, weights = self.weigh(terms, counts)
        bound = weights @ self.maxima[terms]
        query = np.zeros(len(self.rarity))
        query[terms] = weights
        rows, cosines, last = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or last and bound[block] <= last + 1e-7:
                break
            part = slice(self.edges[block], self.edges[block + 1])
            score = np.bincount(self.rows[part], query[self.terms[part]] * self.weights[part]).round(7)
            hit = np.flatnonzero(score >= max(last, 1e-7))
            rows, cosines = np.append(rows, hit + block * self.block), np.append(cosines, score[hit])
            order = np.lexsort((rows, -cosines))
            rows, cosines = rows[order], cosines[order]
            reached = np.cumsum(self.sizes[rows] - (rows == without)) >= k
            if reached.any():
                last = cosines[np.argmax(reached)]
                rows, cosines = rows[cosines >= last], cosines[cosines >= last]
        return rows, cosines

    def share(self, rows: np.ndarray, cosines: np.ndarray, without: int = -1, label: int = 0) -> float:
        """Share of toxic ones among the neighbours, nearer ones counting more."""
        weights = 1 / (1.1 - np.minimum(cosines, 1.0))
        every = (weights * (self.sizes[rows] - (rows == without))).sum()
        return round(float((weights * (self.toxic[rows] - label * (rows == without))).sum() / every), 2) if every else 0.0

    def vote_without(self, terms, counts, k: int, example: int, label: int) -> float:
        """The vote on an example by the others."""
        own = self.entry[example]
        return self.share(*self.nearest(terms, counts, k, own), own, label)


def _calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from votes to the share of toxic examples (pool adjacent violators)."""
    pools: list[list[float]] = []
    for vote in np.unique(votes):
        same = labels[votes == vote]
        pools.append([vote, float(same.sum()), len(same)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, toxic, n = pools.pop()
            pools[-1][1] += toxic
            pools[-1][2] += n
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def toxicity_scores(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks the examples to learn from; rows without a
    label of 0 or 1 are ignored. ``score`` is the probability that a text is
    toxic; it depends on the text alone. ``evidence`` lists the nearest examples
    with cosine and label. Null and empty texts, and texts without a telling
    stem, have no evidence and get the share of toxic examples among such texts.
    Without labels every score is 0. Repeated rows each get a row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = stage(draw(usable.where("doc_id is not null"), settings.max_examples, "doc_id"), "toxicity-labels")
    # About max_examples narrow rows are broadcast.
    terms = _associated(docs.join(F.broadcast(drawn), "doc_id"), settings)
    vectors = stage(_vectors(docs, terms), "toxicity-vectors")
    total = vectors.count()
    seen = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    rarity = np.array([np.log((total + 1) / (seen.get(n, 0) + 1)) + 1 for n in range(len(terms))])
    examples = vectors.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(
        F.first("terms").alias("terms"), F.first("counts").alias("counts"), F.max("toxic").alias("toxic"))
    silent = examples.where(F.size("terms") == 0).agg(F.sum("toxic"), F.count("*")).first()
    plain = (silent[0] or 0) / silent[1] if silent[1] else 0.0
    telling = examples.where(F.size("terms") > 0).orderBy("doc_id").collect()  # at most max_examples
    index = BlockMaxIndex([(r["terms"], r["counts"]) for r in telling], [r["toxic"] for r in telling],
                          [r["doc_id"] for r in telling], rarity, settings.block)
    k = settings.neighbours
    votes = np.array([index.vote_without(r["terms"], r["counts"], k, n, r["toxic"]) for n, r in enumerate(telling)])
    steps, rates = _calibration(votes, np.array([r["toxic"] for r in telling], float))
    shared = spark.sparkContext.broadcast(index)

    def batches(source):
        index, known = shared.value, {}

        def judge(terms, counts):
            rows, cosines = index.nearest(terms, counts, k) if terms else ((), ())
            if not len(rows):
                return plain, []
            at = max(0, int(np.searchsorted(steps, index.share(rows, cosines), "right")) - 1)
            return float(rates[at]), [{"doc_id": index.examples[r][0], "cosine": float(c), "toxic": index.examples[r][1]}
                                      for r, c in zip(rows[:3], cosines[:3], strict=True)]

        for batch in source:
            found = []
            for terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                key = (*terms, *counts)
                if key not in known:
                    if len(known) > 50_000:
                        known.clear()
                    known[key] = judge(terms, counts)
                found.append(known[key])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kind)],
                ["doc_id", "score", "evidence"])

    return map_batches(vectors, batches,
                       "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
