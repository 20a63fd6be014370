"""Quality classifier without hand-made labels.

Several overlapping heuristics vote on every text. Expectation-maximisation over
how often each combination of votes occurs estimates how reliable each heuristic
is, and gives every combination a probability of being junk. These weak labels
train a linear scorer on hashed word shapes, which then judges all texts, also
those on which the heuristics disagree or abstain.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .support import draw, leave_out, map_batches, stage, with_row_key

ABSTAIN, FINE, JUNK = 0, 1, 2
BUCKETS = 4096
# Texts that the scorer is fitted on, drawn evenly; every text is scored.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.5

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_SHAPES = bytes.maketrans(_UPPER + _LOWER + b"0123456789", b"A" * 26 + b"a" * len(_LOWER) + b"0" * 10)
_SYMBOLS = b"#*$%&|<>{}[]=_~^\\@+"

# Heuristics that vote for junk when a share reaches its bound, and abstain below.
JUNK_SIGNS = {
    "symbols": 0.04,
    "capitals": 0.5,
    "exclamations": 0.03,
    "doubled_words": 0.15,
    "few_distinct_words": 0.85,
    "bare_marks": 0.15,
    "odd_words": 0.4,
}
# The heuristic that votes for a fine text: plain prose stays below all of these shares, and abstains otherwise.
PROSE = {"symbols": 0.02, "capitals": 0.25, "doubled_words": 0.05, "odd_words": 0.1}
LABELLERS = [*JUNK_SIGNS, "prose"]
ORDINARY = {b"a", b"A", b"Aa", b"0"}


def _shape_counts(raw: bytes) -> Counter:
    """Words by shape: a run of letters or digits of one kind is one character."""
    shapes = raw.translate(_SHAPES)
    for kind in (b"a", b"A", b"0", b"!", b"*", b"."):
        for times in (16, 4, 2, 2, 2):
            shapes = shapes.replace(kind * times, kind)
    return Counter(shapes.split())


def describe(text: str | None) -> tuple[int, list[int], list[float]] | None:
    """Votes of all heuristics as one number, and hashed features; None for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return None
    n, letters = len(words), raw.translate(None, b" \t\n\r\x0b\f")
    shapes = _shape_counts(raw)
    upper = len(letters) - len(letters.translate(None, _UPPER))
    lower = len(letters) - len(letters.translate(None, _LOWER))
    shares = {
        "symbols": 1 - len(letters.translate(None, _SYMBOLS)) / len(letters),
        "capitals": upper / max(1, upper + lower),
        "exclamations": letters.count(b"!") / len(letters),
        "doubled_words": sum(map(eq, words, words[1:])) / n,
        "few_distinct_words": 1 - len(set(words)) / n,
        "bare_marks": sum(times for shape, times in shapes.items() if not shape.strip(b"!#$%&'()*+,-./:;<=>?@[]^_`{|}~\\")) / n,
        "odd_words": 1 - sum(t for shape, t in shapes.items() if shape.rstrip(b".,;:?") in ORDINARY) / n,
    }
    votes = 0
    for name, bound in JUNK_SIGNS.items():
        votes = votes * 3 + (JUNK if shares[name] >= bound else ABSTAIN)
    votes = votes * 3 + (FINE if all(shares[name] <= bound for name, bound in PROSE.items()) else ABSTAIN)
    values: dict[int, float] = {}
    for shape, times in shapes.items():
        bucket = xxhash.xxh32_intdigest(shape) % BUCKETS
        values[bucket] = values.get(bucket, 0.0) + times / n
    for name in ("doubled_words", "few_distinct_words"):
        bucket = xxhash.xxh32_intdigest(f"{name} {int(shares[name] * 10)}") % BUCKETS
        values[bucket] = values.get(bucket, 0.0) + 1.0
    return votes, list(values), [v**0.5 for v in values.values()]


def junk_probabilities(patterns: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability of junk for each combination of votes, by expectation-maximisation on their counts.

    Each heuristic has an accuracy, the share of its votes that are right; an
    abstention says nothing. Accuracies and the share of junk start from a guess
    that trusts the heuristics, which fixes what counts as junk.
    """
    if not patterns:
        return {}
    keys = np.array(sorted(patterns), np.int64)
    counts = np.array([patterns[k] for k in keys.tolist()], float)
    votes = np.stack([keys // 3**n % 3 for n in reversed(range(len(LABELLERS)))], 1)
    sign = np.where(votes == JUNK, 1.0, np.where(votes == FINE, -1.0, 0.0))
    accuracy, share = np.full(len(LABELLERS), 0.9), 0.2
    posterior = np.zeros(len(keys))
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + sign @ np.log(accuracy / (1 - accuracy))
        updated = 1 / (1 + np.exp(-odds))
        done = np.abs(updated - posterior).max() < 1e-9
        posterior = updated
        if done:
            break
        right = np.where(sign > 0, posterior[:, None], np.where(sign < 0, 1 - posterior[:, None], 0.0))
        cast = (counts[:, None] * (sign != 0)).sum(0)
        accuracy = np.clip(((counts[:, None] * right).sum(0) + 9) / (cast + 10), 0.55, 0.99)
        share = np.clip((counts * posterior).sum() / counts.sum(), 0.02, 0.5)
    return dict(zip(keys.tolist(), posterior.tolist(), strict=True))


def fit_scorer(rows: list[tuple[list[int], list[float]]], target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic scorer (the last is the constant) by accelerated gradient steps on soft labels."""
    sizes = [len(r[0]) for r in rows]
    row = np.repeat(np.arange(len(rows)), sizes)
    column = np.concatenate([np.asarray(r[0], np.int64) for r in rows])
    value = np.concatenate([np.asarray(r[1], float) for r in rows])
    weights, ahead = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    curve = 0.25 * (np.bincount(row, value**2, len(rows)).max() + 1)
    for n in range(rounds):
        margin = np.bincount(row, value * ahead[column], len(rows)) + ahead[-1]
        error = 1 / (1 + np.exp(-margin)) - target
        slope = np.append(np.bincount(column, value * error[row], BUCKETS), error.sum()) / len(rows) + 1e-5 * ahead
        updated = ahead - slope / curve
        ahead = updated + n / (n + 3) * (updated - weights)
        weights = updated
    return weights


def quality_scores(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   training_texts: int = TRAINING_TEXTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, quality, weak_junk, kept) and the columns ``keep`` for every row of ``docs``.

    ``quality`` is the scorer's probability that a text is no junk, ``weak_junk``
    what the heuristics alone say; ``kept`` marks a quality of at least 0.5. Null,
    empty and blank texts have quality 0 and no vote. Repeated rows each get a
    row; other columns are not used.
    """
    carried = [f"`{name}`" for name in keep]
    kept_schema = "".join(f", `{name}` {kind}" for name, kind in docs.select(*carried).dtypes)

    def batches(source):
        for batch in source:
            found = [describe(t.as_py()) or (None, None, None) for t in batch.column(1)]
            kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)),
                 *batch.columns[2:]], ["doc_id", "votes", "buckets", "amounts", *keep])

    described = stage(map_batches(docs.select(F.col(doc_id).cast("long"), F.col(text), *carried), batches,
                                  f"doc_id long, votes int, buckets array<int>, amounts array<float>{kept_schema}"),
                      "quality-features")
    voted = described.where("votes is not null")
    # At most three to the power of the number of heuristics rows.
    junk = junk_probabilities({r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()})
    drawn = draw(voted, training_texts, "doc_id", "buckets").orderBy("doc_id", "votes").collect() if junk else []
    weights = fit_scorer([(r["buckets"], r["amounts"]) for r in drawn],
                         np.array([junk[r["votes"]] for r in drawn])) if drawn else np.zeros(BUCKETS + 1)

    def scored(source):
        for batch in source:
            votes, buckets, amounts = (batch.column(i) for i in (1, 2, 3))
            sizes = np.diff(buckets.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            margin = np.bincount(row, amounts.flatten().to_numpy() * weights[buckets.flatten().to_numpy()],
                                 len(sizes)) + weights[-1]
            known = np.array(votes.is_valid())
            quality = np.where(known, 1 / (1 + np.exp(np.clip(margin, -50, 50))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(quality), pa.array([junk.get(v) for v in votes.to_pylist()], pa.float64()),
                 pa.array(known & (quality >= THRESHOLD)), *batch.columns[4:]],
                ["doc_id", "quality", "weak_junk", "kept", *keep])

    filled = described.select("doc_id", "votes", *[F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (
        ("buckets", "array<int>"), ("amounts", "array<float>"))], *carried)
    return map_batches(filled, scored, f"doc_id long, quality double, weak_junk double, kept boolean{kept_schema}")


def good_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, each judged by its own text, columns unchanged."""
    keyed = with_row_key(docs, "doc_id", "text")
    return leave_out(keyed, quality_scores(keyed, keep=("row key",)).where("not kept").select("row key"))
