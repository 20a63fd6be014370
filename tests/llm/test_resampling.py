"""Importance resampling against a text-by-text version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from citygauge.llm import resampling
from citygauge.llm.resampling import Features, resample

TOPICS = (["river", "boat", "Water", "fish"], ["engine", "wheel", "ROAD", "straße", "42"])


def made_up(seed: int, topic: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(TOPICS[topic]) + rng.choice([" ", ", ", "\n", ".\x00"]) for _ in range(words))


def features(text: str | None, words: int, buckets: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(" ".join(found[i:i + n]).encode()) % buckets
            for n in range(1, words + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("words, buckets, joined", [(1, 10_000, 2 << 20), (3, 50, 400)])
def test_equals_text_by_text(documents, monkeypatch, words, buckets, joined):
    monkeypatch.setattr(resampling, "JOINED_BYTES", joined)
    docs = [(n, made_up(n, n % 2, n % 70)) for n in range(300)] + [(300, None), (301, ""), (302, "fish " * 50_000)]
    target = [(n, made_up(1000 + n, 0, 30)) for n in range(40)]
    found = {r.doc_id: r for r in resample(documents(*docs).repartition(6), documents(*target), 10,
                                           Features(words, buckets), seed=3).collect()}
    s, t = (Counter(b for _, text in side for b in features(text, words, buckets)) for side in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    scores = {}
    for doc_id, text in docs:
        mine = features(text, words, buckets)
        h = int(hashlib.sha256(f"3:{doc_id}".encode()).hexdigest()[:8], 16)
        score = sum(gain[b] for b in mine) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        r = found[doc_id]
        assert (r.n_features, r.weight, r.score) == (len(mine), sum(gain[b] for b in mine), score)
        if r.n_words >= 20:
            scores[doc_id] = score
    order = sorted(scores, key=lambda d: (-scores[d], d))[:len(scores) // 10]
    assert {d: r.rank for d, r in found.items() if r.rank} == {d: n for n, d in enumerate(order, 1)}


def test_target_topic_prevails(documents):
    docs = documents(*[(n, made_up(n, n % 2, 40)) for n in range(400)])
    drawn = resample(docs, documents(*[(n, made_up(-n, 0, 40)) for n in range(1, 50)]), 25).where("rank > 0").collect()
    assert len(drawn) == 100 and np.mean([r.doc_id % 2 == 0 for r in drawn]) == 1


def test_odd_tables(spark, documents):
    text = made_up(1, 0, 30)
    copies = resample(documents(*[(7, text)] * 8, (None, text), (None, None)), documents((1, "")), 50).collect()
    assert sorted(r.rank for r in copies if r.rank) == [1, 2, 3, 4] and len(copies) == 10
    assert resample(documents((1, "")).limit(0), documents((1, text)), 50).count() == 0
    odd = spark.createDataFrame([(1, text, 5, 6, 7)], "doc_id long, text string, rank long, score long, bucket long")
    assert resample(odd, odd.limit(0), 100).first().rank == 1
