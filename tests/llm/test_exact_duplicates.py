"""Exact duplicates against grouping the texts themselves. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from citygauge.llm import exact_duplicates
from citygauge.llm.exact_duplicates import exact_duplicates as find

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def check(rows, found):
    """``rows`` and ``found`` agree with groups of equal lower-cased texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    assert len(found) == len(rows)
    text_of = dict(rows)
    kept = defaultdict(int)
    for r in found:
        group = groups[(text_of[r.doc_id] or "").translate(LOWER)]
        best = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (best, len(group))
        kept[(text_of[r.doc_id] or "").translate(LOWER)] += r.kept
        assert not r.kept or r.doc_id == best
    assert all(kept[text] == 1 for text in groups)


@pytest.mark.parametrize("slots, heavy", [(2**26, 1000), (2, 3)])
def test_groups_equal_brute_force(documents, monkeypatch, slots, heavy):
    """Also with so few slots that every text is hashed, and with groups joined both ways."""
    monkeypatch.setattr(exact_duplicates, "SLOTS", slots)
    monkeypatch.setattr(exact_duplicates, "HEAVY", heavy)
    rng = random.Random(1)
    start = "The same beginning of many texts, longer than what is hashed at first. " * 2
    texts = ["", None, " ", "word", "WORD", "Word ", "ÄPFEL", "äpfel", "Äpfel", start + "a", start + "A", start + "b",
             "x" * 300_000, "x" * 299_999 + "y", "X" * 300_000]
    rows = [(n, rng.choice(texts)) for n in range(150)] + [(1000 + n, "copy") for n in range(200)]
    rows += [(2000 + n, f"single {n}") for n in range(50)]
    check(rows, find(documents(*rows).repartition(7)).collect())


def test_repeated_and_missing_ids(spark, documents):
    found = find(documents((5, "a"), (5, "A"), (5, "b"), (None, "a"), (None, "c"), (None, "C"))).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 5, 3, False), (5, 5, 1, True), (5, 5, 3, False), (5, 5, 3, True)]
    assert find(documents((1, "a")).limit(0)).count() == 0


def test_other_columns_are_carried(spark):
    rows = spark.createDataFrame([(1, "a", 7, "x", 1), (2, "a", 8, "y", 2)],
                                 "doc_id long, text string, size long, digest string, keep_id long")
    found = find(rows)
    assert found.columns == ["doc_id", "size", "digest", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect())) == [(1, 7, "x", 2, 2, False), (2, 8, "y", 2, 2, True)]
    assert find(rows, carry=["text"]).columns == ["text", "keep_id", "group_size", "kept"]
