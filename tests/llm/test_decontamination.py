"""Benchmark passages in documents equal those found by comparing every place; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from citygauge.llm import decontamination


def compared_word_by_word(words: list[str], items: dict[str, list[str]], window: int) -> tuple[int, int, list[str]]:
    hit, found = set(), set()
    for item, content in items.items():
        width = min(window, len(content))
        windows = {tuple(content[n:n + width]) for n in range(len(content) - width + 1)} if width else set()
        for start in range(len(words) - width + 1):
            if tuple(words[start:start + width]) in windows:
                hit |= set(range(start, start + width))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("stretch", [7, 256])
def test_equals_a_comparison_of_every_place(spark, documents, monkeypatch, stretch):
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", stretch)
    pick = random.Random(stretch)
    items = {str(n): [pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(size)]
             for n, size in enumerate([0, 1, 2, 9, 10, 11, 30, 30, 60])}
    items["1"] = ["solitary"]
    texts = {}
    for n, size in enumerate([0, 1, 9, 10, 11, *[pick.randint(12, 700) for _ in range(25)]]):
        words = [pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(size)]
        for _ in range(pick.randint(0, 4)):
            # A piece of an item, whole or too short to count, at any place, also over the end of a stretch.
            content = items[str(pick.randint(1, 8))]
            piece = content[pick.randint(0, len(content) // 2):][:pick.randint(5, 25)]
            at = pick.randint(0, len(words))
            words = words[:at] + piece + words[at:]
        texts[n] = words
    # Exactly at the edges of stretches.
    texts[100] = ["x"] * (stretch - 1) + items["4"]
    texts[101] = ["x"] * stretch + items["4"]
    texts[102] = items["4"] + ["x"] * (2 * stretch - 10)
    table = spark.createDataFrame([(k, ", ".join(v)) for k, v in items.items()], "item_id string, text string")
    rows = decontamination.contamination(documents(*[(k, " ".join(v)) for k, v in texts.items()]), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == {
        k: compared_word_by_word(v, items, 10) for k, v in texts.items()}
