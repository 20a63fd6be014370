"""Conversation repair against trying every edit. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from citygauge.llm.conversations import cheapest_repair, conversation_verdicts, repaired_checksums, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, verdict string"
INSERTED = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]


def try_everything(kinds: str) -> tuple[int, str]:
    """Cost and edits of the best of all combinations of edits."""
    def edits(kind):
        yield 3, "D", ""
        if kind != "x":
            extra = kind in "SUA!"
            yield from [(2 + extra, "R", "u"), (2 + extra, "R", "a")]
            if kind not in "?!":
                yield int(extra), "K", kind.lower()

    best = None
    for first, *steps in product(INSERTED, *[list(product(edits(k), INSERTED)) for k in kinds]):
        cost, audit, roles = 2 * len(first[0]), first[0], first[1]
        for (more, edit, role), (added, after) in steps:
            cost, audit, roles = cost + more + 2 * len(added), audit + edit + added, roles + role + after
        if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
            best = cost, audit
    return best


def test_parser_equals_trying_everything():
    rng = random.Random(5)
    cases = [*"xsua?SUA!", *map("".join, product("xsuaUA?", repeat=2))]
    cases += ["".join(rng.choice("xsuauaUA!S") for _ in range(3)) for _ in range(40)]
    for kinds in cases:
        assert cheapest_repair(kinds) == try_everything(kinds), kinds
    assert cheapest_repair("") == (0, "")
    assert cheapest_repair("s" + "ua" * 5000) == (0, "K" * 10_001)


def expected(turns: list[tuple]) -> tuple:
    """Figures and repaired text of one conversation, turn by turn."""
    seen, kinds, faults, numbers = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for turn, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        known = role[0] if role[:1] and role[0] in "sua" else "?"
        kinds += "x" if fault in ("blank", "duplicate") else known.upper().replace("?", "!") if fault else known
        if turn is not None:
            numbers.append(turn)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit = cheapest_repair(kinds)
    lines, rows = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)[1:]
        if edit in "IR":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    return gaps, *faults.values(), illegal, cost, audit, "\n".join(lines)


def test_tables_equal_turn_by_turn_reading(spark):
    rng = random.Random(9)
    rows = {c: [(n, rng.choice(["user", "assistant", "assistant", "system", "tool"]),
                 rng.choice(["Yes.", "No", " \n", "", "Why? ", f"Turn {n}.", f"Ünd {n}!\n"]))
                for n in sorted(rng.sample(range(30), rng.randint(1, 12)))] for c in range(60)}
    rows[60] = [(None, "user", "Hello."), (0, "assistant", "Hi."), (1, "user", "x" * 500_000)]
    rows[61] = [(n, "user", "Again.") for n in range(300)]
    # A column of the table that is named like none of the results, but like an inner step.
    table = spark.createDataFrame([(c, *t, "kept out") for c, turns in rows.items() for t in turns], TURNS)
    verdicts = conversation_verdicts(table.repartition(5))
    sums = {r.conv_id: r.sha256 for r in repaired_checksums(table, verdicts).collect()}
    repaired = {}
    for r in sorted(repaired_turns(table).collect()):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: tuple(r)[1:] for r in verdicts.collect()}
    for conversation, turns in rows.items():
        *figures, text = expected(turns)
        assert found[conversation] == tuple(figures)
        assert "\n".join(repaired.get(conversation, [])) == text
        assert sums[conversation] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 3 + [(1, 1, None, "A.", None), (1, 1, "", "B.", "")]])
def test_odd_rows(spark, rows):
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in conversation_verdicts(table).collect()}
    assert set(found) == {r[0] for r in rows}
    if rows:
        # Null texts are blank; turns of unknown role must go or change.
        assert (found[None].blank, found[None].cost, found[None].audit, found[None].gaps) == (3, 9, "DDD", 0)
        assert (found[1].illegal, found[1].cost, found[1].audit) == (1, 4, "RR")
    assert repaired_turns(table).count() == (2 if rows else 0)
