"""Repair the structure of conversations: the cheapest edits after which roles alternate as they should.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. A turn can be kept, given another role or deleted,
and turns without text can be inserted. Blank and repeated turns must go.

The repair is found by parsing. The grammar is in Chomsky normal form: a
non-terminal stands for a stretch of turns that is sound inside and names the
roles it begins and ends with, and a rule joins two stretches whose inner ends
may follow each other. A cell holds, for each non-terminal, the cheapest way to
turn a span of the conversation into such a stretch. Cells are combined bottom-up
by span length. How a span is split makes no difference under these rules, so
spans double in length and a conversation of n turns takes n combinations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .support import map_batches, stage

WHITE_SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
FOLLOWERS = ("su", "ua", "au")
SOUND = ("", "ua", "sa")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

Cell = dict[str, tuple[int, str]]

STRETCHES = ("ss", "su", "sa", "uu", "ua", "au", "aa")
# (left, right) -> whole. The empty stretch joins with any other.
RULES = ({(left, right): left[0] + right[1] for left in STRETCHES for right in STRETCHES
          if left[1] + right[0] in FOLLOWERS}
         | {("", s): s for s in ("", *STRETCHES)} | {(s, ""): s for s in STRETCHES})


def _cheapest(ways: Iterable[tuple[str, tuple[int, str]]]) -> Cell:
    """The cheapest way for each non-terminal; of equally cheap ones, that whose edits come first by ASCII."""
    cell: Cell = {}
    for stretch, way in ways:
        if stretch not in cell or way < cell[stretch]:
            cell[stretch] = way
    return cell


def _combine(left: Cell, right: Cell) -> Cell:
    return _cheapest((RULES[x, y], (cost + more, edits + after)) for x, (cost, edits) in left.items()
                     for y, (more, after) in right.items() if (x, y) in RULES)


def _with_insertions(cell: Cell) -> Cell:
    """``cell`` closed under inserting turns before and after its span."""
    inserted = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while True:
        wider = _cheapest([*cell.items(), *_combine(inserted, cell).items(), *_combine(cell, inserted).items()])
        if wider == cell:
            return cell
        cell = wider


def _turn_cell(kind: str) -> Cell:
    """Edits of one turn: ``x`` must go; others are the role's initial, or ``?``, as a capital or ``!`` if truncated."""
    ways = [("", (DELETE, "D"))]
    if kind != "x":
        extra = TRUNCATED if kind in "SUA!" else 0
        ways += [("uu", (REROLE + extra, "R")), ("aa", (REROLE + extra, "R"))]
        if kind not in "?!":
            ways.append((2 * kind.lower(), (extra, "K")))
    return _with_insertions(_cheapest(ways))


TURN_CELLS = {kind: _turn_cell(kind) for kind in "xsua?SUA!"}


@lru_cache(1 << 14)
def cheapest_repair(kinds: str) -> tuple[int, str]:
    """Cost and edits (K, R, D and I in order) that make a conversation of these turns sound."""
    cells = [TURN_CELLS[k] for k in kinds] or [{"": (0, "")}]
    while len(cells) > 1:
        odd = cells[len(cells) & ~1:]
        cells = [_combine(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)] + odd
    return min(cells[0][s] for s in SOUND if s in cells[0])


def _filled(turns: DataFrame) -> DataFrame:
    """The four columns of a conversation table with nulls as one space, and a hash of role and text."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("same", F.struct(F.xxhash64("role", "text").alias("a"),
                                              F.xxhash64(F.lit(1), "role", "text").alias("b")))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                         schema=schema)


def _kind(initial: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    known = initial if initial and initial in "sua" else "?"
    return known if fault is None else {"?": "!"}.get(known, known.upper())


def _verdict(key: object, turns: Iterator[tuple]) -> tuple:
    """Figures of one conversation from its (conv_id, turn, initial, fault) in order."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    kinds, distinct, first, last, illegal, before = [], 0, None, None, 0, None
    for _, turn, initial, fault in turns:
        kinds.append(_kind(initial, fault))
        if fault:
            faults[fault] += 1
        if turn is not None:
            distinct += turn != last
            first, last = turn if first is None else first, turn
        illegal += before is not None and before + initial not in FOLLOWERS
        before = initial
    gaps = 0 if first is None else last - first + 1 - distinct
    return key, gaps, *faults.values(), illegal, *cheapest_repair("".join(kinds))


def conversation_verdicts(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, from rows (conv_id, turn, role, text).

    Returns conv_id; gaps, the turn numbers missing between the first and last;
    how many turns are blank, duplicate (role and text seen earlier) or
    truncated (no full stop, question or exclamation mark at the end), counting
    only a turn's first fault; illegal, the neighbours whose roles may not follow
    each other; and cost and audit, the cheapest repair and its edits.

    Turns go by number, those without one first; equal numbers by role, then by
    a hash of the text. Null roles and texts read as one space. Rows without
    conv_id are one conversation. Other columns are ignored. Only hashes and
    initials are gathered by conversation, and held as a byte for each turn.
    """
    filled = _filled(turns)
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    narrow = filled.select("conv_id", "turn", "role", "same", F.substring("role", 1, 1).alias("initial"),
                           (ending == "").alias("blank"), F.substring(ending, -1, 1).isin(*".!?").alias("ended"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("seen"), "duplicate").when(~F.col("ended"), "truncated")
    ordered = (narrow.withColumn("seen", seen).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "same", "seen")
               .select("conv_id", "turn", "initial", fault.alias("fault")))
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _by_conversation(ordered, lambda groups: (_verdict(*g) for g in groups),
                            {**dict.fromkeys(figures, "long"), "audit": "string"})


def _by_conversation(ordered: DataFrame, function: Callable[[Iterator], Iterator[tuple]],
                     columns: dict[str, str]) -> DataFrame:
    """Apply ``function`` to the (conv_id, rows) of each task's ordered rows, one conversation after another."""
    types = {"long": pa.int64(), "string": pa.string()}
    key = ordered.schema["conv_id"].dataType.simpleString()

    def batches(source):
        peeked = next(source, None)
        if peeked is None:
            return
        rows = _rows(batch for part in ([peeked], source) for batch in part)
        schema = pa.schema([("conv_id", peeked.schema.field(0).type), *((c, types[t]) for c, t in columns.items())])
        yield from _in_batches(function(groupby(rows, itemgetter(0))), schema)

    return map_batches(ordered, batches, ", ".join(f"{c} {t}" for c, t in {"conv_id": key, **columns}.items()))


def _repair(lines: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) of one conversation, whose first line holds the edits in place of a text."""
    edits, before = iter(next(lines)[-1]), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(lines)[1:]
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        before = role[0]
        yield role, text


def _lines(turns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(conv_id, role, text) with each conversation's edits before its turns, which come in order."""
    rows = _filled(turns).withColumn("line", F.lit(1))
    edits = verdicts.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("line"))
    return (edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "line", "turn", "role", "same").select("conv_id", "role", "text"))


def repaired_turns(turns: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The turns after the cheapest repair: (conv_id, place, role, text), with places from 0 on.

    ``verdicts`` are those of ``conversation_verdicts`` for the same turns. A
    conversation that loses all its turns gives no rows.
    """
    def repair(groups):
        for key, lines in groups:
            for place, (role, text) in enumerate(_repair(lines)):
                yield key, place, role, text

    verdicts = stage(conversation_verdicts(turns), "verdicts") if verdicts is None else verdicts
    return _by_conversation(_lines(turns, verdicts), repair, {"place": "long", "role": "string", "text": "string"})


def repaired_checksums(turns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired conversation, as lines of ``role:text`` joined by line breaks."""
    def digest(groups):
        for key, lines in groups:
            whole, joint = hashlib.sha256(), ""
            for role, text in _repair(lines):
                whole.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            yield key, whole.hexdigest()

    return _by_conversation(_lines(turns, verdicts), digest, {"sha256": "string"})
