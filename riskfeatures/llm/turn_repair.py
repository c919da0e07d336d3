"""Cheapest repair of conversations whose turns are missing, doubled, cut off or misattributed.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, given the other role, deleted, or inserted without text; a
Viterbi search over the last role finds the cheapest edits.  The ways that are still open form a
tree.  When all of them share their first edit it is final and leaves the tree, so memory holds only
the stretch that later turns can still change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.llm.frames import in_order_by

KEEP, REROLE, DELETE, INSERT = "keep", "rerole", "delete", "insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # added for a cut-off turn that stays
MUST_GO = ("blank", "duplicate")
BLANKS = " \t\n\v\f\r"

# What a conversation looks like so far: nothing yet, or the initial of its last role.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND = (START, ASSISTANT)

EDITS = "conv_id long, position long, edit string, fault string, cost long, turn long, old_role string, role string, text string"
EDIT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("cost", pa.int64()),
    ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string()),
])
REPORT_SCHEMA = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
_ROWS = 4096  # edits that are handed on together


def _inserts(state: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Ways to insert turns after ``state``: the edits, the state then reached and their cost."""
    yield (), state, 0
    one = NEXT[state]
    yield (INSERT,), one, COST[INSERT]
    if state in (START, SYSTEM):  # elsewhere two inserted turns lead back to where they began
        yield (INSERT, INSERT), NEXT[one], 2 * COST[INSERT]


def _moves(initial: str, fault: str | None) -> list[tuple[str, str, int, tuple[str, ...]]]:
    """Best way between any two states past a turn: ``before, after, cost, edits``, the last being the turn's own."""
    best: dict[tuple[str, str], tuple[int, tuple[str, ...]]] = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for before in NEXT:
        for inserted, state, cost in _inserts(before):
            ends = [(state, COST[DELETE], DELETE)]
            if fault not in MUST_GO:
                ends.append((NEXT[state], COST[REROLE] + extra, REROLE))
                if initial == NEXT[state] or (initial == SYSTEM and state == START):
                    ends.append((initial, COST[KEEP] + extra, KEEP))
            for after, own, edit in ends:
                way = cost + own, (*inserted, edit)
                best[before, after] = min(best.get((before, after), way), way)
    return [(before, after, cost, edits) for (before, after), (cost, edits) in best.items()]


MOVES = {(i, f): _moves(i, f) for i, f in product((SYSTEM, USER, ASSISTANT, "?"), (None, "truncated", *MUST_GO))}


class _Edit:
    """A node of the tree of open ways.  ``uses`` counts the nodes after it and the ways that end in it."""

    __slots__ = ("after", "before", "edit", "role", "turn", "uses")

    def __init__(self, before: _Edit | None, edit: str, turn: tuple | None, role: str | None):
        self.before, self.edit, self.turn, self.role, self.uses, self.after = before, edit, turn, role, 0, set()
        if before is not None:
            before.uses += 1
            before.after.add(self)


def _release(node: _Edit) -> None:
    """Give up a way that ends in ``node``, with every edit that no other way uses."""
    node.uses -= 1
    while node.uses == 0 and node.before is not None:
        node.before.after.discard(node)
        node = node.before
        node.uses -= 1


class Repair:
    """Finds the edits of one conversation, turn by turn.

    Of equally cheap ways the one whose edits come first in the alphabet wins.  All ways
    are compared over their whole length: ``order`` ranks the complete open stretches of the ways after
    every turn, and two longer stretches compare like their ranks, or like what was added if both
    continue the same way.  No way is the beginning of another, since each ends in an edit of the same turn.
    """

    def __init__(self) -> None:
        self.root = _Edit(None, "", None, None)
        self.root.uses = 1
        self.ways = {START: (0, 0, self.root)}  # state -> cost, order, last edit

    def _extend(self, node: _Edit, state: str, edits: tuple[str, ...], turn: tuple | None, after: str) -> _Edit:
        for edit in edits:
            if edit == INSERT:
                state = NEXT[state]
                node = _Edit(node, INSERT, None, NAMES[state])
            else:
                node = _Edit(node, edit, turn, NAMES[after] if edit == REROLE else turn[1])
        return node

    def add(self, turn: tuple) -> Iterator[_Edit]:
        """Take the next turn ``(number, role, text, fault)`` and give the edits that are final now."""
        initial, best = turn[1][:1], {}
        for before, after, cost, edits in MOVES[initial if initial in NAMES or initial == SYSTEM else "?", turn[3]]:
            if before in self.ways:
                spent, order, _ = self.ways[before]
                way = spent + cost, order, edits, before
                best[after] = min(best.get(after, way), way)
        # What may follow nothing or a system turn may follow an answer too, but for a first system turn, which can be deleted.
        for state, more in ((START, COST[DELETE]), (SYSTEM, 0)):
            if state in best and ASSISTANT in best and best[ASSISTANT][0] + more < best[state][0]:
                del best[state]
        ranks = {way: rank for rank, way in enumerate(sorted(best.values(), key=lambda w: w[1:3]))}
        ways = {}
        for after, way in best.items():
            node = self._extend(self.ways[way[3]][2], way[3], way[2], turn, after)
            node.uses += 1
            ways[after] = way[0], ranks[way], node
        for _, _, node in self.ways.values():
            _release(node)
        self.ways = ways
        yield from self._settled()

    def _settled(self) -> Iterator[_Edit]:
        while self.root.uses == 1 and self.root.after:
            (self.root,) = self.root.after
            self.root.before = None
            yield self.root

    def finish(self) -> Iterator[_Edit]:
        """The edits that are left once the last turn was taken."""
        ends = []
        for state, (cost, order, _) in self.ways.items():
            ends += [(cost + more, order, edits, state) for edits, last, more in _inserts(state) if last in SOUND]
        _, _, edits, state = min(ends)
        chosen = self._extend(self.ways[state][2], state, edits, None, "")
        chosen.uses += 1
        for _, _, node in self.ways.values():
            _release(node)
        yield from self._settled()


def _with_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its first fault: blank, a duplicate of an earlier turn, truncated, or null."""
    said = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return conversations.select("conv_id", "turn", empty("role"), empty("text")).withColumn("fault", fault)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if len(held) == _ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _edit_rows(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of all conversations in a stream of their turns."""
    repair = conv_id = None
    position = 0

    def described(edits: Iterator[_Edit]) -> Iterator[tuple]:
        nonlocal position
        for edit in edits:
            number, old_role, text, fault = edit.turn or (None, None, "", None)
            cost = COST[edit.edit] + (TRUNCATED_COST if fault == "truncated" and edit.edit != DELETE else 0)
            yield conv_id, position, edit.edit, fault, cost, number, old_role, edit.role, text
            position += 1

    for turn in turns:
        if repair is None or turn[0] != conv_id:
            if repair is not None:
                yield from described(repair.finish())
            repair, conv_id, position = Repair(), turn[0], 0
        yield from described(repair.add(turn[1:]))
    if repair is not None:
        yield from described(repair.finish())


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    ``conv_id, position, edit, fault, cost, turn, old_role, role, text``: without the deleted rows,
    ``role`` and ``text`` in the order of ``position`` are the repaired conversation.  Turns come by number,
    null first; turns with the same number by role and text.  Only the initial of a role
    counts, so any other role has to be changed or deleted.  A null role or text counts as empty, and rows
    without a ``conv_id`` as one conversation.
    """
    turns = in_order_by(_with_faults(conversations), "conv_id", F.asc_nulls_first("turn"), "role", "text")
    return turns.mapInArrow(lambda batches: _tables(_edit_rows(_rows(batches)), EDIT_SCHEMA), EDITS)


def _report_rows(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from the stream of all edits."""
    conv_id = counts = None
    first = last = before = None
    distinct, audit, digest = 0, [], hashlib.sha256()

    def report() -> tuple:
        gaps = last - first + 1 - distinct if distinct else 0
        faults = (counts[name] for name in ("blank", "duplicate", "truncated", "illegal", "cost"))
        return conv_id, gaps, *faults, "".join(audit), digest.hexdigest()

    for conv, position, edit, fault, cost, turn, old_role, role, text in edits:
        if position == 0:
            if counts is not None:
                yield report()
            conv_id, counts = conv, dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            first = last = before = None
            distinct, audit, digest, begun = 0, [], hashlib.sha256(), False
        audit.append(edit[0].upper())
        counts["cost"] += cost
        if fault:
            counts[fault] += 1
        if edit != INSERT:
            counts["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != DELETE:
            digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
            begun = True
    if counts is not None:
        yield report()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from what :func:`repair_conversations` returned, read in the same tasks.

    ``conv_id``; missing turn numbers (``gaps``); turns whose first fault is ``blank``, ``duplicate``
    or ``truncated``; neighbours whose roles do not follow each other (``illegal``); the ``cost``; the
    initials of all edits (``audit``); and the SHA-256 of the repaired turns.
    """
    fields = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT_SCHEMA)
    return edits.mapInArrow(lambda batches: _tables(_report_rows(_rows(batches)), REPORT_SCHEMA), fields)
