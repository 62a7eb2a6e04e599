"""Repair the order of roles in damaged conversations at the least cost.

A sound conversation is empty, or has a system turn at most, then user and assistant turns in turn. Rows may be
kept, given the other role or deleted, and empty turns may be inserted, each at a price. A Viterbi search
walks through the rows and keeps, for each role that the repaired conversation may have reached, the cheapest
edits so far. These survivors form a tree of back pointers with reference counts. As soon as all
of them go back to one step, the edits up to there are settled and given out, so that only the open rest of a
conversation is in memory.

Equal costs go to the edits whose initials come first in ASCII order. Since the edits of one row always end with
the letter of that row, none of two survivors' texts begins with the other, and their order never changes as
they grow. It is kept as a rank, which compares the whole open rests without walking through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITESPACE = " \t\n\x0b\f\r"

# How far the repaired conversation has come: nothing yet, or the role of its last turn.
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_SETTLE_ROWS = 32
# A survivor can do whatever another one does later for this much more at most, by an empty turn and a deletion.
_CATCH_UP = INSERT + DELETE

EDITS = (
    "conv_id long, step long, edit string, turn long, fault string, old_role string, role string, text string, cost long"
)
_EDIT_ROWS = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string())]
    + [("old_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64())]
)


def _next_role(state: int) -> int:
    return _ASSISTANT if state == _USER else _USER


def _kept_role(state: int, initial: str) -> int | None:
    """Where a kept turn leads, or None if its role can't follow."""
    if initial == "s":
        return _SYSTEM if state == _BEGIN else None
    due = _next_role(state)
    return due if initial == _NAMES[due][0] else None


def _moves(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For each state before a row: the states after it, with the cost and initials of the cheapest edits."""
    out = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        at, cost, initials = state, 0, ""
        for _ in range(3):
            options = [(at, DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_SHORT if fault == TRUNCATED else 0
                options.append((_next_role(at), RELABEL + extra, "R"))
                if (kept := _kept_role(at, initial)) is not None:
                    options.append((kept, extra, "K"))
            for to, price, letter in options:
                best[to] = min(best.get(to, (1 << 60, "")), (cost + price, initials + letter))
            at, cost, initials = _next_role(at), cost + INSERT, initials + "I"
        out.append([(to, *found) for to, found in best.items()])
    return out


_MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, BLANK, DUPLICATE, TRUNCATED)}


@dataclass(slots=True)
class _Step:
    """The edits of one row on a survivor's way, and how many later steps and survivors build on them."""

    before: _Step | None
    initials: str
    used: int = 0


class Repair:
    """Takes the rows of one conversation in order and gives out edits as soon as they are settled."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.root = _Step(None, "", 1)
        self.survivors = {_BEGIN: (0, 0, self.root)}  # cost, rank and last step for each state
        self.open: list[tuple] = []  # rows after the root
        self.patience = _SETTLE_ROWS
        self.state, self.step = _BEGIN, 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        self.open.append((turn, role, None if fault in (BLANK, DUPLICATE) else text, fault))
        moves = _MOVES[role[:1] if role[:1] in ("s", "u", "a") else "", fault]
        best: dict[int, tuple] = {}
        for state, (cost, rank, _) in self.survivors.items():
            for to, price, initials in moves[state]:
                way = (cost + price, rank, initials, state)
                if to not in best or way < best[to]:
                    best[to] = way
        last = {state: step for state, (_, _, step) in self.survivors.items()}
        self.survivors = {}
        dear = min(way[0] for way in best.values()) + _CATCH_UP
        for rank, to in enumerate(sorted((s for s in best if best[s][0] <= dear), key=lambda s: best[s][1:3])):
            cost, _, initials, state = best[to]
            last[state].used += 1
            self.survivors[to] = (cost, rank, _Step(last[state], initials, 1))
        for step in last.values():
            self._release(step)
        if len(self.open) < self.patience:
            return []
        settled = self._settled(next(iter(self.survivors.values()))[2])
        self.patience = max(_SETTLE_ROWS, 2 * len(self.open))
        return settled

    def _release(self, step: _Step) -> None:
        """Drop a survivor's hold on its last step, and the steps that only it built on."""
        step.used -= 1
        while step.used == 0 and step is not self.root:
            step = step.before
            step.used -= 1

    def _settled(self, last: _Step, all_of_it: bool = False) -> list[tuple]:
        """Edits from the root on, up to the first step that survivors part at."""
        way = []
        while last is not self.root:
            way.append(last)
            last = last.before
        out, rows = [], 0
        while way and (all_of_it or self.root.used == 1):
            self.root = way.pop()
            out += self._edits(self.root.initials, self.open[rows])
            rows += 1
        self.root.before = None
        del self.open[:rows]
        return out

    def _edits(self, initials: str, row: tuple) -> list[tuple]:
        out = []
        turn, role, text, fault = row
        for letter in initials:
            if letter == "D":
                out.append(self._edit("delete", turn, fault, role, None, None))
                continue
            self.state = _SYSTEM if letter == "K" and role[:1] == "s" else _next_role(self.state)
            new = _NAMES.get(self.state)
            if letter == "I":
                out.append(self._edit("insert", None, None, None, new, ""))
            else:
                out.append(self._edit("keep" if letter == "K" else "relabel", turn, fault, role, role if letter == "K" else new, text))
        return out

    def _edit(self, edit: str, turn: int | None, fault: str | None, old: str | None, new: str | None, text: str | None) -> tuple:
        price = {"keep": 0, "relabel": RELABEL, "delete": DELETE, "insert": INSERT}[edit]
        price += CUT_SHORT if fault == TRUNCATED and edit != "delete" else 0
        self.step += 1
        return self.conv_id, self.step, edit, turn, fault, old, new, text, price

    def finish(self) -> list[tuple]:
        """The remaining edits, with empty turns at the end if the conversation may not stop there."""
        missing = {_BEGIN: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        ends = [(cost + INSERT * missing[state], rank, missing[state], step) for state, (cost, rank, step) in self.survivors.items()]
        _, _, more, last = min(ends, key=lambda e: e[:2])
        return self._settled(last, all_of_it=True) + self._edits("I" * more, (None, "", None, None))


def mark_faults(turns: DataFrame) -> DataFrame:
    """Each row of `turns` (conv_id, turn, role, text) with its first fault, dealt out and sorted by conversation.

    blank: no character but white space; duplicate: an earlier row of the conversation has the same role and text;
    truncated: the last character but white space isn't one of . ! and ?. Other rows have NULL.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITESPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(earlier, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", F.coalesce(F.col("fault") == DUPLICATE, F.lit(False)))


def _by_conversation(batches: Iterator[pa.RecordBatch], begin: type, take, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Lead sorted rows through one object for each conversation; a conversation may go on from batch to batch."""
    current = None
    for batch in batches:
        out = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or current.conv_id != row[0]:
                out += current.finish() if current else []
                current = begin(row[0])
            out += take(current, row)
        yield _rows(out, schema)
    if current:
        yield _rows(current.finish(), schema)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_structure(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give the conversations in `turns` (conv_id, turn, role, text) sound roles.

    Roles count by their first letter: s, u or a. Keeping a row is free, relabelling it as user or assistant
    costs 3, deleting it 4, inserting an empty turn 3, and a truncated row that stays 3 more. Blank rows
    and duplicates (see mark_faults) are always deleted.

    One row for each edit: conv_id, step (from 1), edit (keep, relabel, delete or insert), the row's turn,
    fault and old_role, the new role and text (NULL if deleted), and cost. What is left, in order of step, is the
    repaired conversation. Rows follow `turn`, NULL first, then role and text. A NULL role or text is one blank,
    rows with a NULL conv_id are one conversation, and further columns are ignored.

    A conversation passes through one task as a stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_conversation(batches, Repair, lambda repair, row: repair.add(*row[1:]), _EDIT_ROWS)

    return mark_faults(turns).mapInArrow(run, EDITS)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_SUMMARY_ROWS = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class _Summary:
    """Adds up the edits of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.role: str | None = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, row: tuple) -> list[tuple]:
        _, _, edit, turn, fault, old, new, text, cost = row
        self.audit.append({"keep": "K", "relabel": "R", "delete": "D", "insert": "I"}[edit])
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.turn
            self.turn = turn
        if old is not None:
            self.illegal += self.role is not None and self.role + old[:1] not in ("su", "ua", "au")
            self.role = old[:1]
        if new is not None:
            self.digest.update(("" if self.empty else "\n").encode() + f"{new}:{text}".encode())
            self.empty = False
        return []

    def finish(self) -> list[tuple]:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return [(self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())]


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_structure`'s edits.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and truncated count
    faults, and illegal the neighbouring rows whose roles can't follow each other, all before the repair. audit has
    the edits' initials, and repaired_sha256 the digest of the repaired conversation, a line of role:text for each turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _by_conversation(batches, _Summary, lambda summary, row: summary.add(row), _SUMMARY_ROWS)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, SUMMARY)
