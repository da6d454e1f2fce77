"""Repairing conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Each conversation gets the cheapest edits that make it sound:
Keep, Rerole, Delete and Insert, written as their initials. Among equally cheap edits,
those whose initials come first in the alphabet are taken.

Costs and initials are one whole number: high digits hold the cost, and every row has a
place of its own among the low digits for the initials of its edits, padded with zeros at
the end. A row's edits end with one that is not an insertion, so numbers compare like the
initials written in a line. The path with the least number through the states of a
conversation decides everything.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\x0c\r"
USER, ASSISTANT = "user", "assistant"

INITIALS = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTERS = " DIKR"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

# States: nothing kept yet, after the system's, the user's and the assistant's turn.
START, SYSTEM, ASKED, ANSWERED = range(4)
_NEXT = {(START, "s"): SYSTEM, (ASKED, "a"): ANSWERED, **{(state, "u"): ASKED for state in (START, SYSTEM, ANSWERED)}}

_PLACE = 6  # bits for the edits of one row: an insertion before it, and its own
#: Rows whose initials are held in the number; then they make way for the rank of their path.
ROWS_AT_ONCE = 64
_RANK_AT = _PLACE * ROWS_AT_ONCE
_COST_AT = _RANK_AT + 2
_SOUND_TURNS = ("su", "ua", "au")

EDITS = "edit string, fault string, turn bigint, role string, new_role string, text string"


@cache
def _ways(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """The cheapest edits of a row between two states: (from, to, cost, initials).

    One insertion before a row is enough: two in a row cost more than they can save.
    """
    best: dict[tuple[int, int], tuple[int, int]] = {}

    def add(start: int, end: int, edits: str) -> None:
        cost = sum(COSTS[e] for e in edits) + (TRUNCATED_COST if fault == "truncated" and edits[-1] != "D" else 0)
        place = INITIALS[edits[0]] << 3 | (INITIALS[edits[1]] if len(edits) > 1 else 0)
        best[start, end] = min(best.get((start, end), (cost, place)), (cost, place))

    for start in range(4):
        inserted = _NEXT.get((start, "a")) or _NEXT[start, "u"]
        for state, before in ((start, ""), (inserted, "I")):
            add(start, state, before + "D")
            if fault not in ("blank", "duplicate"):
                for role in "sua":
                    if (state, role) in _NEXT and (role == initial or role != "s"):
                        add(start, _NEXT[state, role], before + ("K" if role == initial else "R"))
    return [(start, end, cost, place) for (start, end), (cost, place) in best.items()]


class _Repair:
    """One conversation's rows as they come, and the edits that are already certain."""

    def __init__(self) -> None:
        self.rows: deque[tuple] = deque()  # rows without certain edits
        self.paths: list[int | None] = [0, None, None, None]
        self.pasts: list[tuple | None] = [None]  # earlier initials of the paths, by rank
        self.held = 0
        self.state = START

    def add(self, row: tuple) -> Iterator[tuple]:
        """Take a row (fault, turn, role, text); give back edits once all paths agree on them."""
        self.rows.append(row)
        shift = _PLACE * (ROWS_AT_ONCE - 1 - self.held)
        paths: list[int | None] = [None] * 4
        for start, end, cost, place in _ways(row[2][:1], row[0]):
            if self.paths[start] is not None:
                number = self.paths[start] + (cost << _COST_AT) + (place << shift)
                if paths[end] is None or number < paths[end]:
                    paths[end] = number
        self.paths, self.held = paths, self.held + 1
        return self._settle() if self.held == ROWS_AT_ONCE else iter(())

    def _settle(self) -> Iterator[tuple]:
        """Put the paths' ranks in the place of their initials."""
        digits = (1 << _COST_AT) - 1
        alive = sorted((path & digits, state) for state, path in enumerate(self.paths) if path is not None)
        ranks = {number >> _RANK_AT for number, _ in alive}
        certain = self.pasts[ranks.pop()] if len(ranks) == 1 else None
        pasts = []
        for rank, (number, state) in enumerate(alive):
            pasts.append((None if certain else self.pasts[number >> _RANK_AT], number, self.held))
            self.paths[state] = (self.paths[state] >> _COST_AT << _COST_AT) + (rank << _RANK_AT)
        self.pasts, self.held = pasts, 0
        yield from self._edits(certain)

    def _edits(self, past: tuple | None) -> Iterator[tuple]:
        blocks = []
        while past:
            past, number, held = past
            blocks.append((number, held))
        for number, held in reversed(blocks):
            for i in range(held):
                place = number >> _PLACE * (ROWS_AT_ONCE - 1 - i) & 63
                yield from self._edit(_LETTERS[place >> 3] + _LETTERS[place & 7].strip(), self.rows.popleft())

    def _edit(self, edits: str, row: tuple | None) -> Iterator[tuple]:
        for edit in edits:
            if edit == "D":
                yield (edit, *row, None)
                continue
            if edit == "K":
                initial = row[2][:1]
            else:
                initial = "a" if self.state == ASKED else "u"
            self.state = _NEXT[self.state, initial]
            role = row[2] if edit == "K" else ASSISTANT if initial == "a" else USER
            yield (edit, None, None, None, "", role) if edit == "I" else (edit, *row, role)

    def finish(self) -> Iterator[tuple]:
        """The remaining edits; at the end, an answer may be inserted."""
        ends = [(path, "") for path in (self.paths[START], self.paths[ANSWERED]) if path is not None]
        if self.paths[ASKED] is not None:
            # It follows all other initials, so it only tells apart what is equal before it.
            ends.append((self.paths[ASKED] + (COSTS["I"] << _COST_AT), "I"))
        number, last = min(ends)
        digits = number & (1 << _COST_AT) - 1
        yield from self._edits((self.pasts[digits >> _RANK_AT], digits, self.held))
        yield from self._edit(last, None)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The edits of each conversation in order: ``conv_id`` and the columns of ``EDITS``.

    ``turns`` has the conversation's id, ``turn``, ``role`` and ``text``. Rows stand in the
    order of turn (nulls first), role and text; null roles and texts are empty. ``fault`` is
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing mark).
    Blank and duplicate rows are always deleted; keeping a truncated row costs extra.
    ``new_role`` is null for deleted rows, ``role`` for inserted ones.

    The edits of a conversation come one after another from one task, which holds only
    the rows whose edits are not certain yet. Those are few, unless a conversation keeps to
    one role for long.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.row_number().over(seen) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    ordered = rows.select("conv_id", fault.alias("fault"), "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {EDITS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair = None, None
        for batch in batches:
            out: list[tuple] = []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv_id != conversation:
                    if repair:
                        out += [(conversation, *edit) for edit in repair.finish()]
                    conversation, repair = conv_id, _Repair()
                out += [(conversation, *edit) for edit in repair.add(tuple(row))]
            yield _edit_batch(out, batch.schema)
        if repair:
            yield _edit_batch([(conversation, *edit) for edit in repair.finish()], batch.schema)

    return ordered.mapInArrow(run, schema)


def _edit_batch(edits: list[tuple], rows: pa.Schema) -> pa.RecordBatch:
    names = ["conv_id", "edit", "fault", "turn", "role", "text", "new_role"]
    types = [rows.field("conv_id").type, pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = list(zip(*edits, strict=True)) or [()] * len(names)
    made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    return made.select(["conv_id", "edit", "fault", "turn", "role", "new_role", "text"])


REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class _Report:
    """Counts over one conversation's edits."""

    def __init__(self) -> None:
        self.turns = 0
        self.first = self.latest = self.initial = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.repaired = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, new_role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.turns = turn, self.turns + 1
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in _SOUND_TURNS
            self.initial = role[:1]
        if edit != "D":
            self.repaired.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose order it relies on.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that no sound
    conversation has; both are as found. ``audit`` holds the edits' initials, and
    ``repaired_sha256`` is the hash of the repaired turns as lines of ``role:text``.
    """
    names = [part.split()[0] for part in REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, report, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if report is None or conv_id != conversation:
                    if report:
                        done.append((conversation, *report.row()))
                    conversation, report = conv_id, _Report()
                report.add(*edit)
            if done:
                yield _report_batch(done, kind, names)
        if report:
            yield _report_batch([(conversation, *report.row())], kind, names)

    return edits.mapInArrow(run, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def _report_batch(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["conv_id", *names])
