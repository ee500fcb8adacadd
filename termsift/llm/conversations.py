"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or opens with at most one system turn and
then alternates between user and assistant, the assistant having the last word.
Blank and repeated turns must go; any other turn is kept, gets another role or
is deleted, and empty turns may be inserted.  A Viterbi search finds the
cheapest edits: after each turn it remembers the best way to end in each state.

The ways form a tree of back pointers with reference counts.  Once all of them
share an ancestor, nothing before it can change any more: its edits are given
out and forgotten.  Memory thus depends on how long a decision stays open, not on
the length of a conversation.  Ways of equal cost are compared by all their
edits that are still open.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.store import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
OPEN_END = 1  # what keeping or rerolling a truncated turn costs more
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a role's initial leads to from each state.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The role that an inserted or rerolled turn gets in each state.
GIVEN = ["user", "user", "assistant", "user"]
ROWS_AT_ONCE = 1000
WORD_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
BLANKS = " \t\n\x0b\x0c\r"
EDITS = "step bigint, edit string, turn bigint, role_before string, role string, text string, fault string"
REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class Way:
    """One edit and the edits before it."""

    __slots__ = ("before", "edit", "next", "role", "turn", "uses")

    def __init__(self, before: Way | None, edit: str = "", turn: tuple | None = None, role: str | None = None):
        self.before, self.edit, self.turn, self.role = before, edit, turn, role
        self.uses, self.next = 0, []
        if before:
            before.uses += 1
            before.next.append(self)

    def release(self) -> None:
        """Give up one use; a way that nobody uses leaves the tree."""
        way = self
        way.uses -= 1
        while not way.uses and way.before:
            way.before.next.remove(way)
            way = way.before
            way.uses -= 1

    def open_edits(self) -> str:
        """The edits up to this one that aren't given out yet."""
        found, way = [], self
        while way.before:
            found.append(way.edit)
            way = way.before
        return "".join(reversed(found))


class Repair:
    """The cheapest edits of one conversation, given out as soon as they are certain."""

    def __init__(self):
        self.root = Way(None)
        self.root.uses = 1
        self.best: dict[int, tuple[int, Way]] = {EMPTY: (0, self.root)}
        self._insert()

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[Way]:
        """Take the next turn; yields the edits that have become certain."""
        more = OPEN_END if fault == "truncated" else 0
        found: dict[int, tuple[int, Way, str, str | None]] = {}

        def offer(to: int, cost: int, before: Way, edit: str, role: str | None) -> None:
            known = found.get(to)
            if known is None or cost < known[0]:
                found[to] = cost, before, edit, role
            elif cost == known[0] and before.open_edits() + edit < known[1].open_edits() + known[2]:
                found[to] = cost, before, edit, role

        for state, (cost, way) in self.best.items():
            offer(state, cost + COST[DELETE], way, DELETE, None)
            if fault in (None, "truncated"):
                to = FOLLOWS[state].get(initial)
                if to is not None:
                    offer(to, cost + COST[KEEP] + more, way, KEEP, None)
                role = GIVEN[state]
                if role[0] != initial:
                    offer(FOLLOWS[state][role[0]], cost + COST[REROLE] + more, way, REROLE, role)
        before = self.best
        self.best = {}
        for state, (cost, way, edit, role) in found.items():
            self._remember(state, cost, Way(way, edit, turn, role))
        for _, way in before.values():
            way.release()
        self._insert()
        self._give_up()
        return self._certain()

    def end(self) -> Iterator[Way]:
        """The remaining edits; the conversation must end empty or with an assistant."""
        ends = [self.best[s] for s in (EMPTY, ASSISTANT) if s in self.best]
        _, last = min(ends, key=lambda b: (b[0], b[1].open_edits()))
        last.uses += 1
        for _, way in self.best.values():
            way.release()
        return self._certain()

    def _remember(self, state: int, cost: int, way: Way) -> None:
        way.uses += 1
        self.best[state] = cost, way

    def _insert(self) -> None:
        """Reach further states by inserting turns; after two, a way would only come back to where it was."""
        for _ in range(2):
            for state in list(self.best):
                cost, way = self.best[state]
                role = GIVEN[state]
                to, cost = FOLLOWS[state][role[0]], cost + COST[INSERT]
                known = self.best.get(to)
                if known and (cost > known[0] or cost == known[0] and way.open_edits() + INSERT >= known[1].open_edits()):
                    continue
                self._remember(to, cost, Way(way, INSERT, None, role))
                if known:
                    known[1].release()

    def _give_up(self) -> None:
        """Forget ways still before the first user turn that can't win any more.

        All that such a way has ahead of one that ends with an assistant is to keep
        one system turn, which the other would delete.
        """
        most = self.best[ASSISTANT][0] + COST[DELETE]
        for state in (EMPTY, SYSTEM):
            if state in self.best and self.best[state][0] > most:
                self.best.pop(state)[1].release()

    def _certain(self) -> Iterator[Way]:
        while self.root.uses == 1 and self.root.next:
            self.root = self.root.next[0]
            self.root.before = None
            yield self.root


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    if not WORD_CHARACTER.search(text):
        return "blank"
    if repeated:
        return "duplicate"
    return None if text.rstrip(BLANKS)[-1] in ".!?" else "truncated"


def edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``conv_id`` and the columns of ``EDITS`` for rows ``conv_id, turn, role, text, repeated`` in order."""
    repair, conversation, step = None, None, 0

    def given(ways: Iterator[Way]) -> Iterator[tuple]:
        nonlocal step
        for way in ways:
            turn, role, text, fault = way.turn or (None, None, "", None)
            yield conversation, step, way.edit, turn, role, way.role or role, text, fault
            step += 1

    for conv_id, turn, role, text, repeated in rows:
        if repair is None or conv_id != conversation:
            if repair:
                yield from given(repair.end())
            repair, conversation, step = Repair(), conv_id, 0
        fault = fault_of(text, repeated)
        yield from given(repair.add((turn, role, text, fault), role[:1], fault))
    if repair:
        yield from given(repair.end())


def reports(found: Iterable[tuple]) -> Iterator[tuple]:
    """``conv_id`` and the columns of ``REPORT`` for each conversation in the output of ``edits``."""
    conversation, some = None, False
    for conv_id, step, edit, turn, before, role, text, fault in found:
        if step == 0:
            if some:
                yield conversation, *finished(turns, counts, audit, digest)
            conversation, some = conv_id, True
            turns, audit, digest, last, kept = [None, None, 0], [], hashlib.sha256(), None, False
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        audit.append(edit)
        counts["cost"] += COST[edit] + (OPEN_END if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                counts[fault] += 1
            if last is not None and last + before[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            last = before[:1]
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if edit != DELETE:
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
            kept = True
    if some:
        yield conversation, *finished(turns, counts, audit, digest)


def finished(turns: list, counts: dict, audit: list[str], digest) -> tuple:
    first, last, distinct = turns
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *counts.values(), "".join(audit), digest.hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, repeated``, each conversation in one partition and in order.

    One shuffle serves both the search for repeats and the order.
    """
    cleaned = turns.select(
        "conv_id", F.col("turn").cast("bigint"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    order = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(order)
    return (
        cleaned.repartition("conv_id")
        .withColumn("repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", order, "role", "text")
    )


def run(turns: DataFrame, work, columns: str) -> DataFrame:
    """``work`` applied to the ordered rows of each partition, as ``conv_id`` and ``columns``."""
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()

    names, kinds = zip(*(c.split() for c in f"conv_id {kind}, {columns}".split(", ")), strict=True)

    def in_batches(batches):
        types = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[k] for k in kinds]
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        results = work(rows)
        while held := list(islice(results, ROWS_AT_ONCE)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, list(names))

    return in_order(turns).mapInArrow(in_batches, f"conv_id {kind}, {columns}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``), in order.

    One row per turn and per inserted turn: ``conv_id``, ``step`` from 0, ``edit``
    (``K`` kept, ``R`` another role, ``D`` deleted, ``I`` inserted), ``turn``, ``role_before``,
    ``role``, ``text`` and ``fault``.  The repaired conversation is what isn't deleted.

    Turns are ordered by ``turn``, null first, then by role and text, so repeated rows
    lie side by side and all but the first are duplicates.  A null role or text counts as one
    space; rows without ``conv_id`` form one conversation.  Other columns are ignored.

    A conversation is one sequence, so one task reads it, however long it is; it never
    holds more of it than the decisions still open.
    """
    return run(turns, edits, EDITS)


def report_conversations(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``turns`` and what its repair costs.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault; ``illegal`` neighbours whose roles can't follow each other; ``cost`` and ``audit``
    give the cheapest edits; ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    See ``repair_conversations`` for odd rows.
    """
    return run(turns, lambda rows: reports(edits(rows)), REPORT)
