"""Repair of conversations whose turns are missing, damaged or out of order.

A sound conversation is empty or a system turn, if any, followed by pairs of a
user and an assistant turn. The cheapest edits that lead there are found as the
lightest derivation (Knuth) over items ``(place, state)``: the turns before
``place`` are dealt with, and the turns kept so far end in ``state``. Each edit
deduces an item from another. The agenda pops the item with the least cost, then
place, then audit (the edits' initials); every edit raises the cost or the place,
so a popped item is final, and the first goal item that is popped is the answer.

Turns arrive sorted and pass through in blocks, so memory does not depend on the
length of a conversation beyond one letter an edit. The edits are found from
a few bytes a turn; texts are only moved to apply them.
"""

from __future__ import annotations

import hashlib
import heapq
import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # costs; a turn that breaks off and stays costs CUT_OFF more
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What may follow: nothing yet, a system turn, a user turn, an assistant turn.
FOLLOWING = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = {0, 3}
ROLES = {"u": "user", "a": "assistant"}
WANTED = ["u", "u", "a", "u"]  # the role that an inserted or changed turn takes in each state
BLOCK_TURNS = 256
#: An item that costs this much more than another at its place cannot win: inserting a pair or less leads from any state to any.
MARGIN = 2 * INSERT
LEGAL_PAIRS = {"su", "ua", "au"}


def derive(turns: list[tuple[str, str | None]], items: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """Lightest (cost, audit) of each state after ``turns`` (initial of the role, fault), from those in ``items`` before them.

    With ``last`` only the best complete state is returned.
    """
    agenda = [(cost, 0, audit, state) for state, (cost, audit) in items.items()]
    heapq.heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, place, audit, state = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final.add((place, state))
        role = WANTED[state]
        if place == len(turns):
            if not last:
                ends[state] = cost, audit
            elif state in COMPLETE:
                return {state: (cost, audit)}
        else:
            initial, fault = turns[place]
            heapq.heappush(agenda, (cost + DELETE, place + 1, audit + "D", state))
            if fault not in (BLANK, DUPLICATE):
                extra = CUT_OFF if fault == TRUNCATED else 0
                heapq.heappush(agenda, (cost + extra + REROLE, place + 1, audit + "R", FOLLOWING[state][role]))
                if initial in FOLLOWING[state]:
                    heapq.heappush(agenda, (cost + extra + KEEP, place + 1, audit + "K", FOLLOWING[state][initial]))
        heapq.heappush(agenda, (cost + INSERT, place, audit + "I", FOLLOWING[state][role]))
    least = min(cost for cost, _ in ends.values())
    return {state: (cost, audit) for state, (cost, audit) in ends.items() if cost <= least + MARGIN}


class Conversation:
    """Faults of one conversation and its cheapest repair, from turns added in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.items, self.audit, self.turns = conv_id, {0: (0, "")}, [], []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.before = 0, None
        self.first = self.latest = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.distinct += 1
        self.turns.append((initial, fault))
        if len(self.turns) == BLOCK_TURNS:
            self.items = derive(self.turns, self.items, last=False)
            common = os.path.commonprefix([audit for _, audit in self.items.values()])
            self.audit.append(common)
            self.items = {state: (cost, audit[len(common):]) for state, (cost, audit) in self.items.items()}
            self.turns = []

    def repaired(self) -> tuple:
        (cost, audit), = derive(self.turns, self.items, last=True).values()
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join([*self.audit, audit]))


REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with ``said``, a digest of role and text; null counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("said"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation in one task and in order, a row about the whole of it first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "said")


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    number, those without one first; turns that share a number by role and text.
    The result has ``gaps`` (numbers missing between the first and the last),
    ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` turns (the
    last character is no ``.``, ``!`` or ``?``), each turn counted for its first fault;
    ``illegal`` (neighbours in an order that a sound conversation does not have),
    ``cost`` and ``audit``: one letter for each edit, K(eep), R(erole), D(elete),
    I(nsert). Of equally cheap repairs the one with the least audit is taken.

    Null roles and texts count as empty. ``conversations`` may name more ids;
    those without turns have zeros and an empty audit. No turns give no rows.
    """
    said = F.rtrim("text", F.lit(SPACE))
    rows = _turns(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "role", "said",
                                F.when(said == "", BLANK).alias("blank"),
                                F.when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).alias("cut"))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn"))) > 1
    rows = rows.select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "said", "initial",
                       F.coalesce("blank", F.when(repeated, DUPLICATE), "cut").alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                                .withColumn("is_turn", F.lit(False)), allowMissingColumns=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, is_turn, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.repaired())
                    current = Conversation(conv_id)
                if is_turn:
                    current.add(turn, initial, fault)
            yield _batch(done, REPAIRS)
        if current:
            yield _batch([current.repaired()], REPAIRS)

    return _in_order(rows).select("conv_id", "is_turn", "turn", "initial", "fault").mapInArrow(repair, REPAIRS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The turns of each conversation after its edits, as rows of ``REPAIRED``, for one batch at a time."""
    conv_id, audit, at, place, state = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place, state
        while at < len(audit) and audit[at] == "I":
            role = WANTED[state]
            at, place, state = at + 1, place + 1, FOLLOWING[state][role]
            yield conv_id, place, ROLES[role], "", "insert"

    for batch in batches:
        rows = []
        for conv, is_turn, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                rows += inserted()
                conv_id, audit, at, place, state = conv, edits, 0, 0, 0
                continue
            rows += inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                initial = role[0] if edit == "K" else WANTED[state]
                place, state = place + 1, FOLLOWING[state][initial]
                rows.append((conv_id, place, role if edit == "K" else ROLES[initial], text, "keep" if edit == "K" else "rerole"))
        yield rows
    yield list(inserted())


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    rows = _turns(turns).withColumn("is_turn", F.lit(True)).unionByName(
        repairs.select("conv_id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return _in_order(rows).select("conv_id", "is_turn", "role", "text", "audit")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``turns`` after the edits that :func:`find_repairs` found for them.

    Each row has the conversation's ``conv_id``, the turn's ``place`` (from 1), its ``role``, ``text`` and the ``edit`` that
    it comes from: ``keep``, ``rerole`` or ``insert``. Inserted turns have an empty text.
    """
    return _with_audits(turns, repairs).mapInArrow(
        lambda batches: (_batch(rows, REPAIRED) for rows in _edited(batches)), REPAIRED)


def transcript_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each repaired transcript: its turns as ``role:text``, one line each.

    Conversations without any turn after the repair have no row.
    """
    schema = "conv_id long, sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for rows in _edited(batches):
            done = []
            for conv_id, place, role, text, _ in rows:
                if place == 1:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield _batch(done, schema)
        if running:
            yield _batch([(current, running.hexdigest())], schema)

    return _with_audits(turns, repairs).mapInArrow(digest, schema)
