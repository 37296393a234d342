"""The cheapest edits that give a conversation a regular structure.

A regular conversation is empty, or an optional system turn followed by pairs
of a user turn and an assistant turn.  Edits keep a turn, give it another
role, delete it, or insert an empty one.  Which edits are cheapest depends on
what comes later, so costs are worked out from the end backwards, and edits
are then read off from the start forwards.  Going back, only the costs at
checkpoints are kept, about as many as there are turns between two of them;
going forwards, those in between are worked out again, block by block.

Every conversation reaches its task as one byte per turn first, and its texts
follow as a stream.  So even a conversation of many millions of turns needs
little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
NEVER = 1 << 40
# What a conversation may have come to: nothing yet, a system turn, a user
# turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that can be given or inserted next, and where it leads.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
KEPT = ({NOTHING: SYSTEM}, {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
CUT, BAD = 4, 8  # added to the number of a turn's initial

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """The costs if up to two turns may be inserted first; more never pay."""
    one = [min(costs[s], INSERT_COST + costs[NEXT[s]]) for s in range(4)]
    return tuple(min(one[s], INSERT_COST + one[NEXT[s]]) for s in range(4))


AT_END = _with_inserts([0, NEVER, NEVER, 0])


def _choices(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in a state: letter, cost, and the state it leads to."""
    yield "D", DELETE_COST, state
    if turn < BAD:
        extra = CUT_COST if turn & CUT else 0
        if state in KEPT[turn & 3]:
            yield "K", extra, KEPT[turn & 3][state]
        yield "R", ROLE_COST + extra, NEXT[state]


@cache
def costs_before(turn: int, after: Costs) -> tuple[Costs, int]:
    """The least cost of the rest from each state before a turn, given that
    after it.  Costs are relative to the least of them, which comes second,
    so few different ones ever occur."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _choices(turn, state)) for state in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def edits_at(turn: int, after: Costs, state: int) -> tuple[tuple[tuple[str, int, int], ...], int]:
    """The first letters in order of the alphabet among the cheapest edits, up
    to and with those of this turn: letter, cost and the state after each."""
    costs = [min(cost + after[to] for _, cost, to in _choices(turn, s)) for s in range(4)]
    open_costs, edits = _with_inserts(costs), []
    while True:
        options = [(letter, cost, to) for letter, cost, to in _choices(turn, state) if cost + after[to] == open_costs[state]]
        if INSERT_COST + open_costs[NEXT[state]] == open_costs[state]:
            options.append(("I", INSERT_COST, NEXT[state]))
        edits.append(min(options))
        state = edits[-1][2]
        if edits[-1][0] != "I":
            return tuple(edits), state


def edits_at_end(state: int) -> Iterator[tuple[str, int, int]]:
    """What has to be inserted after the last turn."""
    while AT_END[state]:
        state = NEXT[state]
        yield "I", INSERT_COST, state


def plan(turns: bytes) -> Iterator[tuple[tuple[str, int, int], ...]]:
    """The edits up to and with each turn."""
    size = isqrt(len(turns)) + 1
    checkpoints, costs = [AT_END], AT_END
    for k in range(len(turns) - 1, -1, -1):
        costs = costs_before(turns[k], costs)[0]
        if k % size == 0:
            checkpoints.append(costs)
    checkpoints.pop()  # the costs before the first turn say nothing about any edit
    state = NOTHING
    for start in range(0, len(turns), size):
        block = turns[start : start + size]
        after = [checkpoints.pop()]
        for turn in block[:0:-1]:
            after.append(costs_before(turn, after[-1])[0])
        for turn in block:
            edits, state = edits_at(turn, after.pop(), state)
            yield edits


def find_faults(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with
    the first that applies of these faults (``fault``): ``blank`` (only white
    space), ``duplicate`` (role and text were there before) and ``truncated``
    (the last character other than white space is none of ``.!?``).
    ``text_hash`` orders rows that share turn and role."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.sha2("text", 256)).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text_hash").orderBy(F.col("turn").asc_nulls_first())
    solid = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = F.when(solid == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault)


EDIT_FIELDS = "conv_id long, step long, edit string, cost long, turn long, old_role string, fault string, illegal boolean, role string, text string"


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of every conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), in order of ``step``: ``conv_id``, ``step``, ``edit``
    (``K`` keep, ``R`` another role, ``D`` delete, ``I`` insert), ``cost``,
    the ``turn``, ``old_role`` and ``fault`` of the row edited (null for
    inserted ones), ``illegal`` (its role cannot follow the row before it),
    and the ``role`` and ``text`` of the repaired turn (null for deleted ones).

    Blank turns and duplicates are always deleted.  Of equally cheap edits,
    those whose letters come first in the alphabet are taken.  Rows are taken
    by ``turn``, null first; equal ones by role, then in a fixed order.  Null
    roles and texts count as empty, rows without ``conv_id`` as one conversation."""
    rows = find_faults(turns)
    initial = F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))
    number = F.when((initial == 0) | (F.col("role") == ""), len(INITIALS)).otherwise(initial - 1)
    code = number + F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), BAD).otherwise(0)

    def part(second: bool) -> F.Column:
        text = F.col("text") if second else F.lit(None).cast("string")
        return F.struct(F.lit(second).alias("with_text"), text.alias("text"))

    keys = ["turn", "role", "text_hash", "copy"]
    both = rows.select("conv_id", *keys, code.cast("int").alias("code"), "fault", F.explode(F.array(part(False), part(True))).alias("part"))
    ordered = both.select("conv_id", "part.with_text", *keys, "code", "fault", "part.text")
    ordered = ordered.sortWithinPartitions("conv_id", "with_text", F.col("turn").asc_nulls_first(), *keys[1:])
    return ordered.select("conv_id", "with_text", "code", "turn", "role", "fault", "text").mapInArrow(_repair, EDIT_FIELDS)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in EDIT_FIELDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.string()]
    codes, edits, conv_id, step, state, before = bytearray(), None, None, 0, NOTHING, None
    out: list[tuple] = []

    def finish() -> None:
        for k, (letter, cost, to) in enumerate(edits_at_end(state)):
            out.append((conv_id, step + k, letter, cost, None, None, None, None, NAMES[to], ""))

    for batch in batches:
        for this_id, with_text, code, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not with_text:
                if edits is not None:
                    finish()
                    edits = None
                    codes = bytearray()
                codes.append(code)
                continue
            if edits is None:
                edits, conv_id, step, state, before = plan(bytes(codes)), this_id, 0, NOTHING, None
            initial = role[:1]
            illegal = before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            for letter, cost, state in next(edits):
                if letter == "I":
                    row = (None, None, None, None, NAMES[state], "")
                elif letter == "D":
                    row = (turn, role, fault, illegal, None, None)
                else:
                    row = (turn, role, fault, illegal, role if letter == "K" else NAMES[state], text)
                out.append((conv_id, step, letter, cost, *row))
                step += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names=names)
            out = []
    if edits is not None:
        finish()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names=names)
