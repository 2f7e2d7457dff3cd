"""Repair the turns of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Turns may be kept, given the role that fits,
deleted, or inserted empty; blank and repeated ones must go.

The cheapest edits follow from the cost of the rest of the conversation in each of four
states. Up to a constant, few such cost vectors exist, so the step over every possible
block of turns is worked out once (the method of the Four Russians). Turns are read from
last to first, a block per lookup; then from first to last, expanding each block into
its edits. Both readings are streams over sorted partitions: a conversation of any
length needs no more memory than a short one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from statline.llm.words import SPACES

#: What the last turn was; a conversation may end in the first and last state.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next user or assistant turn.
FOLLOWING = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

#: What a turn is to the repair: no turn, the end, one that must go, or two for each role's initial and any other (whole, truncated).
NOTHING, END, FAULTY, SOUND = 0, 1, 2, 3
KINDS = SOUND + 2 * 4
BLOCK = 3
NEVER = 10 ** 6


def edits(state: int, kind: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn as (edit, cost, state after it), in the order of their letters."""
    if kind == END:
        return [("", 0 if state in (START, ASSISTANT) else NEVER, state)]
    ways = [("D", DELETE_COST, state)]
    if kind >= SOUND:
        role, truncated = divmod(kind - SOUND, 2)
        if role == FOLLOWING[state] or (role == SYSTEM and state == START):
            ways.append(("K", truncated * TRUNCATED_COST, role))
        ways.append(("R", REROLE_COST + truncated * TRUNCATED_COST, FOLLOWING[state]))
    return ways


def costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state on, before a turn, given those after it."""
    if kind == NOTHING:
        return after
    costs = [min(cost + after[then] for _, cost, then in edits(state, kind)) for state in range(4)]
    for _ in range(3):  # turns inserted before it
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTable:
    """All cost vectors less their minimum, and the step over every block of turns."""

    def __init__(self):
        self.vectors = [(0, 0, 0, 0)]
        known, steps = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows until nothing new turns up
            row = []
            for kind in range(KINDS):
                costs = costs_before(kind, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in known:
                    known[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append(known[costs])
            steps.append(row)
        self.step = steps
        one, block = np.array(steps), np.arange(len(steps))
        for _ in range(BLOCK):
            block = one[block]
        # Axes: vector after the block, then its turns from last to first. A block's code has its first turn in front.
        self.blocks = block.transpose(0, *range(BLOCK, 0, -1)).reshape(len(steps), -1).tolist()
        self.expand = functools.lru_cache(1 << 18)(self._expand)

    def _expand(self, state: int, ahead: int, code: int) -> tuple[tuple[tuple[tuple[str, int], ...], ...], int]:
        """The cheapest edits of each turn in a block, first in the alphabet if several are, and the state after them.

        Each edit comes with the state that it leads to.
        """
        kinds = [code // KINDS ** k % KINDS for k in reversed(range(BLOCK))]
        after = [ahead]
        for kind in reversed(kinds[1:]):
            after.append(self.step[after[-1]][kind])
        found: list[tuple[tuple[str, int], ...]] = []
        for kind, vector in zip(kinds, reversed(after)):
            if kind == NOTHING:
                break
            rest, own = self.vectors[vector], []
            before = costs_before(kind, rest)
            while True:
                ways = [(edit, then) for edit, cost, then in edits(state, kind) if cost + rest[then] == before[state]]
                inserted = FOLLOWING[state]
                if INSERT_COST + before[inserted] == before[state] and (not ways or ways[0][0] > "I"):
                    own.append(("I", inserted))
                    state = inserted
                    continue
                edit, state = ways[0]
                own.append((edit, state))
                break
            if kind == END:
                found[-1:] = [found[-1] + tuple(own[:-1])] if found else []
            else:
                found.append(tuple(own))
        return tuple(found), state


@functools.cache
def block_table() -> BlockTable:
    return BlockTable()


def _with_outlook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From last to first, add each turn's block from it on, and the costs after that block."""
    blocks, top = block_table().blocks, KINDS ** (BLOCK - 1)
    current, ahead, code, size = object(), 0, 0, 0
    for batch in batches:
        codes, outlooks = [], []
        for conversation, kind in zip(batch["conv_id"].to_pylist(), batch["kind"].to_pylist()):
            if conversation != current:
                current, ahead, code, size = conversation, 0, END * top, 1
            elif size == BLOCK:
                ahead, code, size = blocks[ahead][code], 0, 0
            code, size = kind * top + code // KINDS, size + 1
            codes.append(code)
            outlooks.append(ahead)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int32()), pa.array(outlooks, pa.int32())],
                                         names=[*batch.schema.names, "code", "ahead"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From first to last, one row per edit."""
    table = block_table()
    current, state, place, waiting, previous = object(), START, 0, [], None
    for batch in batches:
        rows, letters, roles, places, misplaced = [], [], [], [], []
        columns = (batch[c].to_pylist() for c in ("conv_id", "initial", "code", "ahead"))
        for row, (conversation, initial, code, ahead) in enumerate(zip(*columns)):
            if conversation != current:
                current, state, place, waiting, previous = conversation, START, 0, [], None
            if not waiting:
                turns, state = table.expand(state, ahead, code)
                waiting = list(reversed(turns))
            illegal = previous is not None and previous + initial not in LEGAL_PAIRS
            previous = initial
            for letter, then in waiting.pop():
                rows.append(row)
                letters.append(letter)
                roles.append(ROLES[then] if letter in "IR" else None)
                places.append(place)
                misplaced.append(illegal and letter != "I")
                place += 1
        out = batch.take(pa.array(rows, pa.int64()))
        edit = pa.array(letters, pa.string())
        given = pc.not_equal(edit, "I")
        only_given = lambda column: pc.if_else(given, column, pa.scalar(None, column.type))
        yield pa.RecordBatch.from_arrays(
            [out["conv_id"], pa.array(places, pa.int64()), edit, only_given(out["turn"]), pc.coalesce(pa.array(roles, pa.string()), out["role"]),
             pc.if_else(given, out["text"], ""), only_given(out["fault"]), pa.array(misplaced, pa.bool_())],
            names=["conv_id", "place", "edit", "turn", "role", "text", "fault", "misplaced"])


def _fault(copy: Column) -> Column:
    """The first fault of a turn, or null; ``copy`` counts equal turns from 1."""
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(copy > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    Takes (conv_id, turn, role, text) and returns conv_id, place (from 0), edit (K keep, R
    new role, D delete, I insert), turn, role and text after the edit, the turn's fault (blank,
    duplicate, truncated or null) and whether its role was misplaced after the one before it. The
    repaired conversation is all rows but deleted ones. Of equally cheap edits the
    alphabetically first are taken.

    Turns come in the order of ``turn``, nulls first; ties by role and text. A turn is a duplicate if an
    earlier one has its role and text, as do all but one of rows repeated in full. Roles count by their
    initial; null, empty and other roles fit nowhere. Null texts are blank. Rows without a
    conv_id are one conversation. An empty table gives an empty result.
    """
    order = ["turn", "role", "text", "copy"]
    placed = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.coalesce(*[F.when(F.col("initial") == letter, state) for letter, state in INITIALS.items()], F.lit(0))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).otherwise(SOUND + 2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    rows = placed.withColumn("copy", copy).withColumn("fault", _fault(F.col("copy"))).withColumn("initial", initial).withColumn("kind", kind)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    seen = rows.sortWithinPartitions("conv_id", *[F.col(c).desc_nulls_last() for c in order]) \
        .mapInArrow(_with_outlook, f"{schema}, code int, ahead int")
    return seen.repartition("conv_id").sortWithinPartitions("conv_id", *[F.col(c).asc_nulls_first() for c in order]) \
        .mapInArrow(_repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, turn long, role string, "
                               "text string, fault string, misplaced boolean")


def edit_cost() -> Column:
    """What each row of ``repair_turns`` costs, from its edit and fault."""
    edit = F.when(F.col("edit") == "D", DELETE_COST).when(F.col("edit") == "R", REROLE_COST).when(F.col("edit") == "I", INSERT_COST).otherwise(0)
    return edit + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED_COST).otherwise(0)
