"""Repair of conversations whose turns are lost, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns.  Four edits lead there: a turn is kept, given another role or
deleted, or an empty turn is inserted.  Which edits are cheapest is found by
depth-first search with an explicit stack.  Lower bounds for what remains after
each turn cut branches that can't beat the best repair found, and a turn reached
in the same state by a worse prefix is not followed again.

Spark brings each conversation's turns together, in order; a task holds one
conversation at a time, as its repaired turns are returned together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.text import to_bytes

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; keeping is free, and a truncated turn that stays adds the last
NEVER = 1 << 60
SPACE = b" \t\n\x0b\x0c\r"

# What stands at the end so far -> initials that may follow, the first of them also by another role or an inserted turn.
FOLLOW = {"": "us", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": b"user", "a": b"assistant"}
COMPLETE = ("", "a")
LEGAL = ("su", "ua", "au")

FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SCHEMA = f"conv_id long, {', '.join(f'{f} long' for f in FIGURES)}, audit string, repaired array<struct<role: string, text: string>>"


def _moves(end: str, initial: str, fault: str | None) -> Iterator[tuple[str, int, str]]:
    """Edits of one turn as (name, cost, end afterwards), names in order."""
    extra = UNFINISHED if fault == TRUNCATED else 0
    yield "D", DELETE, end
    if fault not in (BLANK, DUPLICATE):
        if initial and initial in FOLLOW[end]:
            yield "K", extra, initial
        if FOLLOW[end][0] != initial:
            yield "R", REROLE + extra, FOLLOW[end][0]


def _bounds(turns: Sequence[tuple[str, str | None]]) -> list[dict[str, int]]:
    """For each turn and each end before it, the least that a repair from there on costs."""
    bounds, here = [], {end: 0 if end in COMPLETE else NEVER for end in FOLLOW}
    for turn in (*reversed(turns), None):
        for _ in range(2):  # two inserted turns lead from any end to any that can be reached so
            here = {end: min(least, INSERT + here[FOLLOW[end][0]]) for end, least in here.items()}
        bounds.append(here)
        if turn is not None:
            here = {end: min(cost + bounds[-1][after] for _, cost, after in _moves(end, *turn)) for end in FOLLOW}
    return bounds[::-1]


def cheapest_edits(turns: Sequence[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and names of the cheapest edits of turns given as (role's initial, fault).

    K keeps, R changes the role, D deletes and I inserts.  Of equally cheap
    repairs the one whose names come first in ASCII order is taken.
    """
    bounds = _bounds(turns)
    best = (bounds[0][""], None)  # the bound at the start is the first incumbent's cost
    dominated: list[set[str]] = [set() for _ in range(len(turns) + 1)]
    stack = [(0, "", 0, None)]  # turn, end so far, cost so far, (edit, edits before it)
    while stack:
        at, end, cost, edits = stack.pop()
        # Branches are taken in the order of their names: who comes first at equal cost is better, so the rest is dominated.
        if cost + bounds[at][end] > best[0] or end in dominated[at]:
            continue
        dominated[at].add(end)
        if at == len(turns) and end in COMPLETE:
            best = (cost, edits)
            break  # no bound on the stack is lower, and no name comes earlier
        moves = [(name, at + 1, c, after) for name, c, after in _moves(end, *turns[at])] if at < len(turns) else []
        moves.append(("I", at, INSERT, FOLLOW[end][0]))
        stack += [(to, after, cost + c, (name, edits)) for name, to, c, after in sorted(moves, reverse=True)]
    names, edits = [], best[1]
    while edits:
        names.append(edits[0])
        edits = edits[1]
    return best[0], "".join(reversed(names))


def _faults(turns: list[tuple]) -> Iterator[str | None]:
    seen = set()
    for _, role, text in turns:
        words = text.rstrip(SPACE)
        key = blake2b(b"%d:%b%b" % (len(role), role, text), digest_size=16).digest()
        yield BLANK if not words else DUPLICATE if key in seen else None if words[-1:] in (b".", b"!", b"?") else TRUNCATED
        seen.add(key)


def _repaired(turns: list[tuple], edits: str) -> Iterator[tuple[bytes, bytes]]:
    rows, end = iter(turns), ""
    for edit in edits:
        _, role, text = (None, b"", b"") if edit == "I" else next(rows)
        if edit == "D":
            continue
        role = role if edit == "K" else ROLES[FOLLOW[end][0]]
        end = role[:1].decode()
        yield role, text


def _report(turns: list[tuple]) -> tuple:
    numbers = {t for t, *_ in turns if t is not None}
    initials = [role.decode("utf-8", "replace")[:1] for _, role, _ in turns]
    faults = list(_faults(turns))
    cost, edits = cheapest_edits(list(zip(initials, faults)))
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
        sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        [{"role": role, "text": text} for role, text in _repaired(turns, edits)],
    )


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation its faults, the cost and names of its cheapest edits, and its repaired turns.

    Turns are taken by their number, null first, then by role and text.  A
    null role or text counts as an empty one.  ``gaps`` counts numbers
    missing between the first and last.  Of a turn's faults only the first
    counts: blank, a repeat of an earlier turn, or no mark at the end.
    Rows without an id form a conversation.  An empty table gives no rows.
    """
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    rows = turns.select(
        F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.col(f"`{turn_col}`").cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), to_bytes(b.column(2)), to_bytes(b.column(3))))
        found, size = [], 0
        for conv, conversation in groupby(each, key=lambda r: r[0]):
            found.append((conv, *_report([r[1:] for r in conversation])))
            size += 1 + len(found[-1][7])
            if size > 20_000:
                yield _batch(found)
                found, size = [], 0
        yield _batch(found)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.mapInArrow(run, SCHEMA)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    turn = pa.list_(pa.struct([("role", pa.binary()), ("text", pa.binary())]))
    types = [pa.int64()] * 7 + [pa.string(), turn]
    columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * len(types), types)]
    lists = columns[-1]
    strings = pa.StructArray.from_arrays([lists.values.field(i).view(pa.string()) for i in (0, 1)], ["role", "text"])
    columns[-1] = pa.ListArray.from_arrays(lists.offsets, strings)
    names = ["conv_id", *FIGURES, "audit", "repaired"]
    return pa.RecordBatch.from_arrays(columns, names=names)
