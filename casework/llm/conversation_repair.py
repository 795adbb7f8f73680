"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns that are blank or repeat an earlier one have
to go; a truncated one may stay at a price. Which edits are cheapest is searched
by iterative-deepening A*: depth-first, in the ASCII order of the edits' names,
under a cost limit that rises until a path reaches a sound end. The first such
path is the answer, so of equally cheap repairs the ASCII-least one is taken.
States that failed are remembered with the least cost that would have led on
from them, which prunes them later and sets the next limit.

Conversations are streamed. Each turn is sent twice: first its fault and role
alone, from which the edits are found, then its text, which is edited at once.
So a task never holds the texts of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cost of each edit; a truncated turn that is not deleted costs TRUNCATED on top.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"

#: The states of the role grammar: which turns may follow, and what they lead to. Pairs end in state 2.
_NEXT = [{"s": 1, "u": 3}, {"u": 3}, {"u": 3}, {"a": 2}]
_ENDS = {0, 2}
_ROLES = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[str, int]:
    """The edits that repair a conversation, and their cost.

    ``turns`` has two characters a turn: the role's initial, and ``x`` where the
    turn must be deleted, ``t`` where it is truncated, ``.`` elsewhere.
    """
    count = len(turns) // 2
    forced = [0] * (count + 1)
    for i in reversed(range(count)):
        forced[i] = forced[i + 1] + {"x": COSTS["D"], "t": min(COSTS["D"], TRUNCATED), ".": 0}[turns[2 * i + 1]]
    least: dict[tuple[int, int], int] = {}

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, fault = turns[2 * i:2 * i + 2] or ("", "x")
        written = next(r for r in _NEXT[state] if r != "s")
        if i < count:
            yield "D", i + 1, state, COSTS["D"]
        yield "I", i, _NEXT[state][written], COSTS["I"]
        if fault != "x":
            extra = TRUNCATED if fault == "t" else 0
            if role in _NEXT[state]:
                yield "K", i + 1, _NEXT[state][role], COSTS["K"] + extra
            yield "R", i + 1, _NEXT[state][written], COSTS["R"] + extra

    while True:
        limit = least.get((0, 0), forced[0])
        # A frame: turn, state, cost so far, moves left, least cost onwards, edit that led here and its cost.
        path = [[0, 0, 0, moves(0, 0), None, "", 0]]
        while path:
            i, state, cost, left, _, _, _ = frame = path[-1]
            if i == count and state in _ENDS:
                return "".join(f[5] for f in path), cost
            for edit, to, then, price in left:
                onwards = price + least.get((to, then), forced[to])
                if cost + onwards <= limit:
                    path.append([to, then, cost + price, moves(to, then), None, edit, price])
                    break
                frame[4] = onwards if frame[4] is None else min(frame[4], onwards)
            else:
                least[i, state] = frame[4]
                path.pop()
                if path:
                    onwards = frame[6] + frame[4]
                    path[-1][4] = onwards if path[-1][4] is None else min(path[-1][4], onwards)


_TURN = ["turn", "role", "text", "fault", "edit", "repaired_role"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns of a sorted partition: facts of a conversation come before its texts."""
    current, facts, seen, edits, at, state = object(), [], set(), None, 0, 0
    ids, rows = [], []

    def insert_up_to(edit_at: int) -> int:
        nonlocal state
        while edit_at < len(edits) and edits[edit_at] == "I":
            initial = next(r for r in _NEXT[state] if r != "s")
            state = _NEXT[state][initial]
            ids.append(current)
            rows.append((None, None, "", None, "I", _ROLES[initial]))
            edit_at += 1
        return edit_at

    for batch in batches:
        for conv, has_text, turn, role, high, low, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current or (edits is not None and not has_text):
                if edits is not None:
                    insert_up_to(at)
                current, facts, seen, edits, at, state = conv, [], set(), None, 0, 0
            if not has_text:
                if fault != BLANK and (high, low) in seen:
                    fault = DUPLICATE
                seen.add((high, low))
                facts.append(((role or " ")[0], fault))
                continue
            if edits is None:
                edits = cheapest_edits("".join(r + ("x" if f in (BLANK, DUPLICATE) else "t" if f else ".") for r, f in facts))[0]
                facts.reverse()
            at = insert_up_to(at)
            fault, edit, new_role = facts.pop()[1], edits[at], None
            if edit == "K":
                new_role, state = role, _NEXT[state][role[0]]
            elif edit == "R":
                initial = next(r for r in _NEXT[state] if r != "s")
                new_role, state = _ROLES[initial], _NEXT[state][initial]
            ids.append(conv)
            rows.append((turn, role, text, fault, edit, new_role))
            at += 1
        if rows:
            yield _edited(ids, rows, batch)
            ids, rows = [], []
    if edits is not None:
        insert_up_to(at)
    if rows:
        yield _edited(ids, rows, batch)


def _edited(ids: list, rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.types[0]), pa.array(columns[0], pa.int64()),
                                       *(pa.array(c, pa.string()) for c in columns[1:])], ["conv_id", *_TURN])


def _fault(text: Column) -> Column:
    """Blank or truncated, from the text's last character that is not white space."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), CUT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation.

    ``turns`` has columns conv_id, turn, role and text; others are left out. A
    conversation's turns are taken by turn, nulls first, ties by role and text.
    Columns of the result: conv_id, turn, role and text as given, fault (blank,
    duplicate, truncated or null), edit (K keep, R change role, D delete, I insert
    an empty turn) and repaired_role (null where deleted). Inserted turns have no
    turn number and no role of their own. Within a partition the turns of a
    conversation lie together in their repaired order. Null roles and texts count
    as a space; turns without a conv_id form one conversation. An empty table gives
    no rows.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    each = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).select(
        "conv_id", "turn", "role", F.xxhash64(F.lit(1), "role", "text").alias("high"), F.xxhash64(F.lit(2), "role", "text").alias("low"),
        F.left("text", F.lit(40)).alias("start"), _fault(F.col("text")).alias("fault"), "text")
    twice = each.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("has_text"))
    return (twice.withColumn("text", F.when(F.col("has_text"), F.col("text")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "has_text", "turn", "role", "start", "high", "low")
            .select("conv_id", "has_text", "turn", "role", "high", "low", "fault", "text")
            .mapInArrow(_repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, "
                                 + ", ".join(f"{name} string" for name in _TURN[1:])))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, found = object(), None

    def summary() -> dict:
        numbers = found["turns"]
        digest = found["digest"].hexdigest()
        return {"conv_id": current, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, BLANK: found[BLANK],
                DUPLICATE: found[DUPLICATE], CUT: found[CUT], "illegal": found["illegal"], "cost": found["cost"],
                "audit": "".join(found["audit"]), "repaired_sha256": digest}

    for batch in batches:
        done = []
        for conv, turn, role, text, fault, edit, new_role in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                if found:
                    done.append(summary())
                current = conv
                found = {"turns": set(), BLANK: 0, DUPLICATE: 0, CUT: 0, "illegal": 0, "cost": 0, "audit": [], "last": None,
                         "digest": hashlib.sha256(), "written": False}
            found["audit"].append(edit)
            found["cost"] += COSTS[edit] + (TRUNCATED if fault == CUT and edit != "D" else 0)
            if edit != "I":
                if turn is not None:
                    found["turns"].add(turn)
                if fault:
                    found[fault] += 1
                found["illegal"] += found["last"] is not None and found["last"] + role[:1] not in ("su", "ua", "au")
                found["last"] = role[:1]
            if edit != "D":
                found["digest"].update((("\n" if found["written"] else "") + f"{new_role}:{text}").encode())
                found["written"] = True
        if done:
            yield pa.RecordBatch.from_pylist(done, _summary_schema(batch))
    if found:
        yield pa.RecordBatch.from_pylist([summary()], _summary_schema(batch))


def _summary_schema(batch: pa.RecordBatch) -> pa.Schema:
    numbers = ["gaps", BLANK, DUPLICATE, CUT, "illegal", "cost"]
    return pa.schema([batch.schema.field(0), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` gave, straight from its result.

    Counts of missing turn numbers (gaps), of faults and of neighbouring roles that
    may not follow each other (illegal), the repair's cost, its edits as one text
    (audit), and a digest of the repaired turns, written as role:text lines.
    """
    return repaired.mapInArrow(_summarise, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, "
                                           "duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
