"""Repair and shared beginnings of conversations against plain versions; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from casework.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, edit string, depth long"
WHITE_SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def rows():
    """Invented turns with missing, blank, repeated and cut ones, unknown roles, nulls, ties and a long conversation."""
    rng = random.Random(9)
    found = []
    for conv in range(150):
        for turn in range(rng.choice([0, 1, 2, 3, 4, 6, 9, 120 if conv == 5 else 2])):
            role = rng.choice(["system", "tool", None, "user", "assistant"]) if rng.random() < 0.25 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, f"Turn {turn} of {conv % 7}.  "])
            found += [(conv, None if rng.random() < 0.05 else turn, role, text)] * rng.choice([1, 1, 1, 1, 2])
    return found


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(6)


def in_order(rows, blank):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, blank if role is None else role, blank if text is None else text))
    return {conv: sorted(each) for conv, each in found.items()}


def cheapest(each):
    """Uniform-cost search over all edits; of equal costs, the least edit text comes first."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "pair", ("pair", "u"): "u"}
    names, faults, seen = {"u": "user", "a": "assistant"}, [], set()
    for _, _, role, text in each:
        end = text.rstrip(WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, written = heapq.heappop(heap)
        if i == len(each) and state in ("", "pair"):
            return faults, cost, edits, list(written)
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(3, "I", i, initial, names[initial] + ":") for initial in names]
        if i < len(each):
            _, _, role, text = each[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, written))
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                steps += [(extra, "K", i + 1, role[:1], f"{role}:{text}")]
                steps += [(extra + 3, "R", i + 1, initial, f"{names[initial]}:{text}") for initial in names]
        for price, edit, to, initial, line in steps:
            if (state, initial) in follow:
                heapq.heappush(heap, (cost + price, edits + edit, to, follow[state, initial], (*written, line)))


def test_repairs_are_the_cheapest(spark, turns, rows):
    got = {r["conv_id"]: r for r in conversation_repair.summarise_repairs(conversation_repair.repair_conversations(turns)).collect()}
    plain = in_order(rows, " ")
    assert got.keys() == plain.keys()
    for conv, each in plain.items():
        faults, cost, edits, written = cheapest(each)
        row = got[conv]
        assert (row["cost"], row["audit"]) == (cost, edits)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(written).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for known, t, _, _ in each if known}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(each, each[1:]))


def test_repaired_turns_follow_the_role_grammar(turns):
    roles = defaultdict(str)
    for row in conversation_repair.repair_conversations(turns).collect():
        roles[row["conv_id"]] += (row["repaired_role"] or "")[:1]
    assert all(not r or r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_conversations(none).count() == 0
    assert prefix_trie.prefix_trie(none).count() == 0


def plain_trie(paths):
    """Members of every beginning, and sums over all pairs of a beginning and one that it begins."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        yield (min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("cells", [1 << 24, 8])  # the small sketch proves next to nothing
def test_trie_of_shared_beginnings(spark, turns, rows, cells, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MAX_CELLS", cells)
    paths = {conv: tuple((role, text) for _, _, role, text in each) for conv, each in in_order(rows, "").items()}
    paths |= {1000: (), 1001: ()}
    more = spark.createDataFrame([(1000,), (1001,), (1001,), (3,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, more).collect()]
    key = lambda row: (row[0], row[1])
    assert sorted(got, key=key) == sorted(plain_trie(paths), key=key)
