"""The prefix tree of conversations against one built in plain Python.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from bibweave.llm import prefixes


def brute_force(conversations):
    """One row per node, from a dictionary of all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)

    def named(ids):
        return sorted(c for c in ids if c is not None)

    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode().split()) for x in below if x)
        parent = min(named(members[node[:-1]]), default=None) if node else None
        digest = hashlib.sha256(",".join(map(str, named(ends[node]))).encode()).hexdigest()
        rows.append((min(named(ids), default=None), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def tree(spark, conversations):
    turns = "array<struct<role:string,text:string>>"
    df = spark.createDataFrame([(c, list(t)) for c, t in conversations], f"conv_id long, turns {turns}")
    return sorted((tuple(r) for r in prefixes.prefix_tree(df.repartition(4)).collect()), key=str)


@pytest.mark.parametrize("block_bits", [0, 2, 12])
def test_tree_equals_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefixes, "BLOCK_BITS", block_bits)
    r = random.Random(block_bits)
    turns = [("user", "a b"), ("user", ""), ("assistant", "c  d\ne"), ("", "é"), ("user", "a"), ("use", "r:a b")]
    conversations = [(r.randrange(500), tuple(r.choices(turns, weights=(9, 1, 3, 1, 1, 1), k=r.randrange(7)))) for _ in range(120)]
    conversations += [(None, (turns[0],)), (None, ()), (7, ()), *conversations[:5], *[(i, (turns[0], turns[2])) for i in range(900, 940)]]
    assert tree(spark, conversations) == brute_force(conversations)


def test_few_conversations(spark):
    assert tree(spark, []) == []
    for only in ([(3, ())], [(3, ()), (1, ())], [(None, (("user", "x y"),))]):
        assert tree(spark, only) == brute_force(only)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, 0, "user", "x"), (2, 0, "user", "x"), (2, 0, "assistant", "y")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.conversation_turns(df).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("assistant", "y"), ("user", "x"), ("user", "x")]}
