"""The conversation trie against one built in memory from made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from retail_mart.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key1 string"


def made_up_turns() -> list[tuple]:
    """Invented conversations of few different turns, with nulls, copies and one long conversation."""
    rnd = random.Random(8)
    rows = []
    for conv in range(300):
        for turn in range(rnd.randrange(1, 7) if conv != 7 else 900):
            rows.append((conv, turn or None, rnd.choice(["user", None]) if turn > 3 else "user", rnd.choice(["Hi.", "Héllo", None]), 1, "x"))
    return rows


def expected_nodes(rows: list[tuple], conversations: set[int]) -> set[tuple]:
    """All nodes of the trie, by brute force."""
    paths: dict[int, list] = {c: [] for c in conversations}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[conv].append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children, leaves, saved = {n: 0 for n in members}, {n: 0 for n in members}, {}
    for node in sorted(members, key=len, reverse=True):
        saved[node] = saved.get(node, 0) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        leaves[node] = leaves[node] or 1
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] = saved.get(node[:-1], 0) + saved[node]
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), children[n], leaves[n], saved[n],
             sha256(",".join(map(str, sorted(c for c in members[n] if len(paths[c]) == len(n)))).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("factor", [0, 1, 4, 1000])
def test_nodes_equal_brute_force(spark, monkeypatch, factor):
    """Whether all, some or no nodes lie in shards."""
    monkeypatch.setattr(prefix_trie, "SHARD_FACTOR", factor)
    rows = made_up_turns()
    named = set(range(-3, 305))  # some have no turns
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Hi.", 1, "x")], SCHEMA).repartition(5)
    nodes = prefix_trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in [*named, None]], "conv_id long"))
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(rows, named)


def test_no_conversations_and_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(nothing).count() == 0
    alone = prefix_trie.conversation_trie(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(2, 0, None, 2, 0, 1, 0, sha256(b"2,4").hexdigest())]


def test_node_turns_give_the_last_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 1, "x"), (1, 1, None, "Yes?", 1, "x")], SCHEMA)
    rows = prefix_trie.node_turns(turns, prefix_trie.conversation_trie(turns)).orderBy("depth").collect()
    assert [(r.depth, r.role, r.text) for r in rows] == [(0, None, None), (1, "user", "Hi."), (2, "", "Yes?")]


def test_queue_spills_and_keeps_order():
    rnd = random.Random(1)
    items = [(rnd.randrange(50), rnd.randrange(9), i) for i in range(2000)]
    queue = prefix_trie.SpillingQueue(limit=16)
    for item in items:
        queue.push(item)
    found = [sorted(queue.pop_all((key,))) for key in range(50)]
    assert found == [sorted(i for i in items if i[0] == key) for key in range(50)]
