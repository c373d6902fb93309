"""The prefix trie against plain counting. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from wattline.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    kids = defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[k] for k in kids[node])
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def table(spark, conversations):
    return spark.createDataFrame([(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in
                                  enumerate(turns)], "conv_id long, turn long, role string, text string")


def made_up(seed, n=400):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), " ".join(["word"] * rng.randint(0, 3)) + rng.choice("ab"))
    convs = {3 * i: [turn() for _ in range(rng.choice([1, 2, 5, 9]))] for i in range(n)}
    long = [turn() for _ in range(90)]
    for i in range(n, 2 * n):  # a third of all are copies; others leave a long one at some point
        convs[3 * i] = convs[0] if i % 3 else long[:rng.randint(1, 90)] + [turn()]
    return convs


@pytest.mark.parametrize("turns", [30, prefix_trie.RUN_TURNS])
def test_trie_equals_plain_counting(spark, turns):
    convs = made_up(turns)
    got = prefix_trie.prefix_trie(prefix_trie.gather_turns(table(spark, convs)), turns).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(convs)


def test_turn_order_nulls_and_conversations_without_turns(spark):
    rows = spark.createDataFrame([(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (2, 5, "", "")],
                                 "conv_id long, turn long, role string, text string")
    turns = prefix_trie.gather_turns(rows)
    none = turns.limit(1).selectExpr("7L AS conv_id", "slice(turns, 1, 0) AS turns")
    got = prefix_trie.prefix_trie(turns.unionByName(none)).collect()
    expected = plain_trie({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", "")], 7: []})
    assert sorted(map(tuple, got), key=str) == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_radix_tree_keeps_all_keys_through_all_layouts():
    rng, keys = random.Random(2), set()
    while len(keys) < 3000:
        keys.add(bytes(rng.choices(range(256), k=2)) + bytes(rng.choices(range(3), k=rng.randint(0, 4))))
    keys = list(keys)
    root = prefix_trie.Node(b"")
    for i, key in enumerate(keys):
        prefix_trie.insert(root, key, i)
    found, rooms, stack = {}, set(), [(root, b"")]
    while stack:
        node, path = stack.pop()
        path += node.run
        rooms.add(node.room)
        if node.key is not None:
            found[path] = node.key
        for byte in range(256):
            if node.place(byte) >= 0:
                stack.append((node.kids[node.place(byte)], path + bytes([byte])))
    assert found == {key: i for i, key in enumerate(keys)} and {4, 16, 256} <= rooms
