"""Trees of conversations, against a dictionary of all their beginnings.  The
turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import prefix_trie


def tree(conversations):
    """Rows for ``{key: [(role, text), ...]}``."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = children[node]
        leaves[node] = sum(leaves[c] for c in own) or 1
        saved[node] = sum(saved[c] for c in own) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        ends = sorted(key for key in members[node] if len(conversations[key]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(own),
            leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(seed, count=150):
    """Conversations of which many begin like an earlier one."""
    draw, found = random.Random(seed), {}
    for key in range(count):
        begin = found[draw.randrange(key)][:draw.randint(0, 6)] if key else []
        own = [(draw.choice(["user", ""]), draw.choice(["yes", "no", "", f"turn {key}"])) for _ in range(draw.choice([0, 1, 2, 8]))]
        found[key] = begin + own
    return found | {900: [("user", "again")] * 60, 901: [("user", "again")] * 59 + [("user", "stop")]}


@pytest.mark.parametrize("shard", [1, 40, 10**6])
def test_nodes_of_the_tree(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    conversations = made_up(shard)
    turns = [(key, i, role or None, text or None, 1, "x") for key, own in conversations.items() for i, (role, text) in enumerate(own)]
    table = spark.createDataFrame(turns + [(None, 0, "user", "lost", 1, "")], "conv_id long, turn long, role string, text string, node int, key string")
    keys = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(table, keys)
    assert sorted(map(tuple, found.collect()), key=str) == tree(conversations)


def test_order_of_turns_and_repeated_rows(spark):
    rows = [("b", 1, "u", "x"), ("b", None, "u", "y"), ("a", 3, "u", "y"), ("a", 7, "u", "x"), ("a", 7, "u", "x"), ("a", 7, "t", "z")]
    table = spark.createDataFrame(rows, "name string, turn int, role string, text string")
    found = prefix_trie.prefix_trie(table, key="name").select("name", "depth", "n_convs").collect()
    expected = {"a": [("u", "y"), ("t", "z"), ("u", "x"), ("u", "x")], "b": [("u", "y"), ("u", "x")]}
    assert sorted(map(tuple, found)) == sorted((row[0], row[1], row[3]) for row in tree(expected))
    assert prefix_trie.prefix_trie(table.limit(0), key="name").collect() == []


def test_double_array_finds_every_child():
    draw = random.Random(3)
    sequences = [[draw.randrange(50) for _ in range(draw.randint(0, 6))] for _ in range(400)]
    sizes = np.array(list(map(len, sequences)))
    starts, flat = np.cumsum(sizes) - sizes, np.array([turn for s in sequences for turn in s])
    trie = prefix_trie.pack_trie(flat, starts, sizes)
    places = {(): 0}
    for sequence in sequences:
        node = np.array([0])
        for depth, turn in enumerate(sequence, 1):
            node = trie.step(node, np.array([turn]))
            assert places.setdefault(tuple(sequence[:depth]), int(node[0])) == node[0]
    assert len(set(places.values())) == len(places) == (trie.check >= 0).sum()
