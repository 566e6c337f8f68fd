"""The trie of conversation beginnings, compared with a plain version. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from lookalike.llm import prefix_trie
from lookalike.llm.prefix_trie import prefix_trie as trie


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        counts = len(members[node]), len(children[node]), leaves[node], saved[node]
        rows.add((min(members[node]), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def compare(spark, conversations):
    turns = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(row) for row in trie(turns, ids).collect()]
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected


def made_up(pick, count):
    return {
        pick.randint(0, 10**6): [(pick.choice("ua"), pick.choice(["", "hi", "é"])) for _ in range(pick.randint(0, 8))] for _ in range(count)
    }


def test_trie_equals_a_plain_version(spark):
    compare(spark, made_up(random.Random(5), 300))


def test_a_sketch_that_is_far_too_small_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", 64)
    pick = random.Random(6)
    long = {i: [("u", str(pick.randint(0, 2))) for _ in range(3)] + [("a", f"{i} {k}") for k in range(60)] for i in range(150)}
    compare(spark, long)


def test_long_conversations_are_summed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 7)
    turns = [("u", str(i)) for i in range(100)]
    compare(spark, {3: turns, 1: turns, 2: turns[:50], 8: turns[:49] + [("u", "other")], 9: []})


def test_odd_rows(spark):
    rows = [(1, None, None, "a", 0), (1, 5, "u", None, 0), (2, 7, "", "a", 0), (2, 9, "u", "", 0), (None, 1, "u", "b", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    found = sorted(tuple(row)[:7] for row in trie(turns).collect())
    assert found == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 2, 0, 1, 0)]
    assert trie(turns.limit(0)).collect() == []
