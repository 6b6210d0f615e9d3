"""The prefix trie agrees with walking every conversation turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from probeflow.llm import prefixes


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(conv_id, turn * 3, role, text, 1, "x") for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string")
    members = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    return sorted(map(tuple, prefixes.prefix_trie(turns, members).collect()), key=str)


def test_equals_brute_force(spark, monkeypatch):
    chance = random.Random(3)
    # made up for the test: few different turns, so that many conversations share their beginnings
    turns = [("user", "hi"), ("user", "é☃"), ("assistant", "hi"), ("", "")]
    conversations = {i: [chance.choice(turns[: chance.choice([1, 2, 4])]) for _ in range(chance.randrange(12))] for i in range(-5, 150)}
    conversations |= {500 + i: [("user", "same")] * 9 for i in range(40)}
    conversations[900] = [("user", "long")] * 70
    conversations[901] = [("user", "long")] * 35 + [("user", "other")]
    expected = brute_force(conversations)
    assert trie(spark, conversations) == expected
    monkeypatch.setattr(prefixes, "ROWS_PER_PART", 6)
    monkeypatch.setattr(prefixes, "LISTED", 2)
    assert trie(spark, conversations) == expected


def test_nulls_repeated_turns_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 0, "", "a"), (2, 5, "user", None), (None, 0, "user", "a")]
    found = sorted(map(tuple, prefixes.prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == brute_force({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")]})
    assert prefixes.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    only_members = prefixes.prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([(7,), (8,)], "conv_id long"))
    assert list(map(tuple, only_members.collect())) == brute_force({7: [], 8: []})
