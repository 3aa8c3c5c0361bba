"""The prefix trie against a trie built turn by turn from made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from rwaflow.llm.conversations import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        turns = tuple(conversations[i])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
        ends[turns].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.add((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: a long chain with branches, copies, an empty one and ids on both sides of zero."""
    draw = random.Random(2)
    chain = [(draw.choice(["user", "bot"]), f"turn {k} " + "w " * draw.randint(0, 4)) for k in range(60)]
    made = {i: chain[: draw.randint(0, 60)] + [("user", f"end {draw.randint(0, 3)}")] * draw.randint(0, 2) for i in range(-20, 25)}
    return made | {100: chain, 5000: chain, 5001: chain, 5002: [], 5003: [("", "")], 5004: [("", ""), ("a", "b")], 5005: [("ab", "")], 5006: [("a", "b")]}


def test_trie(spark, conversations):
    rows = [(i, k or None, role or None, text or None, 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "a turn of no conversation", 1))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in [*conversations, None, 5002]], "conv_id long")
    assert set(map(tuple, prefix_trie(turns, ids).collect())) == plain_trie(conversations)


def test_equal_turn_numbers_and_empty_table(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 2, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert set(map(tuple, prefix_trie(turns).collect())) == plain_trie({1: [("user", "b")] * 2, 2: [("user", "b")] * 2})
    assert prefix_trie(turns.where("false")).collect() == []
