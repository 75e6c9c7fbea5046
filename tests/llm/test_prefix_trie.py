"""The conversation trie against a plain-Python one, over chats made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tripline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, conv string, place string"
COLUMNS = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected_nodes(conversations: dict[int, list[tuple]]) -> dict[tuple[int, int], tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    below, out = {}, {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), *below[node], digest)
    return out


def found_nodes(df) -> dict[tuple[int, int], tuple]:
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r[c] for c in COLUMNS) for r in rows}
    assert len(out) == len(rows)
    return out


def made_up_chats(seed: int) -> dict[int, list[tuple]]:
    """Random chats of few different turns, many copies of one of them, and a long one that others leave late."""
    draw = random.Random(seed)
    chats = {i: [("user", f"é{draw.randrange(3)}" * 2) for _ in range(draw.randrange(7))] for i in range(300)}
    chats |= {i: [("user", "hello"), ("bot", "hi"), ("user", "")] for i in range(300, 420)}
    long = [("bot", f"line {k % 7}") for k in range(45)]
    return chats | {420 + i: long[: 5 * i] + [("bot", f"end {i}")] * (i % 3) for i in range(10)}


@pytest.mark.parametrize("band,shard", [(1024, 250_000), (8, 40), (1, 1)])
def test_trie_equals_plain_version(spark, monkeypatch, band, shard):
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", band)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    chats = made_up_chats(band)
    if band == 1:
        chats = {k: v[:4] for k, v in chats.items()}
    rows = [(i, t, *turn, "x", "y") for i, turns in chats.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = prefix_trie.digested_turns(spark.createDataFrame(rows, SCHEMA))
        found = found_nodes(prefix_trie.conversation_trie(turns, also=spark.createDataFrame([(i,) for i in [*chats, None]], "conv_id long")))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert found == expected_nodes(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "", ""), (1, 0, "", ""), (2, 5, "", None), (None, 1, "a", "b"), (3, 1, "", "x" * 100_000)]
    found = found_nodes(prefix_trie.conversation_trie(prefix_trie.digested_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))))
    assert found == expected_nodes({1: [("", "")] * 3, 2: [("", "")], 3: [("", "x" * 100_000)]})
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(prefix_trie.digested_turns(none)).count() == 0


def test_parentheses_close_where_they_should():
    draw = np.random.default_rng(0)
    for _ in range(50):
        lengths = draw.integers(1, 9, 40)
        shared = np.array([0, *(draw.integers(0, min(a, b) + 1) for a, b in zip(lengths, lengths[1:]))])
        tree = prefix_trie.Parentheses(np.concatenate([[0], lengths[:-1] - shared[1:]]), lengths - shared)
        stack, closes = [], {}
        for at, bit in enumerate(tree.bits):
            if bit:
                stack.append(at)
            else:
                closes[stack.pop()] = at
        assert tree.close(tree.opens).tolist() == [closes[p] for p in tree.opens.tolist()]
