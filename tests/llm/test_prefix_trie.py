"""The trie of shared beginnings against one built conversation by conversation in plain Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revpulse.llm.digests import ordered_sha256
from revpulse.llm.prefix_trie import conversation_sequences, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, convs in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = sum(not any(len(o) == len(n) + 1 and o[: len(n)] == n for o in members) for n in subtree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved))
    return sorted(rows, key=str)


def found(spark, conversations, container):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = prefix_trie(conversation_sequences(spark.createDataFrame(rows, TURNS), ids), container)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    return sorted((tuple(r) for r in nodes.select(*columns).collect()), key=str)


@pytest.mark.parametrize("container", [1, 3, 1000])
def test_equals_brute_force(spark, container):
    """Made-up turns from a small alphabet, so that conversations often begin or end alike."""
    rng = random.Random(7)
    turns = [("user", "hé"), ("user", ""), ("assistant", "hello there"), ("assistant", "hé")]
    conversations = {c: rng.choices(turns, [6, 1, 2, 1], k=rng.randrange(7)) for c in range(60)}
    conversations |= {c: conversations[5] for c in range(60, 90)}
    assert found(spark, conversations, container) == brute_force(conversations)


def test_odd_turns(spark):
    """NULL turns come first, NULL texts are empty, repeated rows count, and an empty table has no nodes."""
    rows = [(1, 0, "user", "b", "x"), (1, None, None, None, "x"), (2, 4, "", "", "x"), (2, 5, "user", "b", "x"), (3, 1, "user", "b", "x"), (3, 1, "user", "b", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    nodes = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie(conversation_sequences(turns)).collect()}
    assert nodes == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}
    assert prefix_trie(conversation_sequences(turns.limit(0))).count() == 0


def test_ordered_digests(spark):
    import hashlib

    rows = spark.range(30_000).select((F.col("id") % 3).alias("k"), (-F.col("id")).alias("v"))
    expected = {k: hashlib.sha256(",".join(str(-v) for v in reversed(range(k, 30_000, 3))).encode()).hexdigest() for k in range(3)}
    assert {r[0]: r[1] for r in ordered_sha256(rows, "k", ["v"], F.col("v").cast("string"), ",").collect()} == expected
