"""The tree of conversation beginnings against a plain one built turn by turn."""

import hashlib
import random

import pytest

from lexigroup.llm import prefix_tree as tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """The same rows from a dictionary of all prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [v for v in members if v[: len(node)] == node]
        children = [v for v in below if len(v) == len(node) + 1]
        leaves = [v for v in below if not any(w[:-1] == v for w in members if w)]
        saved = sum((len(members[v]) - 1) * len(v[-1][1].encode()) for v in below if v)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def made_up_conversations(n):
    """Made up for the test: turns from a tiny stock, so that many beginnings are equal."""
    draw = random.Random(5)
    found = {}
    for c in range(n):
        size = draw.choice([0, 1, 2, 3, 4, 7])
        found[c * 40_000] = [(draw.choice(["user", ""]), draw.choice(["", "é", "hello", "a b"])) for _ in range(size)]
    for c in range(n):
        found[7 + c * 30_000] = [("user", "hello"), ("", "é")]
    return found


@pytest.mark.parametrize("stretch", [1, 1 << 19])
def test_prefix_tree_equals_plain_tree(spark, monkeypatch, stretch):
    """Also with stretches of a few rows, so that most intervals go over their ends."""
    made = made_up_conversations(60)
    empty = [c for c, turns in made.items() if not turns]
    rows = [(c, t, role or None, text or None) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    sequences = tree.turn_sequences(spark.createDataFrame(rows, TURNS))
    none = sequences.schema["turns"].dataType
    sequences = sequences.unionByName(spark.createDataFrame([(c, []) for c in empty], sequences.schema))
    assert sequences.schema["turns"].dataType == none
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3" if stretch == 1 else before)
    monkeypatch.setattr(tree, "STRETCH", stretch)
    try:
        got = sorted((tuple(r) for r in tree.prefix_tree(sequences).collect()), key=lambda r: r[:2])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == plain_tree(made)


def test_odd_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "a"), (None, 0, "user", "x"), (3, 0, None, None), (3, 0, None, None)]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in tree.prefix_tree(tree.turn_sequences(spark.createDataFrame(rows, TURNS))).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (3, 1): 1, (3, 2): 1}
    assert tree.prefix_tree(tree.turn_sequences(spark.createDataFrame([], TURNS))).count() == 0
